"""Align the tokens of two tokenizers over the same texts, byte by byte.

The first tokenizer is a byte-level one of the tokenizers library, the second
a sentencepiece model.  Both report the characters that each token covers.
These spans are coarse cuts: they are exact where a token ends with a
character, but tokens that split a character all claim the whole of it, and
byte-fallback tokens claim nothing until the last.  Only such tokens are cut
anew by the lengths of their decoded bytes.

Neither tokenizer lets a token run across a single space between words, if
its definition says so.  So texts are cut into words there, each distinct
word is aligned once, and whole texts are put together from their words.
Without that promise a text is one word.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.llm.text_arrays import blocks, utf8
from entitymerge.session import new_work_dir

#: Texts that are copied at once, and words that are encoded in one call.
ROWS_AT_ONCE, WORDS_AT_ONCE = 500, 4096
#: Distinct words whose alignment a task remembers before it starts afresh.
REMEMBERED_WORDS = 250_000
#: Bytes of links that a task collects before it writes them.
BLOCK_BYTES = 8 << 20
_SPACE = "▁"


def _byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Tokens:
    """The bytes of every token of a vocabulary, in one array."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = pa.array([str(k) for k in range(len(tokens))])

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        first = np.cumsum(sizes) - sizes
        return self.data[np.repeat(self.starts[ids] - first, sizes) + np.arange(sizes.sum())]


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the alignment of single words."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(definition)
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        values = _byte_values()
        names = (self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size()))
        self.a_tokens = _Tokens([bytes(values.get(c, 32) for c in name) for name in names])
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_tokens = _Tokens([
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(k) else p.replace(_SPACE, " ").encode() for k, p in enumerate(pieces)])
        rules = json.loads(definition)
        before = rules.get("pre_tokenizer") or {}
        self.splits_at_spaces = (
            rules.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not any(_SPACE in p.lstrip(_SPACE) for p in pieces))

    def align(self, words: pa.Array) -> pa.RecordBatch:
        """For each word its tokens ``n_a`` and ``n_b``, its ``groups`` as text, and its ``links``.

        A word starts with a space.  A word that a tokenizer doesn't
        reproduce byte by byte has -1 tokens.
        """
        data, at = utf8(words)
        texts = words.to_pylist()
        # A span of characters becomes one of bytes by the place of each character's first byte.
        place = np.append(np.flatnonzero((data[at[0] : at[-1]] & 0xC0) != 0x80) + at[0], at[-1])
        first = self.a.encode_batch(texts, add_special_tokens=False)
        a, a_n = np.array([k for e in first for k in e.ids], np.int64), np.array([len(e) for e in first])
        a_spans = np.array([x for e in first for span in e.offsets for x in span], np.int64).reshape(-1, 2)
        a_spans = place[a_spans + np.repeat(np.searchsorted(place, at[:-1]), a_n)[:, None]]
        # The second tokenizer adds the space itself, so its spans start after it.
        second = [found.pieces for found in self.b.encode([t[1:] for t in texts], return_type="proto", num_threads=1)]
        b_n = np.array([len(pieces) for pieces in second])
        b = np.array([p.id for pieces in second for p in pieces], np.int64)
        b_last = np.array([p.end for pieces in second for p in pieces], np.int64)
        # Spans follow each other without gaps.
        b_first = np.append(0, b_last)[:-1]
        b_first[(np.cumsum(b_n) - b_n)[b_n > 0]] = 0
        b_spans = np.stack([b_first, b_last], axis=1) + np.repeat(at[:-1] + 1, b_n)[:, None]

        good = self._same_bytes(self.a_tokens, a, a_n, data, at) & self._same_bytes(self.b_tokens, b, b_n, data, at)
        in_a, in_b = np.repeat(good, a_n), np.repeat(good, b_n)
        a, b = a[in_a], b[in_b]
        starts = at[:-1][good]
        a_ends = _ends(a_spans[in_a], self.a_tokens.sizes[a], a_n[good], starts)
        b_ends = _ends(b_spans[in_b], self.b_tokens.sizes[b], b_n[good], starts)
        cuts, i, j = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        sides = [
            pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, k + 1), pa.int32()), tokens.names.take(pa.array(ids))), ",")
            for k, ids, tokens in ((i, a, self.a_tokens), (j, b, self.b_tokens))]
        # A word's last cut is where the next word starts.
        of_word = pa.array(np.searchsorted(cuts, at, side="right"), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array(np.where(good, a_n, -1)), pa.array(np.where(good, b_n, -1)),
            pc.binary_join(pa.ListArray.from_arrays(of_word, pc.binary_join_element_wise(*sides, "|")), ";"),
            pa.ListArray.from_arrays(of_word, pa.array(a[i] << 32 | b[j])),
        ], ["n_a", "n_b", "groups", "links"])

    @staticmethod
    def _same_bytes(tokens: _Tokens, ids: np.ndarray, n: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which words are the joined bytes of their tokens."""
        owner = np.repeat(np.arange(len(n)), n)
        same = np.bincount(owner, tokens.sizes[ids], len(n)) == np.diff(at)
        words = np.flatnonzero(same)
        sizes = np.diff(at)[words]
        own = data[np.repeat(at[words] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        other = np.repeat(words, sizes)[own != tokens.joined(ids[same[owner]])]
        same[other] = False
        return same


def _ends(spans: np.ndarray, sizes: np.ndarray, n: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte at which each token ends: that of its span, or by the decoded bytes so far if it may end within a character."""
    inside = spans[:, 0] == spans[:, 1]
    inside[:-1] |= spans[1:, 0] < spans[:-1, 1]
    total = np.cumsum(sizes)
    last = np.cumsum(n)
    before = np.append(0, total)[last - n]
    return np.where(inside, total - np.repeat(before - starts, n), spans[:, 1])


class _Remembered:
    """Aligned words, so that each distinct word of a task is encoded once."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.words, self.found = aligner, pa.array([], pa.large_string()), None

    def look_up(self, distinct: pa.Array) -> tuple[pa.Table, np.ndarray]:
        """The table of all remembered words, and the row of each given word in it."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.found = self.words[:0], None
        new = distinct.filter(pc.is_null(pc.index_in(distinct, self.words)))
        batches = [self.aligner.align(new.slice(k, WORDS_AT_ONCE)) for k in range(0, len(new), WORDS_AT_ONCE)]
        if batches:
            found = pa.Table.from_batches(batches)
            self.found = (pa.concat_tables([self.found, found]) if self.found else found).combine_chunks()
            self.words = pa.concat_arrays([self.words, new])
        return self.found, pc.index_in(distinct, self.words).to_numpy()


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _word_starts(data: np.ndarray, at: np.ndarray, split: bool) -> np.ndarray:
    """First bytes of texts and of words: single spaces with no white space on either side."""
    starts = at[:-1]
    if not split or len(data) < 4:
        return starts
    # Bytes that surely are no white space: visible ASCII, and letters of two bytes but for the block with the hard space.
    visible = (data > 32) & (data < 127)
    lead = (data >= 0xC3) & (data <= 0xDF)
    letter_end = np.zeros(len(data), bool)
    letter_end[1:] = lead[:-1]
    first = np.zeros(len(data), bool)
    first[1:-1] = (data[1:-1] == 32) & (visible | letter_end)[:-2] & (visible | lead)[2:]
    first[starts] = True
    return np.flatnonzero(first)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that what is made of them stays small."""
    return (batch.slice(k, ROWS_AT_ONCE) for batch in batches for k in range(0, len(batch), ROWS_AT_ONCE))


def _aligned(definition: str, model: bytes, kept: list[str]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        remembered = _Remembered(aligner)
        for batch in _parts(batches):
            texts = pc.binary_join_element_wise(pa.scalar(" "), pc.fill_null(batch.column("_text"), ""), "")
            for row, end, data, at in blocks(texts):
                starts = _word_starts(data, at, aligner.splits_at_spaces)
                words = pa.LargeStringArray.from_buffers(
                    len(starts), pa.py_buffer(np.append(starts, at[-1])), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
                found, at_word = remembered.look_up(words.dictionary)
                codes = at_word[words.indices.to_numpy()]
                n_a, n_b = (found[c].to_numpy()[codes] for c in ("n_a", "n_b"))
                of_text = np.append(np.searchsorted(starts, at[:-1]), len(starts))
                good = (np.add.reduceat(n_a < 0, of_text[:-1], dtype=np.int64) == 0) & (np.diff(at) > 1)
                n_words = np.where(good, np.diff(of_text), 0)
                used = pa.array(codes[np.repeat(good, np.diff(of_text))])
                word_at = np.append(0, np.cumsum(n_words))
                groups, links = (found[c].combine_chunks().take(used) for c in ("groups", "links"))
                sums = (np.where(good, np.add.reduceat(n, of_text[:-1]), 0) for n in (n_a, n_b))
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(row, end - row) for c in batch.columns[:-1]), *(pa.array(n) for n in sums),
                    pc.binary_join(pa.ListArray.from_arrays(pa.array(word_at, pa.int32()), groups), ";"),
                    pa.ListArray.from_arrays(links.offsets.take(pa.array(word_at)), links.values),
                ], [*kept, "n_a", "n_b", "groups", "links"])

    return align


def align_tokens(documents: DataFrame, byte_level_json: str, piece_model: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text by both tokenizers, cut where both end a token.

    The paths name files that the Spark driver can read.  A text is encoded
    with a space before it, without special tokens.  Returns ``key``, ``n_a``
    and ``n_b`` (numbers of tokens), ``groups`` (``a1,a2|b1;a3|b2``: the ids
    between neighbouring cuts) and ``links``: for each cut the two tokens
    that end there, as ``a * 2**32 + b``.  A text that is null or empty, or that a
    tokenizer changes, has no tokens, no groups and no links.  Every input row gives one row.
    """
    with open(byte_level_json, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_model, "rb") as f:
        model = f.read()
    rows = documents.select(F.col(key), F.col(text).alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        _aligned(definition, model, [key]), f"`{key}` {kind}, n_a long, n_b long, groups string, links array<long>")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        pair, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n.astype(np.int64))], ["pair", "n"])


def _looked_up(shared, kept: list[str]):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, is_best = shared.value
        for batch in _parts(batches):
            links = batch.column(batch.num_columns - 1)
            ends = links.offsets.to_numpy() - links.offsets[0].as_py()
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            sums = (np.concatenate([[0], np.cumsum(x[at].astype(np.int64))]) for x in (is_best, counts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(np.diff(s[ends])) for s in sums)], [*kept, "n_best", "count_sum"])

    return look_up


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by how often the whole corpus shows them.

    A pair's count is its number of links in all rows.  ``n_best`` is the
    number of a row's links whose pair has the highest count of its second
    token, ties included; ``count_sum`` adds up the counts.  The rows are written to the
    shared work folder first, so that texts are encoded once.

    Two tokens that end together are equal or one is the end of the other, so
    there are no more pairs than bytes in both vocabularies.  That bounds the
    table that all tasks get.
    """
    spark = aligned.sparkSession
    path = new_work_dir(spark, "alignment")
    aligned.write.option("parquet.block.size", BLOCK_BYTES).parquet(path)
    rows = spark.read.schema(aligned.schema).parquet(path)
    table = rows.select("links").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    pairs, counts = table["pair"].to_numpy(), table["n"].to_numpy()
    second = pairs & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = spark.sparkContext.broadcast((pairs, counts, counts == highest[second]))
    kept = [c for c in rows.columns if c != "links"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema)
    return rows.select(*kept, "links").mapInArrow(_looked_up(shared, kept), f"{schema}, n_best long, count_sum long")
