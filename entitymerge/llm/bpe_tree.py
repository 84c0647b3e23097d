"""Byte-pair encoding and decoding of whole texts, long ones by tree concatenation.

A text of at most ``piece_chars`` characters is encoded in one go.  White
space always separates tokens, and so does the end of a word before a stop or
comma, so each distinct run between them is encoded once and its tokens are
copied to wherever it stands.

A longer text may have no white space at all, so it is cut in pieces at fixed
places and the pieces are encoded in parallel.  Two neighbours are then
joined by encoding a window around the cut anew.  The window grows until its
first tokens agree with the left side and its last tokens with the right side
(same token, same characters).  Because byte-pair encoding is decided by
neighbouring tokens, the joined sequence is the encoding of the whole.
Neighbours are joined in pairs, then the results in pairs, up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 16
#: Neighbouring tokens that must agree on each side of a window.
AGREE = 4
#: Distinct words whose tokens a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
_BLOCK_CHARS = 1 << 20
#: Stands between words that are encoded in one call; a word that holds it is encoded alone.
_DIVIDER = "\x1f"

Encoding = tuple[list[int], list[int], list[int]]  # ids, first and end character of each token


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """A tokenizer from its JSON definition, without padding or truncation."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def encode_span(tokenizer, text: str, start: int, end: int) -> Encoding:
    """Encode ``text[start:end]``; character positions count from the start of ``text``."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    return found.ids, [a + start for a, _ in found.offsets], [b + start for _, b in found.offsets]


def _first_agreement(window: Encoding, side: Encoding, first: int) -> tuple[int, int] | None:
    """Lowest places in ``window`` and ``side`` from which ``AGREE`` tokens are the same."""
    at: dict[tuple[int, int, int], int] = {}
    for k in range(first, len(side[0])):
        at.setdefault((side[0][k], side[1][k], side[2][k]), k)
    for j in range(len(window[0]) - AGREE + 1):
        k = at.get((window[0][j], window[1][j], window[2][j]))
        if k is not None and all(w[j : j + AGREE] == s[k : k + AGREE] for w, s in zip(window, side)):
            return j, k
    return None


def join_encodings(tokenizer, text: str, start: int, cut: int, end: int, left: Encoding, right: Encoding, width: int = 64) -> Encoding:
    """Encoding of ``text[start:end]`` from those of ``text[start:cut]`` and ``text[cut:end]``."""
    while True:
        low, high = max(start, cut - width), min(end, cut + width)
        window = encode_span(tokenizer, text, low, high)
        first = int(np.searchsorted(left[1], low))
        head = (0, 0) if low == start else _first_agreement(window, left, first)
        if head is not None:
            if high == end:
                return tuple(a[: head[1]] + w[head[0] :] for a, w in zip(left, window))
            last = int(np.searchsorted(right[1], high))
            turned = tuple(w[head[0] :][::-1] for w in window)
            tail = _first_agreement(turned, tuple(r[:last][::-1] for r in right), 0)
            if tail is not None:
                stop = len(window[0]) - tail[0]
                return tuple(a[: head[1]] + w[head[0] : stop] + r[last - tail[1] :] for a, w, r in zip(left, window, right))
        width *= 2


def join_pieces(tokenizer, text: str, cuts: list[int], pieces: list[Encoding]) -> Encoding:
    """Join encodings of the pieces between neighbouring ``cuts``, as a balanced tree."""
    while len(pieces) > 1:
        joined = [
            join_encodings(tokenizer, text, cuts[k], cuts[k + 1], cuts[k + 2], pieces[k], pieces[k + 1])
            for k in range(0, len(pieces) - 1, 2)
        ]
        pieces = joined + pieces[len(joined) * 2 :]
        cuts = cuts[::2] + ([cuts[-1]] if len(cuts) % 2 == 0 else [])
    return pieces[0]


@lru_cache(maxsize=2)
def _token_texts(definition: str) -> pa.Array:
    tokenizer = load_tokenizer(definition)
    return pa.array([tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())], pa.string())


def _decode(definition: str, ids: pa.ListArray) -> pa.Array:
    """Texts that lists of ids decode to; without a decoder those are the tokens with spaces between."""
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder is not None:
        return pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, _token_texts(definition).take(ids.values)), " ")


def _encode_words(tokenizer, words: list[str], known: dict[str, bytes]) -> pa.ListArray:
    """Ids of each word; ``known`` remembers them as packed 32-bit numbers."""
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = [w for w in words if w not in known]
    plain = [w for w in new if _DIVIDER not in w]
    divider = tokenizer.encode(_DIVIDER, add_special_tokens=False).ids
    if len(divider) != 1:
        plain = []
    groups = [plain[k : k + 256] for k in range(0, len(plain), 256)]
    for group, found in zip(groups, tokenizer.encode_batch_fast([f" {_DIVIDER} ".join(g) for g in groups], add_special_tokens=False)):
        ids = np.array(found.ids, np.int32)
        packed, cuts = ids.tobytes(), (4 * np.flatnonzero(ids == divider[0])).tolist()
        for word, a, b in zip(group, [-4, *cuts], [*cuts, len(packed)]):
            known[word] = packed[a + 4 : b]
    for word in new if not plain else [w for w in new if _DIVIDER in w]:
        known[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes()
    packed = [known[w] for w in words]
    at = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _short_texts(definition: str, kept: list[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(definition), {}
        for batch in batches:
            texts = pc.fill_null(batch.column("_text"), "")
            total = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
            row = 0
            while row < len(texts):
                end = max(row + 1, int(np.searchsorted(total, total[row] + _BLOCK_CHARS, side="right")) - 1)
                spaced = pc.replace_substring_regex(texts.slice(row, end - row), r"([A-Za-z])([.,;:!?])", r"\1 \2")
                words = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
                coded = words.flatten().dictionary_encode()
                taken = _encode_words(tokenizer, coded.dictionary.to_numpy(zero_copy_only=False).tolist(), known).take(coded.indices)
                at = taken.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
                tokens = pa.ListArray.from_arrays(pa.array(at - at[0], pa.int32()), taken.flatten())
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, end - row) for c in batch.columns[:-1]), tokens, _decode(definition, tokens)],
                    [*kept, "ids", "decoded"])
                row = end

    return encode


def _pieces(definition: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for row in range(len(batch)):
                piece = batch.slice(row, 1)
                text = piece.column("_piece")[0].as_py()
                found = encode_span(tokenizer, text, 0, len(text))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns, *(pa.array([x], pa.list_(pa.int32())) for x in found)],
                    [*piece.schema.names, "_ids", "_starts", "_ends"])

    return encode


def _joined(definition: str, kept: list[str]):
    def join(table: pa.Table) -> pa.Table:
        tokenizer = load_tokenizer(definition)
        table = table.sort_by("_at")
        parts = table.column("_piece").to_pylist()
        cuts = [0, *np.cumsum([len(p) for p in parts]).tolist()]
        pieces = [
            (ids, [a + cut for a in starts], [b + cut for b in ends])
            for cut, ids, starts, ends in zip(cuts, *(table.column(c).to_pylist() for c in ("_ids", "_starts", "_ends")))
        ]
        ids = join_pieces(tokenizer, "".join(parts), cuts, pieces)[0]
        found = pa.array([ids], pa.list_(pa.int32()))
        return table.slice(0, 1).select(kept).append_column("ids", found).append_column("decoded", _decode(definition, found))

    return join


def encode_and_decode(
    documents: DataFrame, tokenizer_json: str, *, key: str = "doc_id", piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """Token ids of every whole ``text``, and the text that they decode to.

    ``tokenizer_json`` is the path of a tokenizer definition that the Spark
    driver can read; tasks get its contents.  Returns ``key``, ``ids`` (array
    of int) and ``decoded``, equal to what the tokenizer itself returns
    without adding special tokens.  A null text counts as empty and has no
    ids.  ``key`` must be unique among texts longer than ``piece_chars``.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = f.read()
    rows = documents.select(F.col(key), F.col("text").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    result = f"`{key}` {kind}, ids array<int>, decoded string"
    long = F.length("_text") > piece_chars
    short_rows = rows.where(~F.coalesce(long, F.lit(False))).mapInArrow(_short_texts(definition, [key]), result)
    pieces = (
        rows.where(long)
        .select(key, "_text", F.explode(F.sequence(F.lit(0), F.floor((F.length("_text") - 1) / piece_chars))).alias("_at"))
        .select(key, "_at", F.substring("_text", F.col("_at") * piece_chars + 1, F.lit(piece_chars)).alias("_piece"))
        .repartition(key, "_at")
        .mapInArrow(_pieces(definition), f"`{key}` {kind}, _at long, _piece string, _ids array<int>, _starts array<int>, _ends array<int>")
    )
    return short_rows.unionByName(pieces.groupBy(key).applyInArrow(_joined(definition, [key]), result))
