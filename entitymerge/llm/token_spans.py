"""Token counts of a document's sections from one encoding of the whole document.

Encoding each section alone gives other tokens than the model sees, because
tokens can cross section borders.  Here the whole document is encoded once.
The lengths of its tokens give their spans, which are joined to the spans of
the sections.  A token that crosses a border belongs to the section that
holds most of its bytes, or to the earliest of those that hold equally many.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split before merging; the rank files were made with this pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(ranks: bytes, pattern: str):
    """A byte-level encoder from a rank file's contents, and the byte length of each token."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}), lengths


def attribute(ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give tokens that end at ``ends`` to the sections between neighbouring ``borders``.

    Returns per section the tokens it gets and how many of them cross a border.
    """
    sections = len(borders) - 1
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    first = np.searchsorted(borders, starts, side="right") - 1
    last = np.searchsorted(borders, ends, side="left") - 1
    owner = first.copy()
    for token in np.flatnonzero(last > first):
        held = np.minimum(borders[first[token] + 1 : last[token] + 2], ends[token]) - np.maximum(
            borders[first[token] : last[token] + 1], starts[token])
        owner[token] += int(held.argmax())
    return np.bincount(owner, minlength=sections), np.bincount(owner[last > first], minlength=sections)


def _count(ranks: bytes, pattern: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = load_encoding(ranks, pattern)
        for batch in batches:
            parts = batch.column(1)
            texts = parts.flatten()
            sizes = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy())])
            at = np.concatenate([[0], np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(parts), 0).to_numpy())])
            tokens, crossing = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for row in np.flatnonzero(np.diff(at)):
                a, b = at[row], at[row + 1]
                whole = "".join(t or "" for t in texts.slice(a, b - a).to_pylist())
                ends = np.cumsum(lengths[encoding.encode_ordinary(whole)]) if whole else np.zeros(0, np.int64)
                tokens[a:b], crossing[a:b] = attribute(ends, sizes[a : b + 1] - sizes[a])
            offsets = pa.array(at, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (np.diff(sizes), tokens, crossing))],
                [batch.schema.names[0], "bytes", "tokens", "crossing"])

    return count


def section_token_counts(
    documents: DataFrame, sections: str, rank_file: str, *, key: str = "doc_id", pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokens of each section of each document.

    ``sections`` names an array of strings that together are the document.
    Returns ``key``, ``section`` (from 0), ``n_bytes``, ``n_tokens`` and
    ``n_crossing`` (those of its tokens that reach into another section).  A
    null string is an empty section; a document whose array is null or empty
    gives one row with section 0 and zeros.  The counts of a document's
    sections add up to the tokens of the whole document.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()
    rows = documents.select(F.col(key), F.col(sections).alias("_sections"))
    counted = rows.mapInArrow(
        _count(ranks, pattern), f"`{key}` {rows.schema[0].dataType.simpleString()}, bytes array<long>, tokens array<long>, crossing array<long>")
    none = F.lit(0).cast("long")
    return counted.select(key, F.posexplode_outer(F.arrays_zip("bytes", "tokens", "crossing"))).select(
        key, F.coalesce("pos", F.lit(0)).alias("section"), F.coalesce("col.bytes", none).alias("n_bytes"),
        F.coalesce("col.tokens", none).alias("n_tokens"), F.coalesce("col.crossing", none).alias("n_crossing"))


def lines(text: str = "text"):
    """Column: the lines of a text, each with its line end."""
    return F.split(F.col(text), "(?<=\n)")
