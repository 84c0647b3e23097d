"""Removal of repeated passages by merging Burrows-Wheeler transforms.

A passage is repeated if its ``length`` bytes also start anywhere else.  Two
equal passages also have the same anchor: the place of their smallest hash
over short byte runs.  So the passages of a text fall into runs that share an
anchor, about one for 85 bytes, and only runs with the same anchor can repeat
each other.  Most anchors occur once, and most others only in equal runs;
those are settled by counting.

What remains is text around the edges of repeats.  The texts of all runs that
share an anchor are dealt into two shards.  Each shard gets its sorted
suffixes and their Burrows-Wheeler transform.  The two are merged without
sorting suffixes again: an interleaving by the first byte is refined round by
round.  The transform leads from each suffix to the one a number of bytes
later, whose block tells how the bytes after the known ones compare, so each
round doubles the length of the compared prefixes.  Blocks of suffixes that
are still together after ``length`` bytes are the repeated passages.

An anchor with very many different runs is not gathered in one task; its
passages are counted by their hashes.
"""

from __future__ import annotations


from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.llm.text_arrays import power_tables, blocks, mix, utf8

LENGTH = 200
GRAM = 32
#: Different runs of one anchor that a task merges; more are counted by hash.
MERGED_RUNS = 5000
_SEGMENT = 1 << 22
_CHUNK = 1 << 18


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros(len(data) + 1, np.uint64)
    power, inverse = power_tables(len(data) + 1)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return sums, inverse


def anchored_runs(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring passages with one anchor in a block of texts.

    Returns first byte (in ``data``), number of passages, hash of the anchor
    and hash of all bytes of the run with the anchor's place in it.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums, inverse = _hashes(data)
    grams = mix((sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1])
    low = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    anchor = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int8)
    sizes = np.diff(at)
    some = sizes >= length
    np.add.at(inside, at[:-1][some], 1)
    np.add.at(inside, at[1:][some] - length + 1, -1)
    valid = np.cumsum(inside[:-1]) > 0
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    start = np.flatnonzero(change & valid)
    stop = np.ones(len(anchor), bool)
    stop[:-1] = change[1:] | ~valid[1:]
    end = np.flatnonzero(stop & valid)
    whole = mix((sums[end + length] - sums[start]) * inverse[start] + mix(((anchor[start] - start) * 1024 + end - start).astype(np.uint64)))
    return start, end - start + 1, grams[anchor[start]], whole


def _runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, at in blocks(batch.column(1)):
                # One text can be longer than an anchor's place can say; its segments share length - 1 bytes.
                for low in range(0, max(1, len(data) - length + 1), _SEGMENT):
                    part = data[low : low + _SEGMENT + length - 1]
                    start, n, anchor, whole = anchored_runs(part, at if len(at) > 2 else np.array([0, len(part)]), length)
                    text = np.searchsorted(at, start + low, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + text)), pa.array(start + low - at[text]), pa.array(n.astype(np.int32)),
                         pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))], ["doc", "start", "n", "anchor", "whole"])

    return runs


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of sorted texts: the byte before each sorted suffix plus 1 (0 at a text's start).

    Also returns the text and the place of each suffix.  Each text ends in a
    symbol of its own that sorts before all bytes, in the order of the texts.
    """
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    rank = data.astype(np.int64) + len(texts)
    rank[ends] = np.arange(len(texts))
    base = len(texts) + 256
    span = 1
    while base ** (2 * span) < 1 << 62:  # whole words of bytes at once, as far as they fit a number
        rank[:-span] = rank[:-span] * base**span + rank[span:]
        rank[-span:] *= base**span
        span *= 2
    rank = np.unique(rank, return_inverse=True)[1]
    while True:
        key = rank * len(data)
        key[:-span] += rank[span:]
        order = np.argsort(key, kind="stable")
        new = np.ones(len(data), np.int64)
        new[0] = 0
        new[1:] = key[order[1:]] != key[order[:-1]]
        new = np.cumsum(new)
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(data) - 1:
            break
        span *= 2
    text = np.searchsorted(ends, order)
    place = order - np.concatenate([[0], ends[:-1] + 1])[text]
    return np.where(place == 0, 0, data[order - 1].astype(np.int16) + 1).astype(np.uint8), text, place


def _interleave(keys: list[np.ndarray]) -> list[np.ndarray]:
    """Number the different keys of two sorted arrays in their common order."""
    both = np.concatenate(keys)
    order = np.argsort(both, kind="stable")  # joins two sorted runs, which takes linear time
    ordered = both[order]
    number = np.zeros(len(both), np.int64)
    number[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
    return np.split(number, [len(keys[0])])


def merge(transforms: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Interleave the sorted suffixes of two transforms by their first ``length`` bytes.

    Returns for each suffix of each transform its block: suffixes of either
    shard that begin with the same ``length`` bytes have the same one.  A
    suffix that ends before is in a block of its own.
    """
    steps = [[np.argsort(t, kind="stable")] for t in transforms]  # from a suffix to the one a byte later
    texts = [int((t == 0).sum()) for t in transforms]
    keys = [np.sort(t).astype(np.int64) + sum(texts) for t in transforms]
    keys[0][: texts[0]] = np.arange(texts[0])
    keys[1][: texts[1]] = np.arange(texts[0], sum(texts))
    block, done = _interleave(keys), 1
    while done < length:
        ahead = min(done, length - done)
        jumps = []
        for own in steps:
            jump = np.arange(len(own[0]))
            for bit, step in enumerate(own):
                if ahead >> bit & 1:
                    jump = step[jump]
            jumps.append(jump)
        total = sum(map(len, block)) + 1
        block = _interleave([b * total + b[j] for b, j in zip(block, jumps)])
        done += ahead
        for own in steps:
            own.append(own[-1][own[-1]])
    return block


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each of several different texts, where passages start that also start elsewhere in them."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    shards = [order[0::2], order[1::2]]
    parts = [transform([texts[k] for k in s]) for s in shards if s]
    if len(parts) == 1:
        parts.append(tuple(np.zeros(0, a.dtype) for a in parts[0]))
    block = merge([p[0] for p in parts], length)
    size = np.bincount(np.concatenate(block))
    out = [np.zeros(max(0, len(t) - length + 1), bool) for t in texts]
    for k, (_, text, place) in enumerate(parts):
        again = size[block[k]] > 1
        for t, p in zip(text[again].tolist(), place[again].tolist()):
            out[shards[k][t]][p] = True
    return out


def _stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _merged(length: int):
    """Merge the runs of each anchor; rows of an anchor follow each other."""

    def settle(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        out = [(a, w, s, e) for (a, w, _), flags in zip(rows, repeated_starts([r[2] for r in rows], length)) for s, e in _stretches(flags)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 4)], ["anchor", "whole", "low", "high"])

    def merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "bytes"))):
                if size > _CHUNK and row[0] != held[-1][0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield settle(held)

    return merge_all


def _cut(length: int, passages: bool):
    """Bytes of chosen runs of each text, or the hash of each of their passages."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = utf8(batch.column("text"))
            for first, runs in zip(at[:-1].tolist(), batch.column("runs").to_pylist()):
                rows = []
                for run in runs:
                    a = first + run["start"]
                    part = data[a : a + run["n"] + length - 1]
                    if passages:
                        sums, inverse = _hashes(part)
                        hashes = mix((sums[length:] - sums[:-length]) * inverse[: run["n"]]).view(np.int64).tolist()
                        rows += [(run["anchor"], run["whole"], h, k) for k, h in enumerate(hashes)]
                    else:
                        rows.append((run["anchor"], run["whole"], part.tobytes()))
                kinds = [pa.int64(), pa.int64(), *([pa.int64(), pa.int64()] if passages else [pa.binary()])]
                names = ["anchor", "whole", *(["hash", "low"] if passages else ["bytes"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return cut


def _keyed_texts(documents: DataFrame, key: str) -> DataFrame:
    """The side of every join with whole texts; as it is always the same, Spark shuffles it once."""
    return documents.select(F.col(key).alias("doc"), "text").where("doc IS NOT NULL")


def repeated_spans(documents: DataFrame, *, key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Spans of bytes covered by repeated passages: ``doc``, ``low`` and ``high`` (may overlap)."""
    docs = _keyed_texts(documents, key)
    kind = docs.schema[0].dataType.simpleString()
    runs = docs.where(F.octet_length("text") >= length).mapInArrow(_runs(length), f"doc {kind}, start long, n int, anchor long, whole long")
    anchors = runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("seen"), (F.min("whole") == F.max("whole")).alias("alike")).where("seen > 1").select("anchor", "alike")
    shared = runs.join(anchors, "anchor").persist()
    alike = shared.where("alike").select("doc", F.col("start").alias("low"), (F.col("start") + F.col("n") - 1 + length).alias("high"))

    mixed = shared.where("NOT alike")
    kinds = mixed.groupBy("anchor", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "start", "n")).alias("one"))
    many = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > MERGED_RUNS).alias("many"))
    kinds = kinds.join(many, "anchor").select("*", "one.*").persist()

    def texts(of: DataFrame) -> DataFrame:
        chosen = of.groupBy("doc").agg(F.collect_list(F.struct("anchor", "whole", "start", "n")).alias("runs"))
        return docs.join(chosen, "doc").select("text", "runs")

    few = texts(kinds.where("NOT many")).mapInArrow(_cut(length, False), "anchor long, whole long, bytes binary")
    merged = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_merged(length), "anchor long, whole long, low long, high long")
    passages = texts(kinds.where("many")).mapInArrow(_cut(length, True), "anchor long, whole long, hash long, low long")
    again = passages.groupBy("anchor", "hash").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1").select("anchor", "hash")
    counted = passages.join(again, ["anchor", "hash"]).select("anchor", "whole", "low", (F.col("low") + 1).alias("high"))
    copied = kinds.where("copies > 1").select("anchor", "whole", F.lit(0).cast("long").alias("low"), F.col("n").cast("long").alias("high"))
    parts = merged.union(counted).union(copied)
    edges = mixed.join(parts, ["anchor", "whole"]).select(
        "doc", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") - 1 + length).alias("high"))
    return alike.union(edges)


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = utf8(batch.column("text"))
        rows = []
        for first, end, spans in zip(at[:-1].tolist(), at[1:].tolist(), batch.column("spans").to_pylist()):
            flags = np.zeros(end - first + 1, np.int32)
            for span in spans or ():
                flags[span["low"]] += 1
                flags[span["high"]] -= 1
            gone = np.cumsum(flags[:-1]) > 0
            rows.append((_stretches(gone), data[first:end][~gone].tobytes() if gone.any() else data[first:end].tobytes()))
        spans = pa.array([[{"low": a, "high": b} for a, b in r[0]] for r in rows], pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(at)), spans, pa.array([r[1] for r in rows], pa.binary())], [batch.schema.names[0], "n_bytes", "removed", "kept"])


def remove_repeats(documents: DataFrame, *, key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Cut every byte that a repeated passage of ``length`` bytes covers.

    Returns ``key``, ``n_bytes``, ``removed`` (maximal spans ``low`` to
    ``high`` of bytes) and ``kept`` (the remaining bytes, which need not be
    valid UTF-8 at the cuts).  Passages lie within one text; two places in
    one text count, and all copies go.  A null text is empty.  Keys are unique;
    rows without a key are left out.
    """
    spans = repeated_spans(documents, key=key, length=length)
    by_doc = spans.groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    rows = _keyed_texts(documents, key).join(by_doc, "doc", "left")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_keep, f"doc {kind}, n_bytes long, removed array<struct<low:long,high:long>>, kept binary").withColumnRenamed("doc", key)
