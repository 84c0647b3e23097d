"""Benchmark decontamination by spaced seeds.

A seed is a fixed mask over a run of words: words under a 1 are hashed, words
under a 0 may differ.  A benchmark passage copied with some words replaced
still shares a seed with its source wherever the replaced words fall under
zeros.  The masks are chosen so that this holds for some place of some mask
however the tolerated number of replaced words is spread.  Seeds shared by a
document and a benchmark item give the alignment of the two, and the words
around it are then compared one by one.

Most documents share no seed with any item.  A bit table of fixed size, filled
from the benchmark's seeds, tells so inside the scan of the documents; what
passes it is joined to the benchmark's seeds, so no answer depends on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.llm.text_arrays import blocks, mix, word_hashes
from entitymerge.session import checkpoint_dir

#: By number of words: masks of which one fits wherever up to a fifth of so many words are replaced.
MASKS = {
    20: ("1101111", "111010011", "100100011101"),
    15: ("110111", "10101011"),
    10: ("11111", "110111", "11010011"),
    5: ("1111", "10111", "11011", "11101"),
}
#: Bits of the table that screens documents; this bounds what is broadcast to 2 MB.
SCREEN_BITS = 1 << 24
#: Keys of matched documents that are broadcast at most; beyond, texts are shuffled to them.
BROADCAST_KEYS = 500_000


def masks_for(n_words: int, share: float) -> tuple[str, ...]:
    """Masks of which at least one fits between the replaced words of any run of ``n_words`` with ``share`` of them alike."""
    replaced = max(k for k in range(n_words + 1) if n_words - k >= share * n_words)
    for size, masks in MASKS.items():
        if size <= n_words and replaced <= size // 5:
            return masks
    # Replaced words cut the others into one run more than there are replaced words; the longest has the mean length at least.
    return ("1" * math.ceil((n_words - replaced) / (replaced + 1)),)


def _seeds(words: np.ndarray, at: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes and the words they start at, without runs that leave their text."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, int(mask, 2), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = np.flatnonzero(text[:n] == text[len(mask) - 1 :])
    return mix(total[place]), place


def _benchmark_seeds(window: int, share: float, min_words: int):
    """Seeds of each item by the masks for its length."""
    by_size = [(), *(masks_for(n, share) if n >= min(min_words, window) else () for n in range(1, window + 1))]

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, byte_at in blocks(batch.column(1)):
                words, _, _, at = word_hashes(data, byte_at)
                sizes = np.minimum(np.diff(at), window)
                for mask in sorted({m for size in np.unique(sizes) for m in by_size[size]}):
                    found, place = _seeds(words, at, mask)
                    item = np.searchsorted(at, place, side="right") - 1
                    own = np.array([mask in masks for masks in by_size])[sizes[item]]
                    found, place, item = found[own], place[own], item[own]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + item)), pa.array(found.view(np.int64)), pa.array(place - at[item])],
                        ["item", "seed", "item_word"])

    return seeds


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, byte_at in blocks(batch.column(1)):
            words, _, _, at = word_hashes(data, byte_at)
            lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(words.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), lists], ["item", "item_words"])


def _screened(masks: list[str], shared, bits: int):
    """Documents' seeds that the table has, with the words that stand there."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for row, _, data, byte_at in blocks(batch.column(1)):
                words, _, _, at = word_hashes(data, byte_at)
                hits, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for mask in masks:
                    found, place = _seeds(words, at, mask)
                    passed = np.ones(len(found), bool)
                    for bit in (found % np.uint64(bits), (found >> np.uint64(32)) % np.uint64(bits)):
                        passed &= (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    hits.append(found[passed])
                    places.append(place[passed])
                place = np.concatenate(places)
                if len(place):
                    doc = np.searchsorted(at, place, side="right") - 1
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + doc)), pa.array(np.concatenate(hits).view(np.int64)), pa.array(place - at[doc])],
                        ["document", "seed", "word"])

    return screen


def _bit_table(seeds: DataFrame, bits: int) -> bytes:
    """Bits of all seeds; what reaches the driver is at most one number for each byte of the table."""
    seed = F.col("seed")
    low = F.explode(F.array(F.pmod(seed, F.lit(bits)), F.pmod(F.shiftrightunsigned(seed, 32), F.lit(bits))))
    table = np.zeros(bits // 8, np.uint8)
    rows = (
        seeds.select(low.alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("value")).toPandas()
    )
    table[rows["byte"].to_numpy(np.int64)] = rows["value"].to_numpy(np.int64).astype(np.uint8)
    return table.tobytes()


def _longest_overlap(window: int, share: float):
    """Compare words at each alignment; keep the best passage with ``share`` of some ``window`` words alike."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(len(batch)):
                row = {c: batch.column(c)[k] for c in ("document", "item", "shifts", "words", "item_words")}
                # Views of the batch: a long text never becomes a list of Python numbers.
                doc, item = (row[c].values.to_numpy() for c in ("words", "item_words"))
                size = min(window, len(item))
                passages = []
                for shift in row["shifts"].as_py():
                    first, end = max(0, -shift), min(len(item), len(doc) - shift)
                    if end - first < size:
                        continue
                    same = doc[first + shift : end + shift] == item[first:end]
                    sums = np.concatenate([[0], np.cumsum(same)])
                    good = np.flatnonzero(sums[size:] - sums[:-size] >= share * size)
                    if len(good):
                        a, b = int(good[0]), int(good[-1]) + size
                        passages.append((-int(same[a:b].sum()), a + first + shift, b - a))
                if passages:
                    n_same, first_word, n_words = min(passages)
                    rows.append((row["document"].as_py(), row["item"].as_py(), first_word, n_words, -n_same))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("document").type), pa.array(columns[1], batch.schema.field("item").type),
                 *(pa.array(c, pa.int64()) for c in columns[2:])],
                ["document", "item", "first_word", "n_words", "n_same"])

    return compare


def contaminated_passages(
    documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", item_key: str = "item_id",
    window: int = 20, share: float = 0.8, min_words: int = 1, screen_bits: int = SCREEN_BITS,
) -> DataFrame:
    """Passages of ``benchmark`` that stand in ``documents``, up to replaced words.

    Both tables have a ``text``.  A passage counts if in some run of
    ``window`` aligned words (the whole item, if shorter) at least ``share``
    are equal, wherever the others stand.  ``share`` must be above 0.  Case
    and punctuation do not count.  Items of fewer than ``min_words`` words are
    left out: a word or two stand in many documents by chance.

    Returns one row per document and item: ``key``, ``item_key``,
    ``first_word`` (from 0), ``n_words`` and ``n_same`` of the best passage.
    Null and empty texts match nothing.  Keys must be unique.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    docs = documents.select(F.col(key).alias("document"), "text").where("text IS NOT NULL")
    items = benchmark.select(F.col(item_key).alias("item"), "text").where("text IS NOT NULL")
    kind, item_kind = docs.schema[0].dataType.simpleString(), items.schema[0].dataType.simpleString()
    item_words = items.mapInArrow(_hash_words, f"item {item_kind}, item_words array<long>")
    # At most ``window`` numbers; documents are not searched by masks that no item needs.
    sizes = [r["n"] for r in item_words.select(F.least(F.size("item_words"), F.lit(window)).alias("n")).where(
        F.col("n") >= min(min_words, window)).where("n > 0").distinct().collect()]
    masks = sorted({mask for n in sizes for mask in masks_for(n, share)})
    seeds = items.mapInArrow(_benchmark_seeds(window, share, min_words), f"item {item_kind}, seed long, item_word long")
    table = spark.sparkContext.broadcast(_bit_table(seeds, screen_bits))
    found = docs.mapInArrow(_screened(masks, table, screen_bits), f"document {kind}, seed long, word long")
    alignments = found.join(seeds, "seed").select("document", "item", (F.col("word") - F.col("item_word")).alias("shift")).distinct().checkpoint()
    pairs = alignments.groupBy("document", "item").agg(F.collect_list("shift").alias("shifts"))
    matched = alignments.select("document").distinct()
    if matched.count() <= BROADCAST_KEYS:
        matched = F.broadcast(matched)
    words = docs.join(matched, "document", "left_semi").mapInArrow(
        _hash_words, f"item {kind}, item_words array<long>").toDF("document", "words")
    compared = pairs.join(item_words, "item").join(words, "document").mapInArrow(
        _longest_overlap(window, share), f"document {kind}, item {item_kind}, first_word long, n_words long, n_same long")
    return compared.withColumnsRenamed({"document": key, "item": item_key})
