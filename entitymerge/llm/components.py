"""Finding all linked pairs inside groups, and the classes that links form.

Both steps keep every group out of single tasks: large groups are compared
tile by tile, and classes are found by joins and grouped minimums.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitymerge.session import checkpoint_dir

#: Rows of one group that a task compares with as many others at once.
TILE_ROWS = 1024
#: Size of the rows on each side of a comparison, where rows have one.
TILE_SIZE = 500_000
#: About how many rows of a large group are compared with the others first, and in how many of its groups a row takes part in that.
CHOSEN_ROWS, CHOSEN_GROUPS = 16, 4

#: Says which rows of the first array are linked to which of the second.
Similar = Callable[[pa.Array, pa.Array], np.ndarray]


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric relation, the first node that it is connected to."""
    label = np.arange(len(linked), dtype=np.int32)
    while True:
        low = np.where(linked, label[None, :], np.int32(len(label))).min(axis=1, initial=len(label))
        new = np.minimum(label, low)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _tiles(similar: Similar):
    """Compare the rows of each tile; rows of a tile follow each other in the input."""

    def links(ids: np.ndarray, weight: np.ndarray, upper: np.ndarray, one_block: bool, payload: pa.Array) -> list[np.ndarray] | None:
        a = np.arange(len(ids)) if one_block else np.flatnonzero(~upper)
        b = a if one_block else np.flatnonzero(upper)
        if not len(a) or not len(b) or len(ids) < 2:
            return None
        if one_block:
            linked = similar(payload, payload)
        else:
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[np.ix_(a, b)] = similar(payload.take(pa.array(a)), payload.take(pa.array(b)))
        linked = linked | linked.T
        np.fill_diagonal(linked, False)
        n = linked @ weight
        some = np.flatnonzero(n)
        return [ids[some], ids[_forest(linked)[some]], n[some]] if len(some) else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in itertools.chain(batches, [None]):  # the end settles the last tile
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = table if rest is None else pa.concat_tables([rest, table])
            if rest is None or not len(rest):
                continue
            group, low, high, block, ids, weight = (rest.column(c).to_numpy() for c in ("group", "low", "high", "block", "id", "weight"))
            keys = np.stack([group, low, high])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), *([len(rest)] if batch is None else [])]
            if len(cuts) > 1:
                payload = rest.column("payload").slice(0, cuts[-1]).combine_chunks()
                payload = pa.concat_arrays(payload.chunks) if isinstance(payload, pa.ChunkedArray) else payload
                upper = block == high
                found = [links(ids[s:e], weight[s:e], upper[s:e], low[s] == high[s], payload.slice(s, e - s)) for s, e in zip(cuts, cuts[1:])]
                if found := [f for f in found if f]:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "other", "links"])
                rest = rest.slice(cuts[-1])

    return compare


def _compared(dealt: DataFrame, rows: DataFrame, similar: Similar) -> DataFrame:
    """Compare the rows of ``dealt`` (``group``, ``id``, ``block``) with those of the first ``partners`` blocks of their group."""
    tiles = dealt.join(rows, "id").withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))).select(
        "group", F.least("block", "_with").alias("low"), F.greatest("block", "_with").alias("high"), "block", "id", "weight", "payload")
    return tiles.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id").mapInArrow(
        _tiles(similar), "id long, other long, links long")


def _dealt(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id", "group"), blocks).cast("int")


def links_in_groups(members: DataFrame, rows: DataFrame, similar: Similar, *, tile_rows: int = TILE_ROWS) -> DataFrame:
    """All links between the rows of each group, without listing the pairs.

    ``members`` has the longs ``group`` and ``id``, at most once each pair,
    and can have a ``size`` of each row; ``rows`` has for each ``id`` its
    ``weight`` (long) and the ``payload`` that ``similar`` compares.  A group
    of more than ``tile_rows`` rows, or of a larger size than ``TILE_SIZE``,
    is dealt into blocks, and each pair of blocks is a tile of its own, so no
    task holds a whole group.  Counting all links takes every pair of blocks:
    use :func:`connected_in_groups` where only the classes are needed.

    Returns for each tile the rows with links: ``id``, ``links`` (weight of
    the rows linked to it in this tile) and ``other``, the smallest row that it is connected to there.
    Sums of ``links`` count every pair of a group once; (``id``, ``other``)
    connect exactly what the links connect.
    """
    size = F.sum("size") / TILE_SIZE if "size" in members.columns else F.lit(0.0)
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_n"), size.alias("_size")).where("_n > 1")
    blocks = F.least("_n", F.ceil(F.greatest(F.col("_n") / tile_rows, "_size"))).cast("int")
    dealt = members.join(sizes, "group").select("group", "id", _dealt(blocks).alias("block"), blocks.alias("partners"))
    return _compared(dealt, rows, similar)


def connected_in_groups(members: DataFrame, rows: DataFrame, similar: Similar, *, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The :func:`classes` that links inside the groups form, without comparing all pairs of large groups.

    The rows of large groups are first compared with a few chosen ones, which
    connects nearly all of a cluster of near copies.  Classes that still meet
    in a large group are then compared with its largest class as a whole: once,
    however many groups they meet in, and without the pairs inside that class.
    Only the rows outside that class are compared pair by pair.
    """
    checkpoint_dir(members.sparkSession)
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = members.join(sizes, "group").select("group", "id", "n").checkpoint()
    small = _compared(sized.where(F.col("n") <= tile_rows).select("group", "id", F.lit(0).alias("block"), F.lit(1).alias("partners")), rows, similar)
    large = sized.where(F.col("n") > tile_rows)
    if large.isEmpty():
        return classes(small)

    # Block 0 has the chosen rows; they meet all blocks, and the others only them.
    largest_groups = F.slice(F.sort_array(F.collect_list(F.struct("n", "group")), asc=False), 1, CHOSEN_GROUPS)
    homes = large.groupBy("id").agg(largest_groups.alias("g")).select("id", F.inline("g"))
    chosen, others = F.pmod(F.xxhash64("group", "id"), F.ceil(F.col("n") / CHOSEN_ROWS)) == 0, F.ceil(F.col("n") / tile_rows).cast("int")
    near = _compared(homes.select(
        "group", "id", F.when(chosen, 0).otherwise(1 + _dealt(others)).alias("block"), F.when(chosen, 1 + others).otherwise(1).alias("partners")),
        rows, similar).checkpoint()

    found = classes(near)
    classed = large.select("id").distinct().join(found, F.col("id") == F.col("node"), "left").select("id", F.coalesce("class", "id").alias("class")).checkpoint()
    met = large.join(classed, "id").groupBy("group", "class").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    largest = met.groupBy("group").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = met.select("group", "class").join(largest.select("group", "largest"), "group").select("largest", "class").distinct()
    merged = pairs.join(classed, "class").select(F.col("largest").alias("group"), "id", (F.col("class") == F.col("largest")).alias("inside")).checkpoint()

    counts = merged.groupBy("group").agg(*[
        F.greatest(F.lit(1), F.ceil(F.count_if(which) / tile_rows)).cast("int").alias(name)
        for name, which in (("_inside", F.col("inside")), ("_outside", ~F.col("inside")))])
    rest = _compared(merged.join(counts, "group").select(
        "group", "id", F.when(F.col("inside"), F.col("_outside") + _dealt(F.col("_inside"))).otherwise(_dealt(F.col("_outside"))).alias("block"),
        F.when(F.col("inside"), F.col("_outside")).otherwise(F.col("_outside") + F.col("_inside")).alias("partners")), rows, similar)
    return classes(small.union(near).union(rest))


def classes(edges: DataFrame, a: str = "id", b: str = "other") -> DataFrame:
    """Connected components of an edge list: every node but the smallest of its class.

    Returns ``node`` and ``class`` (the smallest node).  Every round links each
    node's larger neighbours, then its smaller ones, to the smallest
    neighbour, until all edges of a class point to one node.  Rounds grow
    with the logarithm of the longest path.  The edges are checkpointed each
    round, so a lost executor costs one round.
    """
    checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = small.union(low).distinct().checkpoint()
        new = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if new == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("class"))
        state = new


def link_summary(links: DataFrame) -> DataFrame:
    """From the rows of ``links_in_groups``: ``id``, ``n_links`` and ``class`` (smallest id reachable by links)."""
    checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    found = classes(links)
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    return counts.join(found, F.col("id") == F.col("node"), "left").select("id", "n_links", F.coalesce("class", "id").alias("class"))


def class_members(found: DataFrame) -> DataFrame:
    """``group`` and ``id`` of every node of the classes, the smallest included."""
    return found.select(F.col("class").alias("group"), F.col("node").alias("id")).union(
        found.select("class", F.col("class").alias("id")).distinct())
