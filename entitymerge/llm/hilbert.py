"""Shards of documents in the order of a Hilbert curve through their metadata.

Each dimension is quantised by its own quantiles, so every step along it holds
about equally many rows.  Neighbours on the curve are near each other in all
dimensions, so a file cut from it covers a small box of the metadata and
readers can skip it by its column statistics, whichever dimension they filter.

Ranks along the curve need no global sort.  Rows are counted per curve cell
and slice of the key's hash, the counts are summed up along the curve, and
rows are numbered only within their slice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Slices of one curve cell; a cell can hold many rows that are alike in all dimensions.
SLICES = 32


def curve_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Hilbert index of each row of ``points``, whose coordinates have ``bits`` bits (Skilling's transform)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q, p = 1 << level, (1 << level) - 1
        for i in range(n):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(x[i] & q, p, swap)
            if i:
                x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = index * 2 + (x[i] >> level & 1)
    return index


def _number(rows: DataFrame, name: str) -> Column:
    """The column as a number in the same order; a string by its first seven bytes."""
    if isinstance(rows.schema[name].dataType, StringType):
        head = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(name).cast("double")


def hilbert_shards(rows: DataFrame, key: str, dimensions: list[str], n_shards: int, *, bits: int = 6) -> DataFrame:
    """Cut ``rows`` into ``n_shards`` runs of the curve, with counts at most one apart.

    Adds ``hilbert`` (the row's index on the curve), ``shard`` (from 0) and
    ``slot`` (place in the shard, gapless from 0); columns of these names are
    replaced.  Nulls sort first in their dimension.  Rows with equal keys are
    ordered by their other columns, and fully equal rows are interchangeable.
    """
    if len(dimensions) * bits > 36:
        raise ValueError("dimensions times bits must not exceed 36")
    rows = rows.select(*[c for c in rows.columns if c not in ("hilbert", "shard", "slot")])
    numbers = [_number(rows, d) for d in dimensions]
    steps = [k / 2**bits for k in range(1, 2**bits)]
    found = rows.select(*[F.percentile_approx(n, steps, 1000).alias(f"c{k}") for k, n in enumerate(numbers)]).first()
    cuts = [list(cut or []) for cut in found]

    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        # A coordinate is the number of cuts at or below the value.
        levels = [np.searchsorted(cut, column.to_numpy(), side="right") for cut, column in zip(cuts, columns)]
        return pd.Series(curve_index(np.stack(levels, axis=1), bits))

    placed = rows.withColumn("hilbert", index(*[F.coalesce(n, F.lit(float("-inf"))) for n in numbers])).withColumn(
        "_slice", F.pmod(F.xxhash64(key), F.lit(SLICES)))
    coarse = F.shiftright("hilbert", max(0, len(dimensions) * bits - 12)).alias("_cell")
    sizes = placed.groupBy("hilbert", "_slice").agg(F.count(F.lit(1)).alias("_n")).select("*", coarse)
    cells = sizes.groupBy("_cell").agg(F.sum("_n").alias("_cell_n"))  # at most 4,096 rows
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(
        "_cell", F.coalesce(F.sum("_cell_n").over(before), F.lit(0)).alias("_cell_start"), F.sum("_cell_n").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_cell").orderBy("hilbert", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(cells, "_cell").select(
        "hilbert", "_slice", (F.col("_cell_start") + F.col("_before")).alias("_start"), "_total")
    others = [c for c in rows.columns if c != key]
    order = Window.partitionBy("hilbert", "_slice").orderBy(key, *others)
    ranked = placed.withColumn("_row", F.row_number().over(order)).join(starts, ["hilbert", "_slice"]).withColumn(
        "_rank", F.col("_start") + F.col("_row") - 1)
    shard = F.expr(f"_rank * {n_shards} div _total")
    return ranked.withColumn("shard", shard.cast("int")).select(
        *rows.columns, "hilbert", "shard", (F.col("_rank") - F.expr(f"(shard * _total + {n_shards - 1}) div {n_shards}")).alias("slot"))


def write_shards(rows: DataFrame, path: str, n_shards: int) -> None:
    """Write rows that have ``shard`` and ``slot`` as one folder for each shard, in curve order."""
    rows.repartition(n_shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
