"""Exact duplicates by progressive refinement: length, then the hash of a prefix, then the hash of the whole text.

Each level looks only at documents that the level before could not tell apart,
so whole texts are hashed only where length and prefix are shared.  Texts are
never shuffled: a level passes on which keys occur more than once, as a table
of bits whose size does not depend on the data, and the next level reads the
documents again behind that gate.  Different keys may share a bit; such a
document merely gets its whole text hashed, and the last level decides by
SHA-256.  The gate tells about 67 million repeated keys apart; with many more
of them it spares less work, and the results stay the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitymerge.session import checkpoint_dir

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
PREFIX_CHARS = 128
#: 64-bit words of a gate; the gate is broadcast and never larger than this.
GATE_WORDS = 1 << 20
#: A group with more than this share of all grouped rows is dealt over several tasks.
SHARES = 1024


def bare(text: str | Column) -> Column:
    """The text without white space; null becomes empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def _word(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(GATE_WORDS)).cast("int")


def _bit(key: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(`{key}`), 58) as int))")


def behind_gate(rows: DataFrame, key: str) -> DataFrame:
    """Add ``_shared``: whether ``key`` may occur in more than one row (never false if it does).

    A null key is not shared.
    """
    repeated = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    gate = repeated.groupBy(_word(key).alias("_word")).agg(F.bit_or(_bit(key)).alias("_bits"))
    found = rows.join(F.broadcast(gate), _word(key) == F.col("_word"), "left")
    shared = F.col(key).isNotNull() & F.coalesce(F.col("_bits").bitwiseAND(_bit(key)) != 0, F.lit(False))
    return found.select(*rows.columns, shared.alias("_shared"))


def with_groups(rows: DataFrame, groups: DataFrame, on: str, size: str, spread: list[str]) -> DataFrame:
    """Left-join every row with the one row of its group, without holding a large group in one task.

    ``size`` is the groups' column with their number of rows.  The row of a
    group above the share of :data:`SHARES` is copied, and the group's rows
    are dealt over the copies by a hash of ``spread``.  At most ``SHARES``
    groups can be that large, so their list is broadcast.
    """
    share = F.greatest(groups.agg(F.sum(size) / SHARES).scalar(), F.lit(1.0))
    parts = groups.withColumn("_parts", F.ceil(F.col(size) / share).cast("int"))
    large = parts.where("_parts > 1").select(F.col(on).alias("_large"), F.col("_parts").alias("_over"))
    over = F.when(F.col(on).isNull(), SHARES).otherwise(F.coalesce("_over", F.lit(1)))
    dealt = rows.join(F.broadcast(large), F.col(on) == F.col("_large"), "left").withColumn(
        "_part", F.pmod(F.xxhash64(on, *spread), over).cast("int"))
    copies = parts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")
    return dealt.join(copies, [on, "_part"], "left").drop("_part", "_large", "_over")


def exact_duplicates(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", keep: list[str] | None = None, prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Groups of documents whose texts are equal but for white space.

    Returns one row per input row, with ``key``, the columns ``keep``, and
    ``keep_id`` (key of the row that stays for its group), ``group_size``
    (long) and ``kept``.  The row with the longest original text stays, the
    smallest key among equals.  A null text counts as empty, and all empty
    texts are one group.  Rows that repeat a key are rows of their own; those
    that tie for the place are all kept.  An empty table gives no rows.
    """
    checkpoint_dir(documents.sparkSession)
    extra = [F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep or [])]
    carried = [f"_keep{i}" for i in range(len(extra))]
    rows = documents.select(F.col(key).alias("_key"), *extra, F.col(text).alias("_text"))

    length = rows.withColumn("_length", F.length(bare("_text")))
    prefix = F.xxhash64("_length", F.substring(bare("_text"), 1, prefix_chars))
    by_prefix = behind_gate(length, "_length").withColumn("_prefix", F.when(F.col("_shared"), prefix)).drop("_shared")
    whole = F.unhex(F.sha2(bare("_text"), 256))
    hashed = behind_gate(by_prefix, "_prefix").select(
        "_key", *carried, F.coalesce(F.length("_text"), F.lit(0)).alias("_chars"), F.when(F.col("_shared"), whole).alias("_whole"),
    ).checkpoint()
    first = F.struct((-F.col("_chars")).alias("less"), F.col("_key").alias("key"))
    groups = hashed.where("_whole IS NOT NULL").groupBy("_whole").agg(
        F.count(F.lit(1)).alias("_size"), F.min(first).alias("_first")).where("_size > 1")
    stays = F.col("_size").isNull() | first.eqNullSafe(F.col("_first"))
    return with_groups(hashed, groups, "_whole", "_size", ["_key"]).select(
        F.col("_key").alias(key), *[F.col(a).alias(b) for a, b in zip(carried, keep or [])],
        F.when(F.col("_size").isNull(), F.col("_key")).otherwise(F.col("_first.key")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"), stays.alias("kept"),
    )
