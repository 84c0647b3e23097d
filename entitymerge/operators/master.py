"""The master table of companies: source records grouped by the identifiers they share.

A record has up to three identifiers: its name, domain and phone, each in
normal form.  Two records match when at least two identifiers are present in
both and equal; a company is a group of records connected by matches.

Comparing records pair by pair is not needed.  Every two identifiers of a
record form a node, and records match exactly when they share a node.  Only
records with all three identifiers have several nodes and so connect them.
Equal records are collapsed first, so repeats cost nothing.

A company's id is the smallest of its nodes, which are hashes of identifiers:
it does not depend on row order, and a company that gains records keeps its
id unless a new node happens to be smaller.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.similarity import token_sort
from entitymerge.functions.text import blank_to_null, normalize_domain, phone_digits
from entitymerge.operators.graph import smallest_connected
from entitymerge.session import checkpoint_dir

#: Raw columns that tell source records apart in the mapping table.
RECORD_COLUMNS = ("source", "domain", "country_name", "city", "name", "phone")
IDENTIFIERS = ("_name", "_domain", "_phone")


def identified(records: DataFrame) -> DataFrame:
    """Distinct source records with their number of ``copies``, normalised identifiers, and ``_nodes``.

    ``records`` has the columns of :data:`RECORD_COLUMNS`.  A node stands for
    two identifiers with their kinds; a record with fewer than two has none.
    """
    rows = records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.select(
        "*", blank_to_null(token_sort("name")).alias("_name"), normalize_domain("domain").alias("_domain"), phone_digits("phone").alias("_phone"))
    nodes = [
        # A control character ends the first value, so that no two pairs read alike.
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.substring(F.sha2(F.concat(F.lit(a + b), a, F.lit("\x1f"), b), 256), 1, 32))
        for a, b in combinations(IDENTIFIERS, 2)]
    return rows.withColumn("_nodes", F.array_compact(F.array(*nodes)))


def assign_companies(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map source records to companies.

    Returns the records that have a ``company_id``, with their normalised
    identifiers, and those that lack two identifiers.  Both hold each
    distinct record once with its number of ``copies``.
    """
    checkpoint_dir(records.sparkSession)
    rows = identified(records).checkpoint()
    # As bytes, nodes take half the room of their digits, and sort alike.
    linked = rows.where(F.size("_nodes") > 1).select(F.transform("_nodes", F.unhex).alias("nodes")).distinct()
    ends = linked.select(F.array_min("nodes").alias("low"), F.explode("nodes").alias("node"))
    # Most nodes belong to one record, or to records with the same smallest node.
    # Only smallest nodes that another node ties together are searched for connections.
    lowest = ends.groupBy("node").agg(F.min("low").alias("lowest")).checkpoint()
    tied = ends.join(lowest, "node").where("low != lowest").select("low", "lowest")
    found = smallest_connected(tied, "low", "lowest").withColumnRenamed("node", "lowest")
    classes = lowest.join(found, "lowest", "left").select("node", F.coalesce("smallest", "lowest").alias("smallest"))
    with_node = rows.where(F.size("_nodes") > 0).withColumn("_node", F.unhex(F.col("_nodes")[0])).drop("_nodes")
    mapped = with_node.join(classes, F.col("_node") == F.col("node"), "left").withColumn("company_id", F.lower(F.hex(F.coalesce("smallest", "_node"))))
    return (
        mapped.select("company_id", *RECORD_COLUMNS, "copies", *IDENTIFIERS),
        rows.where(F.size("_nodes") == 0).select(*RECORD_COLUMNS, "copies"),
    )


def company_master(mapped: DataFrame) -> DataFrame:
    """One row per company: its distinct identifiers, its sources and its number of source rows."""
    def values(column: str, name: str):
        return F.sort_array(F.collect_set(column)).alias(name)

    return mapped.groupBy("company_id").agg(
        values("_name", "names"), values("_domain", "domains"), values("_phone", "phones"), values("source", "sources"),
        F.sum("copies").alias("records"))
