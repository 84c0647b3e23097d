"""Connected components, of the domain-phone graph and of any edge list.

In the domain-phone graph, nodes are normalised domains and bare phone digit strings; every source row
with both links its domain to its phone(s).  Components are found by
alternating min-label propagation: each phone takes the smallest label of
its domains, then each domain the smallest label of its phones, until no
label changes.  A label is always a domain, so the final label of a
component is its smallest domain.  After each round every domain also takes
its label's own label (pointer jumping), which halves label chains, so long
paths converge in a logarithmic number of rounds rather than one round per
hop.

Each round is two joins against one-row-per-node label tables and two
grouped minimums (map-side combined, so a domain with millions of phones is
reduced inside each task).  The labels are checkpointed to the session's
checkpoint folder every round, which cuts the lineage and makes a lost
executor cost one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.text import normalize_domain, phone_digits
from entitymerge.session import checkpoint_dir


def domain_phone_edges(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Distinct (domain, phone) edges with both ends present."""
    parts = [
        listing.select(normalize_domain("domain").alias("domain"), phone_digits("phone").alias("phone")),
        listing.select(normalize_domain("domain").alias("domain"), phone_digits("raw_phone").alias("phone")),
        social.select(normalize_domain("domain").alias("domain"), phone_digits("phone").alias("phone")),
        website.select(normalize_domain("root_domain").alias("domain"), phone_digits("phone").alias("phone")),
    ]
    edges = parts[0]
    for p in parts[1:]:
        edges = edges.unionByName(p)
    return edges.where(F.col("domain").isNotNull() & F.col("phone").isNotNull()).distinct()


def connected_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component label of every domain and every phone of a bipartite edge list.

    Returns ``(domain_labels, phone_labels)`` with columns ``(domain, label)``
    and ``(phone, label)``.  Labels only ever shrink, so the rounds end.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select("domain").distinct().withColumn("label", F.col("domain")).checkpoint()
    while True:
        phone_labels = edges.join(labels, "domain").groupBy("phone").agg(F.min("label").alias("label"))
        proposed = edges.join(phone_labels, "phone").groupBy("domain").agg(F.min("label").alias("proposed"))
        stepped = labels.join(proposed, "domain", "left").select(
            "domain", F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
        )
        # Pointer jumping: a label is itself a domain with a label of its own.
        hop = stepped.select(F.col("domain").alias("via"), F.col("label").alias("via_label"))
        new = stepped.join(hop, stepped["label"] == hop["via"], "left").select(
            "domain",
            F.least(F.col("label"), F.coalesce(F.col("via_label"), F.col("label"))).alias("label"),
            (F.least(F.col("label"), F.coalesce(F.col("via_label"), F.col("label"))) < F.col("old")).alias("changed"),
        ).checkpoint()
        changed = new.where(F.col("changed")).limit(1).count()
        labels = new.select("domain", "label")
        if changed == 0:
            phone_labels = edges.join(labels, "domain").groupBy("phone").agg(F.min("label").alias("label"))
            return labels, phone_labels


def smallest_connected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that every node of an edge list is connected to.

    Returns ``node`` and ``smallest`` for each node but the smallest of its
    group.  Each round links the larger neighbours of every node to its
    smallest one, and then the smaller ones likewise, until every group is a
    star around its smallest node.  Rounds grow with the logarithm of the
    longest path.  Edges are checkpointed each round, so a lost executor
    costs one round.  Self-links and repeated edges do no harm.
    """
    checkpoint_dir(edges.sparkSession)
    stars = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("smallest")).where("node != smallest").distinct().checkpoint()
    seen = None
    while True:
        both = stars.union(stars.select("smallest", "node"))
        lowest = both.groupBy("node").agg(F.min("smallest").alias("low")).withColumn("low", F.least("node", "low"))
        up = both.where("smallest > node").join(lowest, "node").select(F.col("smallest").alias("node"), F.col("low").alias("smallest")).distinct()
        lowest = up.groupBy("node").agg(F.min("smallest").alias("low"))
        down = up.join(lowest, "node").where("smallest != low").select(F.col("smallest").alias("node"), F.col("low").alias("smallest"))
        stars = down.union(lowest).distinct().checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "smallest").cast("decimal(20,0)"))).first()
        if state == seen:
            return stars
        seen = state


def entity_components(listing: DataFrame, social: DataFrame, website: DataFrame) -> DataFrame:
    """Per linked domain: its component (smallest domain) and the component's size."""
    domain_labels, phone_labels = connected_components(domain_phone_edges(listing, social, website))
    n_domains = domain_labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("domains"))
    n_phones = phone_labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("phones"))
    return domain_labels.join(n_domains, "label").join(n_phones, "label").select(
        "domain", F.col("label").alias("component"), "domains", "phones")
