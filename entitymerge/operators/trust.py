"""How far each source can be trusted, and how credible each value is that it reports.

Sources confirm or contradict each other about the same location.  A value is
as credible as the sources behind it, and a source is as trustworthy as its
values are credible, so both are found together as a fixed point.

The rounds never touch the records again.  What a source's trust depends on
is only which sources stand behind each value and how many values each source
claims there.  The records are reduced once to counts of these patterns, of
which there are few, and the rounds run over the counts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.similarity import token_sort
from entitymerge.functions.text import blank_to_null, phone_digits
from entitymerge.session import checkpoint_dir

LOCATION = ("domain", "country_name", "city")
FIELDS = ("name", "address", "region_name", "phone")
TAGS = ("GG", "FB", "WB")
#: A fixed point is reached when no trust moves by more.
SETTLED = 1e-9


def values_with_sources(records: DataFrame) -> DataFrame:
    """Every distinct value of each location and field, with the sources that claim it and all claims of that field.

    ``sources`` are the value's tags; ``claims`` counts, in the order of
    :data:`TAGS`, how many values each source claims for the location and field.
    """
    value = {f: blank_to_null(phone_digits(f) if f == "phone" else token_sort(f)) for f in FIELDS}
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), v.alias("value")) for f, v in value.items()])).alias("p")
    located = records.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LOCATION]))
    values = located.select("source", *LOCATION, pairs).where("p.value IS NOT NULL").groupBy(*LOCATION, "p.field", "p.value").agg(
        F.sort_array(F.collect_set("source")).alias("sources"))
    totals = values.groupBy(*LOCATION, "field").agg(
        F.array(*[F.count_if(F.array_contains("sources", t)) for t in TAGS]).alias("claims"))
    return values.join(totals, [*LOCATION, "field"])


def settle(values: DataFrame) -> dict[str, float]:
    """Each source's trust over all values.

    All start at 1.  A value's belief is its sources' share of the trust of
    all claims; a source's new trust is the mean belief of its values where
    another source claims something too.  A source that is never compared keeps 1.
    """
    checkpoint_dir(values.sparkSession)
    compared = F.size(F.filter("claims", lambda n: n > 0)) > 1
    patterns = values.where(compared).groupBy("sources", "claims").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    trust = dict.fromkeys(TAGS, 1.0)
    while True:
        believed = F.col("n") * _belief(trust)
        sums = patterns.agg(*[F.try_divide(
            F.sum(F.when(F.array_contains("sources", t), believed)), F.sum(F.when(F.array_contains("sources", t), F.col("n")))).alias(t) for t in TAGS]).first()
        new = {t: 1.0 if sums[t] is None else sums[t] for t in TAGS}
        moved = max(abs(new[t] - trust[t]) for t in TAGS)
        trust = new
        if moved <= SETTLED:
            return trust


def _belief(trust: dict[str, float]) -> Column:
    """The trust in a value's sources as a share of that in all claims."""
    own = [F.when(F.array_contains("sources", t), trust[t]).otherwise(0.0) for t in TAGS]
    everything = [F.col("claims")[k] * F.lit(trust[t]) for k, t in enumerate(TAGS)]
    return reduce(add, own) / reduce(add, everything)


def beliefs(values: DataFrame, trust: dict[str, float]) -> DataFrame:
    """How credible each value is, between 0 and 1; the beliefs of one location and field add up to 1."""
    return values.select(*LOCATION, "field", "value", "sources", _belief(trust).alias("belief"))
