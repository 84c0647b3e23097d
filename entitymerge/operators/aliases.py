"""Address words that stand for each other, learned from addresses of the same company.

Two sources often write one address with a single differing word, such as
``12 Main St`` and ``12 Main Street``.  A replacement that several domains show
is taken as an alias.

Addresses are not compared pair by pair.  Each is written once for every word
with that word masked, and two addresses differ in at most that word exactly
when the masked forms are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.similarity import NON_WORD_PATTERN
from entitymerge.operators.joins import skew_join

PLACE = ("domain", "country_name", "city")
#: Domains that must show a replacement.
MIN_DOMAINS = 2
#: Stands for the masked word; no word holds it.
MASK = "*"


def _masked(rows: DataFrame, side: str) -> DataFrame:
    """Every address once for each of its words: the ``word`` and the address without it."""
    present = F.lit(True)
    for c in (*PLACE, "address"):
        present = present & F.col(c).isNotNull()
    words = F.filter(F.split(F.lower(F.regexp_replace("address", NON_WORD_PATTERN, " ")), " +"), lambda w: w != "")
    placed = rows.where(present).select(*PLACE, words.alias("words")).distinct().select(*PLACE, "words", F.posexplode("words").alias("at", "word"))
    rest = F.array_join(F.transform("words", lambda w, i: F.when(i == F.col("at"), F.lit(MASK)).otherwise(w)), " ")
    return placed.select(*[F.col(c).alias(f"{side}_{c}") for c in PLACE], rest.alias(f"{side}_rest"), F.col("word").alias(f"{side}_word")).distinct()


def address_aliases(cleaner: DataFrame, other: DataFrame) -> DataFrame:
    """Words of ``other``'s addresses with the words that stand for them in ``cleaner``'s.

    Both tables have the columns of :data:`PLACE` and ``address``.  Returns one
    row per ``alias`` with its ``canonical`` word and the number of domains
    that show the replacement.  If words replace each other in both directions,
    the direction with more domains wins, and at a tie there is no alias.
    """
    keys = [*PLACE, "rest"]
    met = skew_join(_masked(cleaner, "l"), _masked(other, "r"), [f"l_{k}" for k in keys], [f"r_{k}" for k in keys])
    shown = met.where("l_word != r_word").select(F.col("l_domain").alias("domain"), F.col("r_word").alias("alias"), F.col("l_word").alias("canonical")).distinct()
    forward = F.col("alias") < F.col("canonical")
    pairs = shown.groupBy(F.least("alias", "canonical").alias("a"), F.greatest("alias", "canonical").alias("b")).agg(
        F.count(F.when(forward, 1)).alias("a_for_b"), F.count(F.when(~forward, 1)).alias("b_for_a"))
    wins = F.col("a_for_b") > F.col("b_for_a")
    kept = pairs.where("a_for_b != b_for_a").select(
        F.when(wins, F.col("a")).otherwise(F.col("b")).alias("alias"), F.when(wins, F.col("b")).otherwise(F.col("a")).alias("canonical"),
        F.greatest("a_for_b", "b_for_a").alias("domains")).where(F.col("domains") >= MIN_DOMAINS)
    best = F.min(F.struct((-F.col("domains")).alias("rank"), "canonical"))
    return kept.groupBy("alias").agg(best.alias("best")).select("alias", "best.canonical", (-F.col("best.rank")).alias("domains"))


# Reference SQL (DuckDB).
ADDRESS_ALIASES_SQL = r"""
WITH l AS (
  SELECT DISTINCT domain, country_name, city,
         list_filter(string_split(lower(regexp_replace(address, '[^\p{L}\p{Nd}_]', ' ', 'g')), ' '), lambda w: w <> '') AS words
  FROM listing WHERE address IS NOT NULL),
s AS (
  SELECT DISTINCT domain, country_name, city,
         list_filter(string_split(lower(regexp_replace(address, '[^\p{L}\p{Nd}_]', ' ', 'g')), ' '), lambda w: w <> '') AS words
  FROM social WHERE address IS NOT NULL),
differing AS (
  SELECT domain, l.words AS lw, s.words AS sw,
         list_filter(range(1, len(l.words) + 1), lambda i: l.words[i] <> s.words[i]) AS places
  FROM l JOIN s USING (domain, country_name, city) WHERE len(l.words) = len(s.words)),
shown AS (
  SELECT sw[places[1]] AS alias, lw[places[1]] AS canonical, count(DISTINCT domain) AS domains
  FROM differing WHERE len(places) = 1 GROUP BY ALL),
kept AS (
  SELECT * FROM shown x WHERE domains > 1 AND NOT EXISTS (
    SELECT 1 FROM shown y WHERE y.alias = x.canonical AND y.canonical = x.alias AND y.domains >= x.domains))
SELECT alias, canonical, domains FROM kept
QUALIFY row_number() OVER (PARTITION BY alias ORDER BY domains DESC, canonical) = 1
"""
