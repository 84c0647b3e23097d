"""Learned matching: does a pair of source records describe one business?

Features are the token-sorted similarity of each compared field, whether
both sides have the field, exact agreement of bare phone digits and of
normalised domains.  A logistic regression from ``pyspark.ml`` learns from
labelled pairs: one distributed pass per optimiser iteration, calibrated
probabilities, and a model small enough to ship to every executor.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entitymerge.functions.resolve import is_empty
from entitymerge.functions.similarity import similarity
from entitymerge.functions.text import normalize_domain, phone_digits

FIELDS = ("name", "city", "address", "phone", "category")
SCORE_NAMES = {f: f"{f}_score" for f in FIELDS}


def similarity_scores(pairs: DataFrame) -> DataFrame:
    """Per labelled pair: token-sorted similarity of each compared field."""
    return pairs.select("pair_id", *[similarity(f"left_{f}", f"right_{f}").alias(SCORE_NAMES[f]) for f in FIELDS])


def score_thresholds(pairs: DataFrame) -> DataFrame:
    """How well each field's score tells same from different businesses, at thresholds 1 to 100.

    A pair is matched if its score reaches the threshold; ``is_same`` other
    than 1, null included, means different businesses.  Pairs are first
    counted per field and score, so the thresholds are worked out from a few
    hundred rows.  An empty input gives zero counts for all 500 rows.
    """
    same = F.coalesce(F.col("is_same") == 1, F.lit(False)).cast("long")
    scored = pairs.select(same.alias("same"), *[similarity(f"left_{f}", f"right_{f}").alias(f) for f in FIELDS])
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("score")) for f in FIELDS])
    counted = scored.select("same", F.inline(cells)).groupBy("field", "score").agg(
        F.sum("same").alias("same"), F.sum(1 - F.col("same")).alias("different"))
    none = F.lit(0).cast("long")
    every = pairs.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, FIELDS))).alias("field"), F.lit(0).alias("score"), none.alias("same"), none.alias("different"))
    matched = F.col("score") >= F.col("threshold")
    found = counted.unionByName(every).withColumn("threshold", F.explode(F.sequence(F.lit(1), F.lit(100)))).groupBy("field", "threshold").agg(
        F.sum(F.when(matched, F.col("same")).otherwise(0)).alias("true_positives"),
        F.sum(F.when(matched, F.col("different")).otherwise(0)).alias("false_positives"),
        F.sum(F.when(matched, 0).otherwise(F.col("same"))).alias("false_negatives"))

    def share(other: str) -> Column:
        total = F.col("true_positives") + F.col(other)
        return F.when(total > 0, F.col("true_positives") / total)

    return found.select("*", share("false_positives").alias("precision"), share("false_negatives").alias("recall"))


def pair_features(pairs: DataFrame) -> DataFrame:
    """Add model features to rows holding ``left_*`` and ``right_*`` fields."""
    cols = []
    for f in FIELDS:
        cols.append(similarity(f"left_{f}", f"right_{f}").cast("double").alias(f"f_{f}_score"))
        cols.append((~is_empty(f"left_{f}") & ~is_empty(f"right_{f}")).cast("double").alias(f"f_{f}_both"))
    ld, rd = phone_digits("left_phone"), phone_digits("right_phone")
    cols.append(F.coalesce((ld == rd).cast("double"), F.lit(-1.0)).alias("f_phone_digits_equal"))
    ln, rn = normalize_domain("left_domain"), normalize_domain("right_domain")
    cols.append(F.coalesce((ln == rn).cast("double"), F.lit(-1.0)).alias("f_domain_equal"))
    lname, rname = F.lower(F.trim("left_name")), F.lower(F.trim("right_name"))
    cols.append(F.coalesce((lname == rname).cast("double"), F.lit(-1.0)).alias("f_name_equal"))
    return pairs.select("*", *cols)


FEATURES = tuple([f"f_{f}_{k}" for f in FIELDS for k in ("score", "both")] + ["f_phone_digits_equal", "f_domain_equal", "f_name_equal"])


def train_matcher(labelled: DataFrame) -> PipelineModel:
    """Fit the matcher on labelled pairs (``is_same`` 0/1)."""
    data = pair_features(labelled).withColumn("label", F.col("is_same").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(data)


def predict_same(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add ``p_same``, the predicted chance that the pair is one business."""
    scored = model.transform(pair_features(pairs))
    return scored.withColumn("p_same", vector_to_array("probability")[1].cast("double"))


def candidates_as_pairs(wide: DataFrame) -> DataFrame:
    """Listing-social linked rows (prefixed linkage) as left/right pairs.

    Left is the listing record, right the social record; rows where either
    source did not take part are left out.
    """
    g, f = (lambda c: F.col("g_" + c)), (lambda c: F.col("f_" + c))
    return wide.where(F.col("g_present").isNotNull() & F.col("f_present").isNotNull()).select(
        F.coalesce(g("domain"), f("domain"), F.col("w_root_domain")).alias("domain"),
        F.coalesce(g("country_name"), f("country_name"), F.col("w_main_country")).alias("country_name"),
        F.coalesce(g("city"), f("city"), F.col("w_main_city")).alias("city"),
        g("name").alias("gg_name"), f("name").alias("fb_name"),
        *[g(c).alias(f"left_{c}") for c in ("name", "city", "address", "phone", "category", "domain")],
        *[f(c).alias(f"right_{c}") for c in ("name", "city", "address", "phone", "domain")],
        f("categories").alias("right_category"),
    )
