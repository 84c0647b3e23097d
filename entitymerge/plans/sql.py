"""Exposing sources, results and functions to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entitymerge.functions.similarity import NON_WORD_PATTERN, _score_udf
from entitymerge.operators import dimensions, linkage, merge
from entitymerge.sources.schemas import read_sources, read_table

VIEW_NAMES = ("listing", "social", "website", "domains", "companies", "link_candidates", "golden_records")


def register_views(spark: SparkSession, listing: DataFrame, social: DataFrame, website: DataFrame) -> None:
    """Register the sources and the main results as session views."""
    views = {
        "listing": listing,
        "social": social,
        "website": website,
        "domains": linkage.domains(listing, social, website),
        "companies": dimensions.companies(listing, social, website),
        "link_candidates": linkage.link_candidates(listing, social, website),
        "golden_records": merge.golden_records(listing, social, website),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and answer: merged records per country."""
    register_views(spark, *read_sources(spark, data_dir))
    return spark.sql("SELECT country_name, count(*) AS records FROM golden_records GROUP BY country_name")


def register_functions(spark: SparkSession) -> None:
    """Register ``normalize_text``, ``similarity`` and ``pick`` for SQL.

    ``normalize_text`` and ``pick`` are SQL functions that Spark inlines into
    the plan; ``similarity`` normalises natively and calls the alignment
    kernel, the only part that runs in Python.
    """
    spark.udf.register("similarity_kernel", _score_udf)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION normalize_text(s STRING) RETURNS STRING RETURN lower(s)")
    token_sort = (
        "array_join(array_sort(split(trim(lower(regexp_replace(coalesce({x}, ''), '{p}', ' '))), ' +')), ' ')"
    )
    p = NON_WORD_PATTERN.replace("\\", "\\\\")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION similarity(a STRING, b STRING) RETURNS INT RETURN "
        f"similarity_kernel({token_sort.format(x='a', p=p)}, {token_sort.format(x='b', p=p)})"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION pick(s1 STRING, s2 STRING, r INT) RETURNS STRING RETURN "
        "CASE WHEN r IS NULL THEN CAST(NULL AS STRING) "
        "WHEN r = 100 OR r BETWEEN 1 AND 49 THEN coalesce(s1, '') "
        "WHEN r = 0 OR r BETWEEN 50 AND 99 THEN CASE WHEN coalesce(s1, '') <> '' THEN s1 ELSE s2 END "
        "ELSE CAST(raise_error(concat('pick: ratio out of range: ', CAST(r AS STRING))) AS STRING) END"
    )


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the functions and apply them to the labelled pairs."""
    register_functions(spark)
    read_table(spark, data_dir, "pair_labels").createOrReplaceTempView("pair_labels")
    return spark.sql(
        "SELECT pair_id, normalize_text(left_name) AS norm_left_name, "
        "similarity(left_name, right_name) AS name_score, "
        "pick(left_name, right_name, similarity(left_name, right_name)) AS picked_name FROM pair_labels"
    )


SQL_VIEWS_SQL = "SELECT country_name, count(*) AS records FROM (" + merge.GOLDEN_RECORDS_SQL + ") GROUP BY country_name"
