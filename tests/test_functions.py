"""Column functions on made-up odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from entitymerge.functions import blank_to_null, first_non_empty, has_extension, normalize_domain, normalize_key, phone_digits, pick


def test_normalize_domain(spark):
    cases = [
        (" HTTPS://WWW.Acme.Example/ ", "acme.example"),
        ("http://shop.example//", "shop.example"),
        ("www.www.x.example", "www.x.example"),
        ("Acme.Example ", "acme.example"),
        ("   ", None),
        ("https://", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, want string")
    rows = df.select("raw", "want", normalize_domain("raw").alias("got"),
                     normalize_domain(normalize_domain("raw")).alias("twice")).collect()
    for r in rows:
        assert r.got == r.want
        # Only one leading 'www.' is removed, so a doubled prefix is the one
        # input where normalising twice goes further.
        if not (r.raw or "").lower().startswith("www.www."):
            assert r.twice == r.want


def test_phone_digits_and_extension(spark):
    cases = [
        ("+1 (419) 555-0101 ext. 42", "14195550101", True),
        ("419.555.0101 EXT 9", "4195550101", True),
        ("no digits", None, False),
        ("Text me", None, True),
        ("+33 1 55 55 01 04", "33155550104", False),
        (None, None, None),
    ]
    df = spark.createDataFrame(cases, "raw string, digits string, ext boolean")
    for r in df.select("digits", "ext", phone_digits("raw").alias("got"), has_extension("raw").alias("has")).collect():
        assert r.got == r.digits and r.has == r.ext


def test_empty_handling(spark):
    df = spark.createDataFrame([(None, "", " ", "x")], "a string, b string, c string, d string")
    r = df.select(
        first_non_empty("a", "b", "c", default=F.lit("z")).alias("first"),
        first_non_empty("a", "b", default="a").alias("none_left"),
        blank_to_null("b").alias("blank"),
        normalize_key(F.lit("  MiXed ")).alias("key"),
        normalize_key("c").alias("space_key"),
    ).first()
    assert r.first == " " and r.none_left is None and r.blank is None and r.key == "mixed" and r.space_key is None


def test_pick_bands(spark):
    rows = [("a", "b", r) for r in (0, 1, 49, 50, 99, 100)] + [("", "b", r) for r in (0, 50, 99, 1, 49, 100)] + [
        ("", None, 0), ("a", "b", None), (None, "b", 0)]
    df = spark.createDataFrame(rows, "s1 string, s2 string, r int")
    got = [(x.s1, x.s2, x.r, x.p) for x in df.select("*", pick("s1", "s2", "r").alias("p")).collect()]
    for s1, s2, r, p in got:
        if r is None:
            assert p is None
        elif r == 100 or 1 <= r <= 49:
            assert p == (s1 or "")
        else:
            assert p == (s1 if s1 else s2)


@pytest.mark.parametrize("ratio", [-1, 101])
def test_pick_rejects_out_of_range_ratio(spark, ratio):
    df = spark.createDataFrame([("a", "b", ratio)], "s1 string, s2 string, r int")
    with pytest.raises(Exception, match="out of range"):
        df.select(pick("s1", "s2", "r")).collect()
