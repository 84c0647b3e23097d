"""Field survival rules: first non-empty value and the score-banded pick."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c: Column | str) -> Column:
    """NULL or '' (white space alone is not empty)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def first_non_empty(*cols: Column | str, default: Column | str | None = None) -> Column:
    """The first value that is neither NULL nor '', else ``default``.

    ``default`` is returned unchanged, so a NULL default stays NULL and ''
    stays ''.
    """
    out = _col(default) if default is not None else F.lit(None).cast("string")
    for c in reversed(cols):
        c = _col(c)
        out = F.when(~is_empty(c), c).otherwise(out)
    return out


def pick(s1: Column | str, s2: Column | str, ratio: Column | str) -> Column:
    """Choose between two values by how closely they agree.

    A ratio of 100 or 1 to 49 keeps ``s1``; 0 or 50 to 99 keeps ``s1`` if it
    is non-empty, else ``s2``.  A NULL ratio gives NULL; any other ratio is an
    error.  A NULL ``s1`` is read as ''.
    """
    s1 = F.coalesce(_col(s1), F.lit(""))
    s2 = _col(s2)
    r = _col(ratio)
    return (
        F.when(r.isNull(), F.lit(None).cast("string"))
        .when((r == 100) | r.between(1, 49), s1)
        .when((r == 0) | r.between(50, 99), F.when(s1 != F.lit(""), s1).otherwise(s2))
        .otherwise(F.raise_error(F.concat(F.lit("pick: ratio out of range: "), r.cast("string"))).cast("string"))
    )
