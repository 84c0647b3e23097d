"""Text normalisation as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Unicode lower-casing; NULL stays NULL, nothing else changes."""
    return F.lower(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Turn '' into NULL, keep every other value."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def normalize_domain(c: Column | str) -> Column:
    """Normalised domain: the form under which spellings of one site agree.

    Trim, lower-case, drop a leading ``http://`` or ``https://``, then a
    leading ``www.``, then trailing ``/`` characters; '' becomes NULL.
    """
    c = F.lower(F.trim(_col(c)))
    c = F.regexp_replace(c, r"^https?://", "")
    c = F.regexp_replace(c, r"^www\.", "")
    c = F.regexp_replace(c, r"/+$", "")
    return blank_to_null(c)


def normalize_key(c: Column | str) -> Column:
    """Normalised location key part: trimmed, Unicode lower-cased, '' as NULL."""
    return blank_to_null(F.lower(F.trim(_col(c))))


def phone_digits(c: Column | str) -> Column:
    """Bare digits of a phone: cut at the first 'ext' (any case), keep 0-9.

    NULL when no digit remains (or the input is NULL).
    """
    c = F.regexp_replace(_col(c), r"(?is)ext.*$", "")
    return blank_to_null(F.regexp_replace(c, r"[^0-9]", ""))


def has_extension(c: Column | str) -> Column:
    """True when the phone carries an extension marker 'ext' (any case)."""
    return F.lower(_col(c)).contains("ext")
