"""Format-preserving pseudonyms for personal data in texts.

Phone, card, social-security and network numbers and dates are first
validated, then moved by a keyed Feistel permutation within the set of valid
values of their format.  A permutation never maps two values to one, so equal
values stay linked across documents and different ones stay apart, while the
text keeps its shape.  Addresses of persons and secrets have no such format;
they are replaced by letters of a keyed hash.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Numbers of countries where all have the same length, so that a number after them is not taken for a part.
_FIXED_PHONE = (
    r"(?<![\w+])\+(?:1[ .-]?\(\d{3}\)(?:[ .-]?\d){7}|(?:1|7|44|91)(?:[ .-]?\d){10}"
    r"|(?:31|33|34|41|48|61)(?:[ .-]?\d){9}|(?:45|47)(?:[ .-]?\d){8})(?!\d)")
#: Lengths of card numbers, the usual ones first.
CARD_DIGITS = (16, 15, 14, 13, 19, 18, 17)
#: Each kind of value that may be personal, in order of precedence.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])|(?<![A-Za-z])(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_+/-]{8,}+",
    "phone": _FIXED_PHONE + r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,12}(?!\d)|(?<![\w(+])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w.+-])\d{3}-\d{3}-\d{4}(?![\w-])",
    "date": r"(?<![\w.-])\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "social": r"(?<![\w.-])(?!000)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "network": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
ANY = "|".join(PATTERNS.values())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permute(value: Column, high: Column | int, low: Column | int, tweak: Column) -> Column:
    """Keyed permutation of ``0 .. high * low - 1``; ``tweak`` holds the key and the format."""
    high, low = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (high, low))

    def part(i: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", tweak, i, half), 256), 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((s["h"] + part(i, s["l"])) % high).alias("h"), s["l"].alias("l"))).otherwise(
            F.struct(s["h"].alias("h"), ((s["l"] + part(i, s["h"])) % low).alias("l")))

    start = F.struct(F.floor(value / low).cast("long").alias("h"), (value % low).alias("l"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["h"] * low + s["l"])


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(value: Column, tweak: Column) -> Column:
    """Another string of as many digits (at most 18)."""
    return _let(value, lambda digits: _permute_digits(digits, tweak))


def _permute_digits(digits: Column, tweak: Column) -> Column:
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    head, tail = F.concat(F.lit("0"), F.substring(digits, F.lit(1), half)), F.substring(digits, half + 1, n)
    low = _power(n - half)
    # Both halves stay below 10**9, so their product fits a long.
    moved = permute(head.cast("long") * low + tail.cast("long"), _power(half), low, F.concat_ws("|", tweak, n))
    return F.lpad(moved.cast("string"), n, "0")


def luhn_sum(value: Column) -> Column:
    """Sum of digits with every second one from the right doubled; valid card numbers give a multiple of ten."""

    def total(digits: Column) -> Column:
        def add(s: Column, i: Column) -> Column:
            d = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
            return s + F.when(d > 9, d - 9).otherwise(d)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)

    return _let(value, total)


def _put_back(shape: Column, value: Column) -> Column:
    """``shape`` with its digits replaced in order."""

    def filled(digits: Column) -> Column:
        def step(s: Column, c: Column) -> Column:
            digit = c.between("0", "9")
            return F.struct(
                F.concat(s["out"], F.when(digit, F.substring(digits, s["k"], F.lit(1))).otherwise(c)).alias("out"),
                (s["k"] + digit.cast("int")).alias("k"))

        return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("k")), step, lambda s: s["out"])

    return _let(value, filled)


def _letters(value: Column, tweak: Column, n: int) -> Column:
    return F.translate(F.substring(F.sha2(F.concat_ws("|", tweak, value), 256), 1, n), "0123456789abcdef", "ghijkmnpqrstuvwx")


def _card_in(found: Column) -> Column:
    """The first valid card number made of whole groups of ``found``, which may hold another short number too; null without any."""
    groups = F.concat(*[F.regexp_extract_all(found, F.lit(rf"(?<!\d)(?=(\d(?:[ -]?\d){{{n - 1}}}(?!\d)))"), F.lit(1)) for n in CARD_DIGITS])
    return F.get(F.filter(groups, lambda g: luhn_sum(F.regexp_replace(g, "[^0-9]", "")) % 10 == 0), F.lit(0))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that matches ``ANY``; a value that is not valid stays as it is."""
    return _let(F.regexp_replace(found, "[^0-9]", ""), lambda digits: _pseudonym(found, digits, key))


def _pseudonym(found: Column, digits: Column, key: str) -> Column:
    n = F.length(digits)

    def tweak(kind: str) -> Column:
        return F.lit(f"{key}|{kind}")

    def is_a(kind: str) -> Column:
        return found.rlike(f"^(?:{PATTERNS[kind]})$")

    label = F.regexp_extract(found, "^(AKIA|[^=:]+[=:]\\s*[\"']?)", 1)
    secret = F.concat(label, _letters(F.substring(found, F.length(label) + 1, F.length(found)), tweak("secret"), 24))
    # North American numbers keep an area code of 200 to 999; others keep their first two digits.
    local = F.substring(digits, n - 9, F.lit(10)).cast("long")
    american = (n == 10) | ((n == 11) & digits.startswith("1"))
    moved = permute(F.greatest(local - 2_000_000_000, F.lit(0)), 800, 10_000_000, tweak("phone")) + 2_000_000_000
    phone = F.when(american & (local >= 2_000_000_000), F.concat(F.when(n == 11, "1").otherwise(""), moved.cast("string"))).otherwise(
        F.concat(F.substring(digits, 1, 2), permute_digits(F.substring(digits, F.lit(3), n), tweak("phone"))))
    # 146,097 days (189 times 773) are the 400 years in which the calendar repeats.
    day = F.datediff(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1800-01-01").cast("date"))
    date = F.date_add(F.lit("1800-01-01").cast("date"), permute(day.cast("long"), 189, 773, tweak("date")).cast("int")).cast("string")
    octets = F.split(found, "\\.")
    address = permute(F.aggregate(octets, F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long")), 65_536, 65_536, tweak("network"))
    network = _let(address, lambda a: F.concat_ws(
        ".", *[F.shiftright(a, s).bitwiseAND(F.lit(255).cast("long")).cast("string") for s in (24, 16, 8, 0)]))

    def card(digits: Column) -> Column:
        payload = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), tweak("card")))
        return _let(payload, lambda p: F.concat(p, ((10 - luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))

    with_card = _let(_card_in(found), lambda c: F.when(c.isNull(), found).otherwise(
        F.replace(found, c, _put_back(c, card(F.regexp_replace(c, "[^0-9]", ""))))))
    return (
        F.when(found.contains("@"), F.concat(_letters(F.lower(found), tweak("email"), 16), F.lit("@"), F.substring_index(found, "@", -1)))
        .when(is_a("secret"), secret)
        .when(is_a("phone"), _put_back(found, phone))
        .when(is_a("date"), F.when(day.between(0, 146_096), date).otherwise(found))
        .when(is_a("social"), _put_back(found, permute_digits(digits, tweak("social"))))
        .when(is_a("network"), network)
        .otherwise(with_card)
    )


def pseudonymise(documents: DataFrame, key: str, *, text: str = "text", count: str = "n_pseudonyms") -> DataFrame:
    """Replace personal data in every whole ``text`` and add ``count``, the number of changed values.

    Whoever has ``key`` can tell which values a pseudonym may stand for, so
    keep it apart from the result.  Other columns stay as they are; a null
    text stays null with a count of 0.
    """
    columns = [c for c in documents.columns if c != count]
    some = F.col(text).rlike("[0-9@=:]")
    found = documents.select(*columns, F.when(some, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("_found"))
    new = F.transform("_found", lambda m: pseudonym(m, key))
    replaced = found.withColumn("_new", F.when(F.size("_found") > 0, new))
    gaps = F.split(F.col(text), ANY, -1)
    joined = F.array_join(F.transform(F.arrays_zip(gaps.alias("gap"), F.col("_new").alias("new")), lambda p: F.concat(p["gap"], F.coalesce(p["new"], F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip(F.col("_found").alias("a"), F.col("_new").alias("b")), lambda p: p["a"] != p["b"]))
    return replaced.select(
        *[F.when(F.col("_new").isNotNull(), joined).otherwise(F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in columns],
        F.when(F.col("_new").isNotNull(), changed).otherwise(0).cast("long").alias(count))
