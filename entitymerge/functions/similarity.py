"""Token-sorted partial similarity of two strings, 0 to 100.

Score(a, b), with NULL read as '':

1. replace every character that is not a Unicode letter, decimal digit or
   underscore by a space, lower-case, trim, split on white space, sort the
   tokens by code point and join them with one space;
2. if either side is empty the score is 0;
3. otherwise, with ``m`` the shorter length and ``L`` the largest longest
   common subsequence between the shorter string and any length-``m``
   substring of the longer, the score is ``floor((200 L + m) / (2 m))``.

Step 1 is built-in Spark expressions.  Step 3 runs in an Arrow-batched pandas
UDF using the bit-parallel LCS recurrence of Allison and Dix (1986) in the
form given by Hyyrö (2004), so each window costs one pass over its
characters with machine-word (Python integer) operations.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters kept by the normaliser: Unicode letters, decimal digits, '_'.
NON_WORD_PATTERN = r"[^\p{L}\p{Nd}_]"


def token_sort(c: Column | str) -> Column:
    """Normalised, token-sorted form of a string column (NULL read as '')."""
    c = F.col(c) if isinstance(c, str) else c
    cleaned = F.trim(F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), NON_WORD_PATTERN, " ")))
    return F.array_join(F.array_sort(F.split(cleaned, " +")), " ")


def lcs_length(pattern: str, text: str) -> int:
    """Length of the longest common subsequence of two strings.

    Bit-parallel: bit i of ``v`` is 0 when row i of the LCS table has grown.
    """
    m = len(pattern)
    if m == 0 or not text:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(pattern):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << m) - 1
    v = full
    for ch in text:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return m - bin(v).count("1")


def best_window_lcs(shorter: str, longer: str) -> int:
    """Largest LCS between ``shorter`` and any window of ``longer`` of equal length."""
    m = len(shorter)
    if shorter in longer:
        return m
    masks: dict[str, int] = {}
    for i, ch in enumerate(shorter):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << m) - 1
    best = 0
    for start in range(len(longer) - m + 1):
        v = full
        for ch in longer[start:start + m]:
            u = v & masks.get(ch, 0)
            v = ((v + u) | (v - u)) & full
        found = m - bin(v).count("1")
        if found > best:
            best = found
            if best == m:
                break
    return best


def score_normalized(a: str, b: str) -> int:
    """Score two already normalised, token-sorted strings."""
    if not a or not b:
        return 0
    if a == b:
        return 100
    if len(a) > len(b):
        a, b = b, a
    m = len(a)
    lcs = best_window_lcs(a, b)
    return (200 * lcs + m) // (2 * m)


def _score_batch(left: pd.Series, right: pd.Series) -> pd.Series:
    memo: dict[tuple[str, str], int] = {}
    out = []
    for a, b in zip(left, right):
        a = a or ""
        b = b or ""
        key = (a, b) if a <= b else (b, a)
        s = memo.get(key)
        if s is None:
            s = score_normalized(key[0], key[1])
            memo[key] = s
        out.append(s)
    return pd.Series(out, dtype="int32")


@F.pandas_udf(T.IntegerType())
def _score_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    return _score_batch(left, right)


def similarity(a: Column | str, b: Column | str) -> Column:
    """Score(a, b) as an integer column, 0 to 100, never NULL."""
    return _score_udf(token_sort(a), token_sort(b))


# Ship this module's code with the UDF so executors need not install the
# package to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
