"""Column functions: text normalisation, similarity scores, conflict picking.

Everything here returns a Spark ``Column``.  Normalisation and conflict
picking are built-in expressions that stay inside whole-stage code
generation; only the longest-common-subsequence alignment of the similarity
score runs in Python, as an Arrow-batched pandas UDF.
"""

from entitymerge.functions.resolve import first_non_empty, is_empty, pick
from entitymerge.functions.similarity import similarity, token_sort
from entitymerge.functions.text import (
    blank_to_null,
    has_extension,
    normalize_domain,
    normalize_key,
    normalize_text,
    phone_digits,
)

__all__ = [
    "blank_to_null",
    "first_non_empty",
    "has_extension",
    "is_empty",
    "normalize_domain",
    "normalize_key",
    "normalize_text",
    "phone_digits",
    "pick",
    "similarity",
    "token_sort",
]
