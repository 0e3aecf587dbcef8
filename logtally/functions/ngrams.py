"""Character n-grams: sliding windows of n code points, one per position, that do not cross line breaks.

Case, whitespace and punctuation are preserved, and no normalization is applied.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

_CHARACTER = r"[^\r\n]"


def validate_ngram_size(n: int) -> int:
    """Return ``n`` if it is a valid n-gram size and raise ``ValueError`` otherwise."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be an integer of at least 1, not {n!r}")
    return n


def sliding_substrings(
    text: Column | str, min_length: int, max_length: int, stride: int = 1
) -> Column:
    """Extract a substring of up to ``max_length`` characters at every ``stride``-th position of each line.

    Substrings shorter than ``min_length`` are skipped. The text is scanned once; calling ``substring`` at each
    position would be quadratic, because UTF-8 strings do not support random access.
    """
    pattern = (
        f"(?=({_CHARACTER}{{{min_length},{max_length}}})){_CHARACTER}{{1,{stride}}}"
    )
    return regexp_extract_all(text, lit(pattern), 1)


def ngrams(text: Column | str, n: int) -> Column:
    """Return all n-grams of ``text`` as an array, ordered by position."""
    return sliding_substrings(text, validate_ngram_size(n), n)
