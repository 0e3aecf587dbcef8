"""String helpers that extend Spark's built-in functions."""

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all, split, translate


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match.

    Unlike ``regexp_extract``, this distinguishes a missing value from an empty one.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``substrings``. This is much cheaper than a regex match."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def text_after(text: Column | str, delimiter: str) -> Column:
    """Return the text after the first ``delimiter`` (a single punctuation character), or null if it is not found."""
    return get(split(text, "\\" + delimiter, 2), 1)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
