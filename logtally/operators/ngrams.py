"""Explode text into character n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, length, lit, sequence, substring

from logtally.functions.ngrams import validate_ngram_size, sliding_substrings

# Start positions per chunk. Kept small so that seeking to a position within a chunk has negligible cost.
_STRIDE = 16


def explode_ngrams(
    df: DataFrame, text_col: str, n: int, shortest: int | None = None
) -> DataFrame:
    """Replace ``text_col`` with an ``ngram`` column, producing one row per start position in the text.

    If ``shortest`` is set, truncated n-grams at the end of the text are included, down to that length.
    The text is first split into small overlapping chunks, so its n-grams are never all in memory at once.
    """
    shortest = validate_ngram_size(n if shortest is None else shortest)
    other_cols = [column for column in df.columns if column != text_col]
    chunks = sliding_substrings(
        text_col, shortest, _STRIDE + validate_ngram_size(n) - 1, _STRIDE
    )
    start_positions = sequence(
        lit(1), least(length("_piece") - shortest + 1, lit(_STRIDE))
    )
    return (
        df.select(*other_cols, explode(chunks).alias("_piece"))
        .select("*", explode(start_positions).alias("_start"))
        .select(*other_cols, substring("_piece", col("_start"), n).alias("ngram"))
    )
