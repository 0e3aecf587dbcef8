"""Corpus table readers and DataFrame helpers shared across operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit, make_valid_utf8
from pyspark.sql.types import StructType

from logtally.functions.arrays import nested_literal
from logtally.operators.joins import fits_broadcast
from logtally.sources.scratch import stage
from logtally.sources.sizing import repartition_if_small
from logtally.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        spark.read.schema(DOCUMENTS_SCHEMA).parquet(table_path(data_dir, "documents")),
        "doc_id",
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def select_sanitized_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for Python tasks. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small parameter DataFrame from literals. Unlike ``createDataFrame``, it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<{struct_type.simpleString()}>"))
    )


def stage_for_doc_join(df: DataFrame) -> DataFrame:
    """Materialize a per-document DataFrame for a join on ID, broadcasting it only if its measured size allows."""
    df = stage(df)
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` for each ``doc_id`` in ``ids_df``. Rows with a null ID are dropped."""
    return docs.join(
        stage_for_doc_join(ids_df.select("doc_id")), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
