"""Input table schemas and readers. Each table is one Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.filesystem import FileSystem
from logtally.sources.sizing import repartition_if_small

SCHEMAS = {
    "access_log": "line_id bigint, server_name string, collected_at timestamp, line string",
    "log_files": "file_id bigint, file_name string, delivered_at timestamp, content binary",
    "text_lines": "text_id bigint, corpus string, added_on date, line string",
    "documents": "doc_id bigint, text string, lang string",
    "watched_clients": "watch_id bigint, client_ip string, from_date date, until_date date",
    "client_labels": "client_ip string, is_robot boolean, holdout boolean",
    "request_labels": "line_id bigint, is_probe boolean, holdout boolean",
    "site_sections": "path_prefix string, section_name string",
    "address_blocks": "cidr string, network_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    path = table_path(data_dir, name)
    return FileSystem(spark, path).size(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and apply :func:`repartition_if_small` on its ID, which is the first column."""
    df = read_table(spark, data_dir, name)
    return repartition_if_small(df, df.columns[0])
