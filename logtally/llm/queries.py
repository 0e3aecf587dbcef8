"""Queries that run each operator on its full input table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from logtally.llm import (
    exact_dedup,
    language,
    licences,
    mixing,
    near_dedup,
    packing,
    quality,
    secret_scan,
    surrogates,
    url_filter,
)
from logtally.llm.corpus import read_documents, read_pages, text_or_empty

# Crawl allowlist and blocklist entries, as (verdict, host, path prefix).
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Spark config entry for the secret key used to generate surrogates. Spark redacts "secret" entries in its logs.
SURROGATE_KEY_SETTING = "spark.logtally.surrogates.secret"

# DuckDB equivalent of exact_copies.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and the paragraphs that contain a licence notice."""
    docs = read_documents(spark, data_dir)
    scanned = licences.scan_licences(docs, licences.train_licence_model(docs))
    return scanned.select("doc_id", "licence", "probability", "similarity", "notices")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_documents(read_documents(spark, data_dir))
    packed = packing.pack_pieces(pieces, instead_of_ids=crc32("ids").alias("ids_crc32"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from the corpus's prose baseline, and keep flag."""
    return quality.evaluate_corpus_quality(read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The text's SHA-256 is reported but not used for grouping."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return exact_dedup.find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, applying site rules first and then blocklist patterns."""
    rules = url_filter.build_site_rules(spark, SITE_RULES).union(
        url_filter.build_pattern_rules(spark)
    )
    return url_filter.filter_urls(
        read_pages(spark, data_dir).select("page_id", "url"), rules
    ).drop("url")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment in a data mix balanced so that no source dominates."""
    return mixing.balance_sources(read_documents(spark, data_dir))


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the spans of those surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "").encode()
    return surrogates.replace_personal_data(
        read_documents(spark, data_dir), key or None
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise secrets per document: counts and a digest of pattern matches, and all spans including random tokens."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(
            secret_scan.format_spans(filter_findings(*secret_scan.PATTERNS)), 256
        ).alias("base_sha256"),
        secret_scan.format_spans(col("findings")).alias("spans"),
    )
