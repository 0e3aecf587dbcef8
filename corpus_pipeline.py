"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return unmodified rows of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession

from logtally.llm import exact_dedup, mixing, near_dedup, packing, quality
from logtally.llm.corpus import read_documents
from logtally.sources.scratch import stage

# The vocabulary has fewer than 65,536 tokens, so each token ID fits in two bytes.
TOKEN_ID_BYTES = 2


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or do not resemble prose in any of the corpus languages."""
    return quality.drop_low_quality(docs, quality.fit_references(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling any that exceed their target size."""
    return mixing.apply_schedule(docs, mixing.balance_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row of padded token IDs per sequence."""
    pieces_df = packing.tokenize_documents(docs, id_bytes=TOKEN_ID_BYTES)
    return packing.assemble_sequences(
        packing.pack_pieces(pieces_df), id_bytes=TOKEN_ID_BYTES
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
