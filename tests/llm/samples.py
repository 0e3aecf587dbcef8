"""Documents that are made up for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from logtally.llm.corpus import DOCUMENTS_SCHEMA
from logtally.sources.tables import table_path
from tests.helpers import get_executed_plan
from tests.invented import make_df

COMMON_WORDS = ("the", "the", "of", "and", "to", "a")
SYLLABLES = "ba ker lin mo nat pel ris tu ven wo sha dor".split()


def generate_prose(seed, num_words=200, common=COMMON_WORDS, syllables=SYLLABLES):
    """Generate synthetic text with about a third of its words drawn from ``common``."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(common)
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def make_documents(spark, texts, ids=None, lang="en", source="web"):
    ids = range(len(texts)) if ids is None else ids
    return make_df(
        spark,
        [
            (doc_id, text, lang, source, None)
            for doc_id, text in zip(ids, texts, strict=True)
        ],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df, column_names):
    """Add columns whose names collide with an operator's own columns."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_records(df)}


def read_records(data_dir, table_name="documents"):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def assert_no_python_udfs(df):
    plan = get_executed_plan(df)
    assert not any(
        node in plan for node in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )
    return plan
