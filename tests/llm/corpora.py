"""Builders for small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one",
    "Ünïcödé 😀 中文\x00",
    "long " * 60_000,
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """bits component_id copies count cues digest draw features finish fingerprint first found held_out host
    ids inputs kept key label mask match names offset path point position queue repeat replaced row rule score shard
    size slice target token_ids verdict words written""".split()

_SYLLABLES = "ba ko li mu ne ra so ti ve za dor fen gil hum".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    sentences = (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(10)
        )
        for _ in range(words // 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. ``ids`` defaults to sequential ids from 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_vectors(
    spark: SparkSession, vectors: list, ids: list | None = None
) -> DataFrame:
    """Create a vectors DataFrame with three partitions. ``ids`` defaults to sequential ids from 0."""
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"vec_id": vec_ids, "vector": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns set to 'theirs' whose names could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(F.lit("theirs").alias(name) for name in [*CONFLICTING_COLUMNS, "with.dot"]),
    )
