"""Corpus preprocessing pipeline: toxicity filtering, deduplication, PII pseudonymization, mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Stages accept nulls in any column, duplicate rows and empty input; see the
underlying operators for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import bpe, mixing, settings, simhash, surrogates, toxicity
from roomledger.llm.tables import read_documents, read_labels
from roomledger.llm.vocabulary import load_vocabulary
from roomledger.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the documents and the labels in ``sf_dir``, then drop flagged documents."""
    labels = read_labels(spark, sf_dir, "toxic")
    return toxicity.drop_toxic(
        docs,
        toxicity.fit_excluding_holdout(docs, labels, settings.is_toxicity_holdout()),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars`` for modified documents."""
    packed = docs.selectExpr("struct(*) AS row")
    text_with_metadata = packed.select(
        "row.text", packed["row"].dropFields("text").alias("row")
    )
    pseudonymized = surrogates.pseudonymize_pii(
        text_with_metadata, settings.get_surrogate_key(spark)
    )
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.expr("if(replaced > 0, length(text), row.n_chars)"),
    }
    return pseudonymized.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words."""
    return mixing.apply_mixing_schedule(
        docs, mixing.build_mixing_schedule(docs, settings.SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with digests of the ids and of the decoded text."""
    return bpe.encode_with_digests(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(output_dir)
        docs = spark.read.schema(result.schema).parquet(output_dir)
    return docs
