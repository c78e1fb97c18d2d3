"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import (
    bpe,
    hnsw,
    mixing,
    packing,
    pivots,
    quality,
    settings,
    simhash,
    toxicity,
    url_rules,
)
from roomledger.llm.surrogates import pseudonymize_pii
from roomledger.llm.tables import read_documents, read_labels, read_urls, read_vectors
from roomledger.llm.training import predict_labels
from roomledger.llm.vocabulary import load_vocabulary
from roomledger.sources.scratch import checkpoint_to_parquet, create_scratch_folder


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every twentieth embedding, using HNSW."""
    vectors = read_vectors(spark, data_dir)
    return hnsw.search_index(
        checkpoint_to_parquet(hnsw.build_index(vectors)),
        vectors.where("vec_id % 20 = 0"),
        k=20,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth is ``held_out`` from training for evaluation."""
    documents = read_documents(spark, data_dir)
    is_holdout = settings.is_toxicity_holdout()
    model = toxicity.fit_excluding_holdout(
        documents, read_labels(spark, data_dir, "toxic"), is_holdout
    )
    return predict_labels(documents, toxicity.toxicity_score("text", model), is_holdout)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Unmatched pages are allowed."""
    rules = url_rules.create_rules_table(spark, settings.URL_RULES)
    return url_rules.classify_urls(read_urls(spark, data_dir), rules).drop("url")


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, and report the count in ``replaced``."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize_pii(documents, settings.get_surrogate_key(spark))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix that repeats each at most three times."""
    return mixing.count_sampled_words(
        mixing.build_mixing_schedule(
            read_documents(spark, data_dir), settings.SOURCE_WEIGHTS
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and recorded length. One third is ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    is_holdout = settings.is_quality_holdout()
    metadata = quality.Metadata(
        numbers=[F.coalesce("n_chars", F.length("text"), F.lit(0))]
    )
    model = quality.fit_quality_model(
        documents, read_labels(spark, data_dir, "quality").where(~is_holdout), metadata
    )
    return predict_labels(
        documents, quality.quality_score("text", model, metadata), is_holdout
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode_with_digests(
        read_documents(spark, data_dir), load_vocabulary()
    ).drop("token_ids")


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every fiftieth embedding, after quantization."""
    vectors = pivots.quantize(read_vectors(spark, data_dir))
    return pivots.search_table(
        checkpoint_to_parquet(pivots.build_table(vectors)),
        vectors.where("vec_id % 50 = 0"),
        k=5,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, write to a new ``output_dir`` or scratch, and read them back."""
    sequences = packing.pack_documents(
        read_documents(spark, data_dir), load_vocabulary()
    )
    return packing.write_packed(
        sequences, output_dir or f"{create_scratch_folder(spark, 'packed')}/sequences"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
