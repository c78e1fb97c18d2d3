"""Readers for the corpus tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read each annotated document's ``doc_id``, with ``label_col`` (``toxic`` or ``quality``) as ``label``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", labels[label_col].cast("int").alias("label"))


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings as ``vec_id`` and a ``vector`` of doubles."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS ARRAY<DOUBLE>) AS vector"
    )


def read_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``page_id`` and ``url`` of each crawled page."""
    return spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
