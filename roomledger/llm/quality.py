"""Quality classifier using a factorization machine over hashed words, structural statistics and metadata.

Each feature has a linear weight and a latent factor vector, and pairwise interactions are inner products of those
vectors. The sum over all pairs equals half the difference between the squared sum and the sum of squares, so
scoring is linear in the number of features in a text (Rendle, "Factorization Machines", 2010).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.arrays import lists_to_matrix, chunk_slices, flatten_lists
from roomledger.llm.text_features import (
    FEATURES_SCHEMA,
    HASH_BUCKETS,
    extract_text_features,
)
from roomledger.llm.training import Adam, sample_by_id, sigmoid
from roomledger.llm.words import prepare_udf_text

_TRAINING_STEPS = 300
_BATCH_SIZE = 128
_LEARNING_RATE = 0.05
_PENALTY = 1e-3
# Clip numeric features at this many standard deviations so that an outlier cannot dominate the interaction terms.
_WIDEST = 4


class Metadata(NamedTuple):
    """Numeric and categorical document metadata. Null and non-finite numbers are imputed with the mean."""

    numbers: Sequence[Column] = ()
    categories: Sequence[Column] = ()


class SparseMatrix(NamedTuple):
    """Sparse matrix of ``count`` rows in COO format: row indices (``owners``), feature indices and values."""

    count: int
    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Factorization machine over hash buckets, standardized numeric features and a bias term, in that order."""

    # Row 0 holds the linear weights, and each remaining row holds one latent factor.
    parameters: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray

    def rows(self, feature_table: pa.Table) -> SparseMatrix:
        """Build the feature matrix from the ``FEATURES_SCHEMA`` columns, ``numbers`` and hashed ``categories``."""
        num_rows, (word_buckets, offsets) = len(feature_table), flatten_lists(
            feature_table["hashed"]
        )
        z_scores = np.nan_to_num(
            (_build_numeric_features(feature_table) - self.centres) / self.spreads
        ).clip(-_WIDEST, _WIDEST)
        categories = lists_to_matrix(feature_table["categories"])
        dense_indices = np.hstack(
            [
                categories,
                np.tile(
                    np.arange(HASH_BUCKETS, self.parameters.shape[1]), (num_rows, 1)
                ),
            ]
        )
        dense_values = np.hstack(
            [np.ones(categories.shape), z_scores / _WIDEST, np.ones((num_rows, 1))]
        )
        return SparseMatrix(
            num_rows,
            np.append(
                np.arange(num_rows).repeat(np.diff(offsets)),
                np.arange(num_rows).repeat(dense_indices.shape[1]),
            ),
            np.append(word_buckets, dense_indices),
            np.append(flatten_lists(feature_table["values"])[0], dense_values),
        )

    def logits(self, matrix: SparseMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the per-row weighted sums of each latent factor."""
        weights = self.parameters[0]
        factors = self.parameters[1:]

        def sum_by_row(coefficients: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(
                matrix.owners, coefficients[matrix.features] * values, matrix.count
            )

        factor_sums = np.array(
            [sum_by_row(factor, matrix.values) for factor in factors]
        )
        interactions = (
            np.square(factor_sums).sum(axis=0)
            - sum_by_row(np.square(factors).sum(axis=0), matrix.values**2)
        ) / 2
        return sum_by_row(weights, matrix.values) + interactions, factor_sums

    def gradient(self, matrix: SparseMatrix, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss, with the same shape as ``parameters``."""
        logits, factor_sums = self.logits(matrix)
        errors = ((sigmoid(logits) - labels) / matrix.count)[
            matrix.owners
        ] * matrix.values

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(matrix.features, entry_values, self.parameters.shape[1])

        squared_sum_grad = np.array(
            [
                sum_by_feature(errors * row_sums[matrix.owners])
                for row_sums in factor_sums
            ]
        )
        return np.vstack(
            [
                sum_by_feature(errors),
                squared_sum_grad
                - self.parameters[1:] * sum_by_feature(errors * matrix.values),
            ]
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Metadata = Metadata(),
    rank: int = 8,
    max_examples: int = 10_000,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1, where 1 means high quality.

    Samples up to ``max_examples`` labelled ids, extracts their features on the executors and collects them to the
    driver for training. A duplicate id contributes one text with the mean of its labels. With no training
    examples, the model scores every text 0.5.
    """
    mean_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    inputs = F.struct(
        prepare_udf_text("text").alias("text"), *_metadata_columns(metadata)
    ).alias("inputs")

    @F.arrow_udf(FEATURES_SCHEMA)
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            extract_text_features(texts[chunk])
            for texts in batches
            for chunk in chunk_slices(texts)
        )

    examples = (
        documents.select("doc_id", inputs)
        .join(F.broadcast(sample_by_id(mean_labels, max_examples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .withColumn("features", extract_features("inputs.text"))
        .select("doc_id", "label", "features.*", "inputs.numbers", "inputs.categories")
    )
    if len(training_table := examples.toArrow()):
        return _train(training_table.sort_by("doc_id"), rank)
    num_numeric = len(extract_text_features(pa.array([""]))[0]["statistics"]) + len(
        metadata.numbers
    )
    return QualityModel(
        np.zeros((1 + rank, HASH_BUCKETS + num_numeric + 1)),
        np.zeros(num_numeric),
        np.ones(num_numeric),
    )


def quality_score(
    text: Column | str, model: QualityModel, metadata: Metadata = Metadata()
) -> Column:
    """Return the probability that the full text is high quality, treating null text as empty.

    ``metadata`` must match the metadata used for training.
    """

    @F.arrow_udf("double")
    def score(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, numbers, categories in batches:
            for chunk in chunk_slices(texts):
                feature_table = pa.Table.from_struct_array(
                    extract_text_features(texts[chunk])
                )
                feature_table = feature_table.append_column("numbers", numbers[chunk])
                logits, _ = model.logits(
                    model.rows(
                        feature_table.append_column("categories", categories[chunk])
                    )
                )
                yield pa.array(sigmoid(logits))

    return score(prepare_udf_text(text), *_metadata_columns(metadata))


def _metadata_columns(metadata: Metadata) -> tuple[Column, Column]:
    numbers = (number.cast("double") for number in metadata.numbers)
    categories = (
        F.pmod(F.xxhash64(F.lit(i), category), HASH_BUCKETS)
        for i, category in enumerate(metadata.categories)
    )
    return (
        F.array(*numbers).cast("array<double>").alias("numbers"),
        F.array(*categories).cast("array<int>").alias("categories"),
    )


def _build_numeric_features(feature_table: pa.Table) -> np.ndarray:
    """Combine text statistics with arcsinh-scaled numeric metadata. Missing and non-finite values become NaN."""
    numeric_features = np.hstack(
        [
            lists_to_matrix(feature_table["statistics"]),
            np.arcsinh(lists_to_matrix(feature_table["numbers"])),
        ]
    )
    return np.where(np.isfinite(numeric_features), numeric_features, np.nan)


def _train(examples: pa.Table, rank: int) -> QualityModel:
    rng = np.random.default_rng(0)
    numeric_features = np.ma.masked_invalid(_build_numeric_features(examples))
    parameters = rng.normal(
        0, 0.01, (1 + rank, HASH_BUCKETS + numeric_features.shape[1] + 1)
    )
    model = QualityModel(
        parameters,
        numeric_features.mean(axis=0).filled(0),
        numeric_features.std(axis=0).filled(1).clip(min=0.05),
    )
    labels = examples["label"].to_numpy()
    optimizer = Adam(parameters)
    for step in range(_TRAINING_STEPS):
        batch_indices = rng.integers(len(examples), size=_BATCH_SIZE)
        gradient = model.gradient(
            model.rows(examples.take(batch_indices)), labels[batch_indices]
        )
        optimizer.step(
            gradient + _PENALTY * parameters,
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
        )
    return model
