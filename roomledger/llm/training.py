"""Shared classifier utilities: fold assignment, bounded sampling, the optimizer and prediction output."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically, using a hash of ``doc_id``."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def predict_labels(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``held_out`` flag, ``score`` and the label ``predicted`` from that score."""
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


class Adam:
    """Adam optimizer for one parameter array (Kingma and Ba, "Adam: A Method for Stochastic Optimization", 2015)."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters, self._steps = parameters, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one descent step, updating the parameters in place."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        gradient_rms = np.sqrt(self._square / (1 - 0.999**self._steps))
        self._parameters -= (
            learning_rate / (1 - 0.9**self._steps) * self._mean / (gradient_rms + 1e-8)
        )
