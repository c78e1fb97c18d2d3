"""Helpers that force small test datasets through the code paths for large data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from roomledger.operators import joins, ordered

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, salt every skewed key, and split every window into slices."""
    with with_settings(spark, NO_BROADCAST_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_SHARE", 1.0)
        patch.setattr(joins, "FEWEST_SAMPLED_ROWS", 2)
        patch.setattr(ordered, "TASK_ROWS", 2)
        yield
