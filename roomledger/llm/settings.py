"""Production settings shared by the corpus queries and the pipeline."""

import logging

from pyspark.sql import Column, SparkSession

from roomledger.llm.training import in_fold

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

SURROGATE_KEY_SETTING = "spark.roomledger.surrogates.secret"
_DEMO_SURROGATE_KEY = "for trials only"

_log = logging.getLogger(__name__)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the toxicity classifier's holdout set (one fifth of the documents)."""
    return in_fold(5, 0)


def is_quality_holdout() -> Column:
    """Return a predicate for the quality classifier's holdout set (one third of the documents)."""
    return in_fold(3, 1)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the pseudonymization secret from the session config.

    Falls back to a public demo key, which lets anyone verify guesses about the original values.
    """
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    _log.warning(
        "%s is not set, so surrogates are drawn with a key that is not secret.",
        SURROGATE_KEY_SETTING,
    )
    return _DEMO_SURROGATE_KEY
