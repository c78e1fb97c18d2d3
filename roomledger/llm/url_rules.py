"""Classify URLs against allow and block rules with a sort-merge range join, using only DataFrame functions.

Reversing the labels of ``www.example.net`` gives ``net.example.www.``, so a host and all its subdomains form one
interval of the sorted keys, as does everything under a path. These intervals are nested or disjoint, so a stack-based
sweep over the sorted URLs and interval endpoints finds all matches. One sweep matches hosts and a second matches the
paths under each matched host. The rules are never broadcast, so the rules table can be as large as the URL table.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.llm.slices import build_range_partitioner
from roomledger.llm.words import ascii_lower, sanitize_text
from roomledger.operators.frames import union_all
from roomledger.operators.joins import skew_safe_join
from roomledger.sources.scratch import checkpoint_to_parquet

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_TYPE = "ARRAY<STRUCT<host: STRING, path: STRING, verdict: STRING>>"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame with ``host``, ``path`` and ``verdict`` columns from a small in-memory collection."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(F.inline(rows.cast(_RULE_TYPE)))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the best matching ``rule`` and a ``verdict`` to ``pages``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's. Precedence goes to the longest ``host + path``, then the longer host, then
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rules with a null field are ignored. Duplicate rows are preserved, and the four output columns overwrite any
    existing columns with the same names.
    """
    url = sanitize_text("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    base_pages = pages.drop("host", "path", "rule", "verdict")
    parsed = base_pages.select(
        F.struct("*").alias("page"), host.alias("host"), path.alias("path")
    )
    verdicts = checkpoint_to_parquet(
        _resolve_matching_rules(parsed.select("host", "path").distinct(), rules)
    )
    return skew_safe_join(parsed, verdicts, ["host", "path"], "left").select(
        "page.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``point`` to every ``match`` whose ``key`` is a prefix of the point's. Prefix keys must be unique.

    Keys are range-partitioned, splitting runs of equal keys if needed, and each interval is replicated to every
    partition it overlaps. Within a partition, the running count of open intervals is the stack height, and the
    entry at each level is the interval most recently pushed to that level.
    """
    key = F.col("key").cast("binary")
    height = F.col("height")
    points = checkpoint_to_parquet(
        points.select(key, F.xxhash64("point").alias("tie"), "point")
    )
    partitioner = build_range_partitioner(
        points.select("key", "tie").union(prefixes.select(key, F.lit(0)))
    )
    # Byte 0xFF never occurs in UTF-8, so this bound sorts after all keys with the prefix and before any later key.
    upper_bound = F.concat(key, F.lit(b"\xff"))
    min_tiebreaker = F.lit(-(2**63))
    overlapping_partitions = F.explode(
        F.sequence(
            partitioner(key, min_tiebreaker), partitioner(upper_bound, min_tiebreaker)
        )
    ).alias("slice")
    endpoints = F.array(
        *(
            F.struct(bound.alias("key"), F.lit(delta).alias("push"))
            for bound, delta in ((key, 1), (upper_bound, -1))
        )
    )
    events = union_all(
        [
            points.select(
                partitioner(key, F.col("tie")).alias("slice"),
                "key",
                F.lit(0).alias("push"),
                "point",
            ),
            prefixes.select("key", "match", overlapping_partitions).select(
                "slice", "match", F.inline(endpoints)
            ),
        ]
    )

    def build_sweep_window(*partition_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy("key", F.desc("push"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    # A push event writes only the top stack level, while a point reads every level.
    levels = F.sequence(F.when(F.col("push") == 1, height).otherwise(1), height)
    return (
        events.withColumn("height", F.sum("push").over(build_sweep_window("slice")))
        .where("push >= 0 AND height > 0")
        .withColumn("level", F.explode(levels))
        .withColumn(
            "match",
            F.last("match", ignorenulls=True).over(
                build_sweep_window("slice", "level")
            ),
        )
        .where("push = 0")
        .select("point", "match")
    )


def _reverse_host(host: Column | str) -> Column:
    """Reverse the host's labels. The trailing dot keeps ``net.example.`` from being a prefix of ``net.examples.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _resolve_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match."""
    rules = checkpoint_to_parquet(
        rules.dropna(subset=["host", "path", "verdict"])
        .where(~F.col("host").contains("/"))
        .groupBy(
            ascii_lower(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    host_prefixes = (
        rules.select(_reverse_host("host").alias("key"))
        .distinct()
        .withColumn("match", F.col("key"))
    )
    host_matches = prefix_join(
        urls.select(_reverse_host("host").alias("key"), F.struct("*").alias("point")),
        host_prefixes,
    )

    rule = F.concat("host", "path").alias("rule")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule,
        "verdict",
    )
    rule_matches = prefix_join(
        host_matches.select(
            F.concat_ws("/", "match", "point.path").alias("key"), "point"
        ),
        rules.select(
            F.concat_ws("/", _reverse_host("host"), "path").alias("key"),
            precedence.alias("match"),
        ),
    )
    best_matches = rule_matches.groupBy("point.host", "point.path").agg(
        F.max("match").alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")
