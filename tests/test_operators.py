"""Tests for operator results against brute force, and for partition balance when one key has a third of the rows."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roomledger.operators import joins, spans
from roomledger.operators.frames import explode_copies, skew_safe_sort
from roomledger.operators.ordered import OrderedGroups, with_row_number
from roomledger.operators.overlaps import find_overlapping_pairs
from tests.comparing import get_physical_plan, collect_rows
from tests.scaling import NO_BROADCAST_CONF, as_if_large, with_settings

SPAN_SCHEMA = "key STRING, id STRING, start DATE, stop DATE"


def generate_random_spans(lengths):
    choice = random.Random(5).choice
    starts = [date(2023, 12, 1) + timedelta(choice(range(300))) for _ in range(150)]
    rows = [
        (
            choice("aab"),
            f"t{choice(range(90))}",
            start,
            start + timedelta(choice(lengths)),
        )
        for start in starts
    ]
    return rows + rows[:20]


def date_range(start, stop):
    return [start + timedelta(offset) for offset in range((stop - start).days)]


@pytest.fixture(scope="module")
def stays(spark):
    return spark.createDataFrame(
        generate_random_spans([1, 1, 1, 2, 3, 5, 40]), SPAN_SCHEMA
    )


@pytest.fixture(scope="module")
def depths(stays):
    return Counter(
        (row.key, day)
        for row in stays.collect()
        for day in date_range(row.start, row.stop)
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and broadcast joins so each shuffle partition runs as its own task and skew is measurable."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with with_settings(spark, NO_BROADCAST_CONF | settings):
        yield


def create_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    return spark.range(300_000, numPartitions=32).select(key.alias("key"), "id")


def max_partition_share(df, partition_col):
    sizes = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_masks_cover_each_night_once(stays, depths):
    nights_df = spans.explode_night_masks(spans.build_coverage_masks(stays, "key"))
    assert sorted(nights_df.select("key", "date").collect()) == sorted(depths)


def test_remove_overlaps_covers_each_night_once(stays, depths):
    nights_df = spans.explode_by_day(spans.remove_overlaps(stays, "key"), "key")
    assert sorted(nights_df.select("key", "date").collect()) == sorted(depths)


def test_segment_weights_count_active_spans_per_day(stays, depths):
    daily_rows = spans.explode_by_day(
        spans.sum_weights_by_segment(stays, ["key"], depth=F.lit(1)), "key", "depth"
    ).collect()
    assert {(row.key, row.date): row.depth for row in daily_rows if row.depth} == depths


def test_merged_segments_match_clusters_of_contiguous_spans(stays, depths):
    expected_starts = sorted(
        (key, day) for key, day in depths if (key, day - timedelta(1)) not in depths
    )
    merged_df = spans.merge_adjacent_segments(
        spans.sum_weights_by_segment(stays, ["key"], depth=F.lit(1)).where("depth > 0"),
        ["key"],
    )
    clusters_df = spans.cluster_spans(stays.drop("id").distinct(), "key", touching=True)
    assert sorted(merged_df.select("key", "start").collect()) == expected_starts
    assert (
        sorted(clusters_df.select("key", "cluster").distinct().collect())
        == expected_starts
    )


def test_overlapping_pairs_match_brute_force(spark):
    rows = generate_random_spans([-40, -2, 0, 1, 7, 32, 33, 100])
    expected = Counter(
        (a[1:], b[1:])
        for a, b in permutations(rows, 2)
        if a[0] == b[0] and a[1] < b[1] and a[2] < b[3] and b[2] < a[3]
    )
    invalid_rows = [(None, *rows[0][1:]), (None, *rows[1][1:]), (*rows[0][:3], None)]
    pairs = find_overlapping_pairs(
        spark.createDataFrame(rows + invalid_rows, SPAN_SCHEMA), "key"
    ).collect()
    assert sorted(((pair.a[:3], pair.b[:3]), pair.copies) for pair in pairs) == sorted(
        expected.items()
    )


def test_zero_length_spans_are_not_compared_with_each_other(spark):
    # A pairwise check would take 45 billion comparisons.
    day = F.lit(date(2025, 5, 17))
    zero_length_df = spark.range(300_000).select(
        F.lit("hall"), F.col("id").cast("string"), day, day
    )
    long_stay_df = spark.createDataFrame(
        [("hall", "lodger", date(2025, 5, 1), date(2025, 6, 1))], SPAN_SCHEMA
    )
    assert (
        find_overlapping_pairs(long_stay_df.union(zero_length_df), "key").count()
        == 300_000
    )


def test_open_ended_stays_do_not_cause_row_explosion(spark):
    # Exploding these stays into date buckets up to their check-out would produce nine billion rows.
    start = F.date_add(F.lit(date(2025, 1, 1)), (F.col("id") % 90).cast("int"))
    open_ended_df = spark.range(100_000).select(
        F.floor(F.col("id") / 2), "id", start, F.lit(date(9999, 12, 31))
    )
    assert (
        find_overlapping_pairs(
            open_ended_df.toDF("key", "id", "start", "stop"), "key"
        ).count()
        == 50_000
    )


def test_explode_copies_produces_exact_row_counts(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 25_001)]
    exploded_df = explode_copies(
        spark.createDataFrame(counts, "key STRING, copies BIGINT")
    )
    assert collect_rows(exploded_df.groupBy("key").count()) == counts


@pytest.mark.parametrize("hot", ["left", "right", "both"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how, hot):
    def create_join_input(value_col, **key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)] + [
            None
        ] * 15
        random.Random(value_col).shuffle(keys)
        return spark.createDataFrame(
            [(key, n % 7) for n, key in enumerate(keys)], f"key STRING, {value_col} INT"
        )

    left = create_join_input(
        "a", both=20, left=25, right=2, lonely=20, cold=1, missing=1
    )
    right = create_join_input("b", both=20, left=2, right=25, unwanted=20, cold=1)
    with as_if_large(spark):
        salted_df = joins.skew_safe_join(left, right, "key", how, hot)
    assert collect_rows(salted_df) == collect_rows(left.join(right, "key", how))


@pytest.mark.parametrize(
    ("hot", "hot_key"), [("left", 7), ("left", None), ("right", 7)]
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, fixed_partitions, hot, hot_key
):
    sides = [create_skewed_df(spark, hot_key), spark.range(5000).toDF("key")]
    left, right = sides if hot == "left" else reversed(sides)
    assert (
        max_partition_share(left.join(right, "key", "left"), F.spark_partition_id())
        > 0.33
    )
    assert (
        max_partition_share(
            joins.skew_safe_join(left, right, "key", "left", hot),
            F.spark_partition_id(),
        )
        < 0.17
    )


def test_broadcast_decision_uses_actual_data_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    small_df = spark.range(100).withColumn("note", F.lit("short"))
    assert joins.fits_broadcast(small_df)
    assert not joins.fits_broadcast(small_df.withColumn("note", F.repeat("note", 400)))
    assert not joins.fits_broadcast(
        small_df.withColumn("copy", F.explode(F.array_repeat("id", 100)))
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.skew_safe_join(spark.range(10**9), small_df, "id")
    )


def test_join_size_accounts_for_duplicate_key_fanout(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    unique_df, duplicates_df = (
        spark.range(100).selectExpr(f"id % {num_keys} AS key") for num_keys in (100, 1)
    )
    assert joins.join_fits_broadcast(duplicates_df, unique_df, "key")
    assert not joins.join_fits_broadcast(duplicates_df, duplicates_df, "key")


def test_sliced_groups_match_plain_window_for_previous_and_next_values(
    spark, fixed_partitions
):
    choice = random.Random(3).choice
    rows = [
        (choice(["hot"] * 6 + ["a", "z", None]), n, choice([n] + [None] * 25))
        for n in range(400)
    ]
    rows = spark.createDataFrame(
        [*rows, ("hot", None, -1)], "key STRING, place INT, value INT"
    )
    with as_if_large(spark):
        groups = OrderedGroups.of(rows, "key", ["place"])
    groups = groups.with_previous("before", "value").with_next("after", "value")
    window = Window.partitionBy("key").orderBy("place")
    expected_df = rows.select(
        "*",
        F.last("value", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first("value", ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert groups.sliced
    assert collect_rows(groups.rows.drop("slice")) == collect_rows(expected_df)


def test_skewed_group_is_split_into_balanced_slices(spark, fixed_partitions):
    assert (
        max_partition_share(
            OrderedGroups.of(create_skewed_df(spark, 7), "key", ["id"]).rows, "slice"
        )
        < 0.1
    )


def test_skew_safe_sort_distributes_duplicate_rows_across_partitions(
    spark, fixed_partitions
):
    result = (
        skew_safe_sort(create_skewed_df(spark, 7).select("key"), "key")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert result["key"].to_pylist() == sorted(result["key"].to_pylist())
    assert max(Counter(result["task"].to_pylist()).values()) < 0.1 * len(result)


def test_row_numbers_are_consecutive_and_independent_of_input_order(spark):
    df = spark.range(20_000).withColumn("key", F.col("id") % 2)
    first, second = (
        collect_rows(with_row_number(input_df, ["key"], ["id"]))
        for input_df in (df, df.repartition(5))
    )
    assert first == second
    assert sorted(row_number for _, key, row_number in first if key == 1) == list(
        range(10_000)
    )


def test_struct_field_subset_can_be_selected_after_salted_join(spark):
    left, right = (
        spark.range(6)
        .selectExpr("id AS key", f"struct(id + 1 AS a, id + 2 AS b, id AS c) AS {name}")
        .repartition(2)
        for name in ("ours", "theirs")
    )
    with as_if_large(spark):
        actual = collect_rows(
            joins.skew_safe_join(left, right, "key"),
            "ours.a",
            "ours.b",
            "theirs.a",
            "theirs.b",
        )
    assert actual == [(key + 1, key + 2) * 2 for key in range(6)]
