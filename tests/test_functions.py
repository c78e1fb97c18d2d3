"""Test column expressions on individual values. The invalid dates are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from roomledger.functions import dates, naming, ranges
from roomledger.functions.masks import month_night_mask
from roomledger.inspection.cleaning import strictly_staged_tenancies
from tests.comparing import collect_rows
from tests.estates import make_tenancy

# Valid strings for 17 May 2024, mapped to their format and equivalent UTC timestamp.
VALID_TIMESTAMPS = {
    "2024-05-17": ("date", "2024-05-17T00:00:00Z"),
    "2024-05-17T08:30:00Z": ("iso", "2024-05-17T08:30:00Z"),
    "2024-05-17 08:30:00": ("space", "2024-05-17T08:30:00Z"),
    "2024-05-17T08:30:00.25": ("iso", "2024-05-17T08:30:00.25Z"),
    "2024-05-17T08:30:00.123456789Z": ("iso", "2024-05-17T08:30:00.123456Z"),
    "2024-05-17T23:30:00-05:30": ("iso", "2024-05-18T05:00:00Z"),
    "2024-05-17 01:00:00+23:00": ("space", "2024-05-16T02:00:00Z"),
}
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2024",
    "2024-05",
    "2024-5-17",
    "17/05/2024",
    "2024-02-30",
    "2024-02-30T08:30:00Z",
    " 2024-05-17",
    "2024-05-17\n",
    "2024-05-17 tbc",
    "2024-05-17Z",
    "2024-05-17T08:30",
    "2024-05-17T24:00:00",
    "2024-05-17T08:30:60",
    "2024-05-17T08:30:00+0200",
    "0000-00-00 00:00:00",
]


def read(spark, date_strings):
    df = spark.createDataFrame([(text,) for text in date_strings], "text STRING")
    epoch_micros = F.unix_micros(dates.parse_timestamp("text"))
    return df.select(
        dates.parse_date("text"),
        dates.detect_date_format("text"),
        epoch_micros,
        dates.has_invalid_date("text"),
    )


def test_valid_strings_parse_to_local_date_and_utc_timestamp(spark):
    assert read(spark, VALID_TIMESTAMPS).collect() == [
        (
            date(2024, 5, 17),
            date_format,
            round(datetime.fromisoformat(utc_timestamp).timestamp() * 1e6),
            False,
        )
        for date_format, utc_timestamp in VALID_TIMESTAMPS.values()
    ]


def test_invalid_and_null_strings_parse_to_null(spark):
    assert read(spark, INVALID_TIMESTAMPS).collect() == [
        (None, "other", None, True)
    ] * len(INVALID_TIMESTAMPS)
    assert read(spark, [None]).collect() == [(None, "null", None, False)]


def test_strict_parsing_allows_null_and_reports_invalid_value(spark):
    def parse_strict(text):
        return spark.sql(
            f"SELECT {dates.strict_day_sql('text')} FROM VALUES (string(?)) AS t(text)",
            [text],
        )

    assert parse_strict(None).first() == (None,)
    with pytest.raises(SparkRuntimeException, match="Unreadable date: 2024-02-30"):
        parse_strict("2024-02-30").collect()


def test_only_lease_end_date_is_inclusive(spark):
    start_date = F.lit(date(2025, 1, 2))
    end_date = F.lit(date(2025, 1, 4))
    days_df = spark.createDataFrame(
        [(date(2025, 1, day),) for day in range(1, 6)], "day DATE"
    ).withColumns(
        dict.fromkeys(["lease_start_date", "check_in_date"], start_date)
        | dict.fromkeys(["lease_end_date", "check_out_date", "deleted_at"], end_date)
    )

    def get_matching_days(condition):
        return [row.day.day for row in days_df.where(condition).collect()]

    assert get_matching_days(ranges.is_during_lease("day")) == [2, 3, 4]
    assert get_matching_days(ranges.is_during_stay("day")) == [2, 3]
    assert get_matching_days(ranges.is_before_deletion("day", "deleted_at")) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("start", "stop", "mask"),
    [
        ("2024-02-02", "2024-02-05", 0b1110),
        ("2023-12-01", "2024-04-01", 2**29 - 1),
        ("2024-01-01", "2024-02-01", 0),
        ("2024-03-01", "2024-06-01", 0),
    ],
)
def test_night_mask_is_clipped_to_month(spark, start, stop, mask):
    interval_df = spark.sql(
        "SELECT date(?) AS start, date(?) AS stop, DATE '2024-02-01' AS month",
        [start, stop],
    )
    assert interval_df.select(month_night_mask("start", "stop")).first() == (mask,)


def test_snake_case_is_consistent_between_python_and_spark(spark):
    expected = {
        "_id": "_id",
        "checkInDate": "check_in_date",
        "legacyID": "legacy_id",
        "floor2B": "floor2_b",
    }
    keys_df = spark.createDataFrame([(key,) for key in expected], "key STRING")
    assert {key: naming.snake_case(key) for key in expected} == expected
    assert (
        dict(keys_df.select("key", naming.snake_case_expr("key")).collect()) == expected
    )


def test_snake_case_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="room_id"):
        naming.with_snake_case_columns(spark.sql("SELECT 1 AS roomId, 2 AS room_id"))


def test_strict_staging_returns_parsed_dates_or_error_for_each_row(spark, tables):
    bookings = [
        make_tenancy("t1", "r1", "2025-03-01", None),
        make_tenancy("t2", "r1", "2025-03-01", "2025-02-30"),
    ]
    data_dir = tables(raw_tenancies=bookings)
    assert collect_rows(
        strictly_staged_tenancies(spark, data_dir), "id", "check_in_date", "error"
    ) == [
        ("t1", "2025-03-01", None),
        ("t2", None, "Unreadable date: 2025-02-30"),
    ]
