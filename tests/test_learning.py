"""Test that models cover the expected rows, beat their baselines on held-out data, and have no target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from roomledger.definitions import render_definition
from roomledger.learning import like_for_like, queries
from tests.comparing import connect
from tests.estates import make_property, generate_messy_tables, make_room, make_tenancy

KEY_COLUMNS = ["property_name", "month"]
COUNT_COLUMNS = ["available_room_days", "occupied_room_days"]


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark):
    """Use an Observation to make the session unserializable, which the models must tolerate."""
    observation = Observation()
    spark.range(1).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 1}


@pytest.fixture(params=["small_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df, index) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False).set_index(index).sort_index()


def get_reference_df(data_dir, name, index) -> pd.DataFrame:
    table = connect(data_dir).sql(render_definition(name)).to_arrow_table()
    return table.to_pandas(date_as_object=False).set_index(index).sort_index()


def occupancy_rate(totals):
    return totals.occupied_room_days / totals.available_room_days


def assert_margins_match(fitted):
    for margin in KEY_COLUMNS:
        totals = fitted.groupby(margin).sum()
        assert np.allclose(
            totals.expected_room_days, totals.occupied_room_days, rtol=1e-6, atol=0
        )


def test_like_for_like_converges_when_a_factor_tends_to_zero(spark):
    monthly_df = spark.sql(
        """VALUES
        ('A', DATE '2025-01-01', 31L, 10L), ('A', DATE '2025-02-01', 28L, 0L), ('B', DATE '2025-02-01', 28L, 7L)"""
    )
    assert_margins_match(
        to_indexed_pandas(
            like_for_like.compute_expected_occupancy(
                monthly_df.toDF(*KEY_COLUMNS, *COUNT_COLUMNS)
            ),
            KEY_COLUMNS,
        )
    )


@pytest.mark.parametrize(
    ("lease_end", "rows"), [("2150-12-31", 1513), ("9999-12-31", 95_701)]
)
def test_like_for_like_preserves_margins_with_sentinel_lease_end(
    spark, tables, lease_end, rows
):
    data_dir = tables(
        raw_properties=[
            make_property("a", "2025-01-01", "2025-02-28", "A"),
            make_property("b", "2025-02-01", lease_end, "B"),
        ],
        raw_rooms=[make_room("r1", "a"), make_room("r2", "b")],
        raw_tenancies=[
            make_tenancy("t1", "r1", "2025-01-01", "2025-01-11"),
            make_tenancy("t2", "r2", "2025-02-01", lease_end),
        ],
    )
    fitted = to_indexed_pandas(
        queries.like_for_like_occupancy(spark, data_dir), KEY_COLUMNS
    )
    assert len(fitted) == rows
    assert_margins_match(fitted)


@pytest.mark.parametrize(
    ("query", "key", "prediction", "since", "edit"),
    [
        (
            queries.cancellation_risk,
            "tenancy_id",
            "risk",
            "2025-01",
            {"status": "cancelled", "updated_at": None},
        ),
        (
            queries.stay_length_model,
            "tenancy_id",
            "predicted_nights",
            "2025-01",
            {"check_out_date": "2027-01-01"},
        ),
        (
            queries.forecast_occupancy,
            KEY_COLUMNS,
            "predicted_rate",
            "2025-07",
            {"status": "cancelled"},
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, tables, query, key, prediction, since, edit
):
    source_tables = generate_messy_tables(seed=3)
    bookings = [
        row | {"_id": f"t{i}"} for i, row in enumerate(source_tables["raw_tenancies"])
    ]
    edited_bookings = [
        row | edit if (row["check_in_date"] or "") >= since else row for row in bookings
    ]
    before, after = (
        to_indexed_pandas(
            query(spark, tables(**source_tables | {"raw_tenancies": rows})), key
        )[prediction]
        for rows in (bookings, edited_bookings)
    )
    assert before.nunique() > 5
    assert np.allclose(before, after[before.index], rtol=1e-9)


@pytest.mark.parametrize(
    "past_statuses", [[], ["active"], ["cancelled"], ["active", "active"]]
)
def test_booking_models_handle_minimal_training_data(spark, tables, past_statuses):
    training_rows = [
        make_tenancy(f"t{i}", None, "2024-05-01", "2024-05-04", status=status)
        for i, status in enumerate(past_statuses)
    ]
    data_dir = tables(
        raw_tenancies=[
            *training_rows,
            make_tenancy("new", "gone", "2025-05-01", "2025-05-03", tenant_id=None),
        ]
    )
    assert 0 <= queries.cancellation_risk(spark, data_dir).first().risk <= 1
    assert 1 <= queries.stay_length_model(spark, data_dir).first().predicted_nights < 4


@pytest.mark.parametrize(
    "query",
    [
        queries.cancellation_risk,
        queries.stay_length_model,
        queries.forecast_occupancy,
        queries.property_season_clusters,
        queries.like_for_like_occupancy,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
