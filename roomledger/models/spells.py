"""Room availability split into *spells*: maximal spans that are entirely occupied or entirely vacant.

Rooms are identified by id. A room is available when any of its rows is, and duplicate rows count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.models.rooms import build_room_windows
from roomledger.models.staging import Estate
from roomledger.models.tenancies import get_room_stays
from roomledger.operators import spans


def split_into_spells(windows: DataFrame, stays: DataFrame) -> DataFrame:
    """Split each room's availability ``windows`` into spells, flagged ``occupied`` where ``stays`` cover them."""

    def tag_spans(df: DataFrame, is_stay: int) -> DataFrame:
        return df.select("room_id", "start", "stop", F.lit(is_stay).alias("is_stay"))

    all_spans = tag_spans(windows, 0).union(tag_spans(stays, 1))
    segments = spans.sum_weights_by_segment(
        all_spans, ["room_id"], windows=1 - F.col("is_stay"), stays=F.col("is_stay")
    )
    available = segments.where("windows > 0").withColumn("occupied", F.col("stays") > 0)
    return spans.merge_adjacent_segments(available, ["room_id"], alike=["occupied"])


def build_estate_spells(estate: Estate) -> DataFrame:
    """Return the occupied and vacant spells for every room in the estate."""
    return split_into_spells(
        build_room_windows(estate.rooms, estate.properties),
        get_room_stays(estate.tenancies),
    )
