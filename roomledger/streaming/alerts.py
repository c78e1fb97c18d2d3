"""Streaming jobs that generate alerts from the update streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import ROOMS, TENANCIES
from roomledger.functions.dates import MICROS_PER_HOUR, days_between
from roomledger.history.versions import MergedTable
from roomledger.models.staging import stage
from roomledger.models.tenancies import get_room_stays
from roomledger.operators.frames import create_empty_df, union_all
from roomledger.operators.joins import skew_safe_join
from roomledger.operators.overlaps import find_overlapping_pairs
from roomledger.session import run_concurrently
from roomledger.sources.batch_tables import AppendTable, KeyedTable, next_batch_id
from roomledger.sources.scratch import checkpoint_to_parquet
from roomledger.sources.warehouse import Warehouse
from roomledger.streaming.job import StreamJob

_WEEK_MICROS = 168 * MICROS_PER_HOUR
# Number of salt values (lanes) per room, so a hot key such as a placeholder room doesn't skew one bucket.
_LANES = 16


class DoubleBookingAlerts(StreamJob):
    """Tracks unresolved double bookings that involve an updated tenancy.

    Each batch retracts the alerts for changed tenancies and rechecks only those tenancies for overlaps, looking up
    candidates in a second copy of the stays that is bucketed by room. Each alert is stored under both of its
    tenancy IDs, so finding the alerts to retract does not shuffle the stored rows.
    """

    name = "double_bookings"
    _SCHEMA = "room_id STRING, tenancy_a STRING, tenancy_b STRING, first_night DATE, overlap_days BIGINT"
    _PAIR = ("tenancy_a", "tenancy_b")

    def __init__(self, warehouse: Warehouse, raw_tenancies: DataFrame) -> None:
        super().__init__(warehouse)
        stays = self._in_lanes(stage(TENANCIES, raw_tenancies))
        bucket_cols = ["room_id", "lane"]
        empty_alerts = self._per_party(create_empty_df(self._spark, self._SCHEMA))
        self._tenancies, self._stays, self._alerts = run_concurrently(
            self._spark,
            lambda: MergedTable(
                warehouse, f"{self.name}.tenancies", TENANCIES, raw_tenancies
            ),
            lambda: KeyedTable(
                warehouse,
                f"{self.name}.stays",
                [*bucket_cols, "id"],
                stays,
                bucket_cols,
            ),
            lambda: KeyedTable(
                warehouse,
                f"{self.name}.alerts_by_party",
                ["id", *self._PAIR],
                empty_alerts,
                ["id"],
            ),
        )

    def _per_party(self, alerts: DataFrame) -> DataFrame:
        return alerts.withColumn("id", F.explode(F.array(*self._PAIR)))

    @staticmethod
    def _in_lanes(tenancies: DataFrame) -> DataFrame:
        salt = F.pmod(F.xxhash64("id"), _LANES).alias("lane")
        return get_room_stays(tenancies).select("room_id", salt, "id", "start", "stop")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tenancies.merge(batch_df)
        table_batch_id = self._tenancies.last_batch
        last_batch_id = self._alerts.last_batch
        changed_tenancies = checkpoint_to_parquet(
            self._tenancies.changed_after(last_batch_id)
        )
        changelog = self._tenancies.changes_after(last_batch_id)
        self._stays.replace(
            table_batch_id,
            self._in_lanes(changed_tenancies),
            clearing=self._in_lanes(changelog.where("copies < 0")),
        )
        # A few stays can produce many overlapping pairs, so materialize the alerts to determine the bucket count.
        new_alerts = checkpoint_to_parquet(
            self._per_party(self._clashes_of(changed_tenancies))
        )
        retracted_alerts = self._alerts.lookup(changed_tenancies)
        self._alerts.replace(
            table_batch_id, new_alerts, clearing=self._per_party(retracted_alerts)
        )

    def _clashes_of(self, changed_tenancies: DataFrame) -> DataFrame:
        stays = self._in_lanes(changed_tenancies)
        date_ranges = stays.groupBy("room_id").agg(
            F.min("start").alias("since"), F.max("stop").alias("until")
        )
        lookup_keys = date_ranges.withColumn(
            "lane", F.expr(f"explode(sequence(0L, {_LANES - 1}))")
        )
        candidates = skew_safe_join(
            checkpoint_to_parquet(self._stays.lookup(lookup_keys)),
            date_ranges,
            "room_id",
        )
        candidates = candidates.where("start < until AND since < stop")
        tagged_stays = union_all(
            [
                stays.withColumn("is_new", F.lit(True)),
                candidates.withColumn("is_new", F.lit(False)),
            ]
        )
        overlaps = find_overlapping_pairs(
            tagged_stays, "room_id", across="is_new"
        ).select(
            "room_id",
            F.col("a.id").alias("tenancy_a"),
            F.col("b.id").alias("tenancy_b"),
            F.greatest("a.start", "b.start").alias("first_night"),
            "overlap_days",
        )
        return overlaps.distinct()

    def read(self) -> DataFrame:
        return self._alerts.read().where("id = tenancy_a").drop("id")


def union_bookings_and_deletions(
    tenancy_updates: DataFrame, room_updates: DataFrame
) -> DataFrame:
    """Union the stays and room deletions from two logs or streams into the input for ``DeletedRoomAlerts``."""
    log_cols = ("update_id", "logged_at")
    bookings = get_room_stays(stage(TENANCIES, tenancy_updates, *log_cols)).select(
        *log_cols, "room_id", F.col("id").alias("tenancy_id"), "start", "stop"
    )
    deletions = stage(ROOMS, room_updates, *log_cols).select(
        *log_cols, F.col("id").alias("room_id"), "deleted_at"
    )
    events = union_all([bookings, deletions.where("deleted_at IS NOT NULL")])
    # Store the timestamp as an integer so that Parquet statistics can be used to skip old files.
    return events.withColumn("logged", F.unix_micros("logged_at")).drop("logged_at")


def _filter_recent_state(state_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter out state rows that are too old to match any incoming row."""
    return state_df.where(
        F.col("logged") >= incoming_df.agg(F.min("logged") - _WEEK_MICROS).scalar()
    )


def _match_bookings_to_deletions(
    bookings: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Join each booking to deletions of its room that were logged within a week of it and exclude booked nights."""
    # Include the week in the join key to avoid a cross product over a busy room's entire history.
    week = F.floor(F.col("logged") / _WEEK_MICROS)
    deletions_by_week = deletions.select(
        "room_id",
        F.explode(F.sequence(week - 1, week + 1)).alias("week"),
        F.col("update_id").alias("room_update_id"),
        F.col("logged").alias("room_logged"),
        "deleted_at",
    )
    bookings = bookings.drop("deleted_at").withColumn("week", week)
    return (
        skew_safe_join(bookings, deletions_by_week, ["room_id", "week"], hot="both")
        .where(F.abs(F.col("logged") - F.col("room_logged")) <= _WEEK_MICROS)
        .where("deleted_at < stop")
        .select(
            F.col("update_id").alias("tenancy_update_id"),
            "room_update_id",
            "tenancy_id",
            "room_id",
            "deleted_at",
            days_between(F.greatest("start", "deleted_at"), "stop").alias(
                "excluded_nights"
            ),
        )
    )


class DeletedRoomAlerts(StreamJob):
    """Flags bookings that lose nights to a room deletion logged within a week of the booking.

    Both sides of the join are persisted, so matches are found regardless of arrival order or lateness.
    """

    name = "deleted_rooms"
    _SCHEMA = (
        "tenancy_update_id BIGINT, room_update_id BIGINT, tenancy_id STRING, room_id STRING, "
        "deleted_at DATE, excluded_nights BIGINT"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        empty_logs = (
            create_empty_df(self._spark, entity.log_schema)
            for entity in (TENANCIES, ROOMS)
        )
        empty_events = union_bookings_and_deletions(*empty_logs)
        self._bookings = AppendTable(warehouse, f"{self.name}.bookings", empty_events)
        self._deletions = AppendTable(warehouse, f"{self.name}.deletions", empty_events)
        self._alerts = AppendTable(
            warehouse, f"{self.name}.alerts", create_empty_df(self._spark, self._SCHEMA)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table_batch_id = next_batch_id(self._bookings, self._deletions)
        last_batch_id = self._alerts.last_batch
        run_concurrently(
            self._spark,
            lambda: self._bookings.append_unseen(
                table_batch_id, batch_df.where("deleted_at IS NULL")
            ),
            lambda: self._deletions.append_unseen(
                table_batch_id, batch_df.where("deleted_at IS NOT NULL")
            ),
        )
        bookings = self._bookings.added_after(last_batch_id)
        deletions = self._deletions.added_after(last_batch_id)
        new_booking_alerts = _match_bookings_to_deletions(
            bookings, _filter_recent_state(self._deletions.read(), bookings)
        )
        existing_booking_alerts = _match_bookings_to_deletions(
            _filter_recent_state(self._bookings.read(through=last_batch_id), deletions),
            deletions,
        )
        self._alerts.append(
            table_batch_id, new_booking_alerts.union(existing_booking_alerts)
        )

    def read(self) -> DataFrame:
        return self._alerts.read()
