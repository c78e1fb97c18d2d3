"""Events and activity metrics derived from the tenancy update stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import TENANCIES
from roomledger.functions.dates import MICROS_PER_HOUR, days_between, utc_hour
from roomledger.functions.labels import is_cancelled
from roomledger.history.versions import VERSION_COLUMNS, stage_with_version
from roomledger.operators.frames import create_empty_df
from roomledger.operators.ordered import OrderedGroups
from roomledger.sources.batch_tables import AppendTable, KeyedTable, next_batch_id
from roomledger.sources.scratch import checkpoint_to_parquet
from roomledger.sources.warehouse import Warehouse
from roomledger.streaming.job import StreamJob


class HourlyActivity(StreamJob):
    """Counts updates, cancellations and late arrivals per UTC hour of event time.

    Each batch is deduplicated against previously seen updates, then added to the hourly totals.
    """

    name = "activity"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        empty_events = self._events_of(
            create_empty_df(self._spark, TENANCIES.log_schema)
        )
        self._events = AppendTable(warehouse, f"{self.name}.events", empty_events)
        self._hours = KeyedTable(
            warehouse,
            f"{self.name}.hours",
            ["hour_start"],
            empty_events.drop("update_id"),
        )

    @staticmethod
    def _events_of(updates: DataFrame) -> DataFrame:
        event_time = F.coalesce("version_at", "logged_at")
        is_late = (
            F.unix_micros("logged_at") - F.unix_micros(event_time) > MICROS_PER_HOUR
        )
        return stage_with_version(TENANCIES, updates, "logged_at").select(
            "update_id",
            utc_hour(event_time).alias("hour_start"),
            F.lit(1).cast("long").alias("updates"),
            is_cancelled().cast("long").alias("cancelled"),
            is_late.cast("long").alias("late"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table_batch_id = next_batch_id(self._events)
        self._events.append_unseen(table_batch_id, self._events_of(batch_df))
        new_events = self._events.added_after(self._hours.last_batch).drop("update_id")
        totals = (
            new_events.unionByName(self._hours.lookup(new_events))
            .groupBy("hour_start")
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("updates", "cancelled", "late")
                )
            )
        )
        self._hours.replace(table_batch_id, totals)

    def read(self) -> DataFrame:
        return self._hours.read()


class CancellationEvents(StreamJob):
    """Detects the versions in which a tenancy was cancelled or reinstated.

    A late-arriving version can create or retract an adjacent event, so each batch recomputes the events of the
    affected tenancies from their full version history.
    """

    name = "cancellations"
    _SCHEMA = (
        "update_id BIGINT, tenancy_id STRING, event_type STRING, notice_days BIGINT"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        empty_versions = self._versions_of(
            create_empty_df(self._spark, TENANCIES.log_schema)
        )
        empty_events = create_empty_df(self._spark, self._SCHEMA)
        keys = ["tenancy_id"]
        self._versions = KeyedTable(
            warehouse,
            f"{self.name}.versions",
            [*keys, "update_id"],
            empty_versions,
            keys,
        )
        self._events = KeyedTable(warehouse, f"{self.name}.events", keys, empty_events)

    @staticmethod
    def _versions_of(updates: DataFrame) -> DataFrame:
        return stage_with_version(TENANCIES, updates).select(
            F.col("id").alias("tenancy_id"),
            *VERSION_COLUMNS,
            is_cancelled().alias("cancelled"),
            days_between("updated_at", "check_in_date").alias("notice_days"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table_batch_id = next_batch_id(self._versions)
        self._versions.replace(table_batch_id, self._versions_of(batch_df).distinct())
        affected_ids = self._versions.changes_after(self._events.last_batch).select(
            "tenancy_id"
        )
        events = (
            OrderedGroups.of(
                checkpoint_to_parquet(self._versions.lookup(affected_ids)),
                "tenancy_id",
                VERSION_COLUMNS,
            )
            .with_previous("was_cancelled", "cancelled")
            .rows.where("cancelled <> coalesce(was_cancelled, false)")
            .withColumn(
                "event_type",
                F.when(F.col("cancelled"), "cancelled").otherwise("reinstated"),
            )
        )
        self._events.replace(table_batch_id, events, clearing=affected_ids.distinct())

    def read(self) -> DataFrame:
        return self._events.read()
