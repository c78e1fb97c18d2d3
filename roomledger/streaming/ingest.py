"""Streaming ingestion of export files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.entities import ENTITIES
from roomledger.operators.frames import create_empty_df, union_all
from roomledger.session import run_concurrently
from roomledger.sources import exports
from roomledger.sources.batch_tables import AppendTable
from roomledger.sources.scratch import checkpoint_to_parquet
from roomledger.sources.warehouse import Warehouse
from roomledger.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Appends documents to three raw tables and malformed lines to a quarantine table.

    Identical lines count as separate documents, so writes are made idempotent by the micro-batch ID rather
    than by deduplicating on content.
    """

    name = "ingest"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schemas = {entity.name: entity.raw_schema for entity in ENTITIES} | {
            "quarantine": "line_text STRING"
        }
        self._tables: dict[str, AppendTable] = {}
        for table, schema in schemas.items():
            empty_df = create_empty_df(
                self._spark, f"{exports.ORIGIN_SCHEMA}, {schema}"
            )
            self._tables[table] = AppendTable(
                warehouse, f"{self.name}.{table}", empty_df
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_malformed = F.col("malformed")
        parsed_df = exports.parse_known_files(batch_df).withColumn(
            "line_text", F.when(is_malformed, F.col("line_text"))
        )
        # Checkpoint so that the JSON is parsed only once for all four tables.
        parsed_df = checkpoint_to_parquet(parsed_df.drop("unreadable_date"))
        table_dfs = {
            entity.name: exports.filter_by_entity(parsed_df, entity).where(
                ~is_malformed
            )
            for entity in ENTITIES
        }
        table_dfs["quarantine"] = parsed_df.where(is_malformed)
        append_tasks = (
            partial(self._tables[table].append, batch_id + 1, df)
            for table, df in table_dfs.items()
        )
        run_concurrently(self._spark, *append_tasks)

    def table(self, name: str) -> DataFrame:
        """Read the 'properties', 'rooms', 'tenancies' or 'quarantine' table."""
        return self._tables[name].read()

    def read(self) -> DataFrame:
        """Return the counts of stored documents, distinct IDs and malformed lines per export file."""
        return (
            union_all(map(self.table, self._tables))
            .groupBy("export_date", "file_name")
            .agg(
                F.count_if(F.isnull("line_text")).alias("documents"),
                F.count_distinct("_id").alias("distinct_ids"),
                F.count("line_text").alias("malformed_lines"),
            )
        )
