"""Streaming job definitions. Run them with `FileStreamSource` or `replay`."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.distribution import KeySet, lookup_join
from comarca.plans import staging, star, updates
from comarca.plans.cleaning import clean_population
from comarca.plans.lake import Lake
from comarca.plans.reports.mortality import aggregate_deaths_by_autonomy
from comarca.plans.star import MUNICIPALITY_KEY_COLUMNS
from comarca.plans.warehouse import Warehouse
from comarca.runtime import checkpoint, run_concurrently
from comarca.sources.datasets import COUNTRY_COL, FILE_KEY
from comarca.streaming.inbox import StreamJob
from comarca.streaming.sinks import (
    BatchPartitionedTable,
    RunningAggregateTable,
    store_once,
)

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


class PopulationStagingJob(StreamJob):
    """Cleans raw population files and writes them to staging. All rows of a file must arrive in the same batch."""

    name = "population-files"

    def __init__(self, lake: Lake, *, repairs: bool) -> None:
        super().__init__(lake)
        self.repairs = repairs
        self.staged = staging.get_staging_table(lake, "population")
        self.quarantine = staging.get_quarantine_table(lake, "population")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        clean_df, _, quarantined_df = clean_population(batch_df, repairs=self.repairs)
        file_keys = KeySet(checkpoint(batch_df.select(*FILE_KEY).distinct()))
        csv_table = staging.get_csv_table(self.lake, "population")
        outputs = [
            (self.staged, clean_df),
            (self.quarantine, quarantined_df),
            *([(csv_table, clean_df)] if csv_table.exists() else []),
        ]
        run_concurrently(
            batch_df.sparkSession,
            (partial(store_once, *output, file_keys) for output in outputs),
        )

    def read(self) -> DataFrame:
        return self.staged.read()


class PopulationFactJob(StreamJob):
    """Merges staged population rows into the fact table, keeping each total's maximum and the source row count."""

    name = "population-fact"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates.merge_staged_rows(Warehouse(self.lake), batch_df, batch_id)

    def read(self) -> DataFrame:
        return (
            Warehouse(self.lake)
            .tracked_population()
            .read()
            .select(*star.FACT_POPULATION.columns, "source_rows")
        )


class DeathsDashboardJob(StreamJob):
    """Incrementally aggregates staged deaths into yearly totals by autonomy, cause and sex."""

    name = "deaths-dashboard"

    def __init__(self, lake: Lake, provinces_df: DataFrame) -> None:
        super().__init__(lake)
        self.dimensions = {star.DIM_PROVINCE.name: checkpoint(provinces_df)}
        key_schema = "country_id long, codauto long, ref_year long, death_cause_code string, sex string"
        measures = {"total_deaths": "sum", "fact_rows": "sum"}
        self.totals = RunningAggregateTable(
            lake, "streams/deaths_dashboard", key_schema, measures, ["ref_year"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(
            aggregate_deaths_by_autonomy(
                star.complete_rows(star.FACT_DEATHS, batch_df), self.dimensions
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class PopulationCorrectionsJob(StreamJob):
    """Upserts the update feed into the fact table. The latest `published_at` wins, regardless of arrival order."""

    name = "corrections"

    def __init__(self, warehouse: Warehouse, municipalities_df: DataFrame) -> None:
        super().__init__(warehouse.lake)
        self.warehouse = warehouse
        self.municipalities = checkpoint(
            municipalities_df.select(*MUNICIPALITY_KEY_COLUMNS)
        )
        self.quarantine = BatchPartitionedTable(
            warehouse.lake, "quarantine/streamed_updates", updates.QUARANTINE_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(
            updates.validate_updates(batch_df, self.municipalities, "published_at")
        )
        writes = [
            lambda: updates.upsert_corrections(
                self.warehouse, updates.get_latest_updates(validated_df)
            ),
            lambda: self.quarantine.add(
                validated_df.filter("reason IS NOT NULL"), batch_id
            ),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return updates.read_fact_with_outcomes(self.warehouse)


class UpdateMonitorJob(StreamJob):
    """Counts updates, redeliveries, late arrivals and unknown municipalities per country and publication day.

    Duplicates can arrive arbitrarily late, so every update ID is retained for deduplication. Duplicates share a
    publication day, so each batch reads only the ID and count partitions for the days it contains.
    """

    name = "update-monitor"

    def __init__(self, lake: Lake, municipalities_df: DataFrame) -> None:
        super().__init__(lake)
        self.municipalities = checkpoint(
            municipalities_df.selectExpr(*MUNICIPALITY_KEY_COLUMNS, "true AS known")
        )
        self.seen = BatchPartitionedTable(
            lake,
            "streams/seen_updates",
            "published_day date, update_id long",
            ["published_day"],
        )
        key_schema = "country_id long, published_day date"
        measures = dict.fromkeys(
            ("updates", "redeliveries", "late_updates", "unknown_updates"), "sum"
        )
        self.counts = RunningAggregateTable(
            lake, "streams/update_monitor", key_schema, measures, ["published_day"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.filter("published_at IS NOT NULL").withColumn(
            "published_day", F.to_date("published_at")
        )
        seen_df = self.seen.read(
            KeySet(dated_df.select("published_day")), before=batch_id
        )
        updates_df = (
            dated_df.groupBy(
                "update_id",
                *MUNICIPALITY_KEY_COLUMNS,
                "published_day",
                "published_at",
                "received_at",
            )
            .agg(F.expr("count(*) AS copies"))
            .join(seen_df.selectExpr("update_id", "true AS seen"), "update_id", "left")
        )
        updates_df = checkpoint(
            lookup_join(
                updates_df, self.municipalities, MUNICIPALITY_KEY_COLUMNS, "left"
            )
        )
        counts_df = updates_df.groupBy(COUNTRY_COL, "published_day").agg(
            F.expr("count_if(seen IS NULL) AS updates"),
            F.expr("sum(copies) - count_if(seen IS NULL) AS redeliveries"),
            F.expr(
                f"count_if(seen IS NULL AND received_at > published_at + {LATE_ARRIVAL_THRESHOLD}) AS late_updates"
            ),
            F.expr("count_if(seen IS NULL AND known IS NULL) AS unknown_updates"),
        )
        writes = [
            lambda: self.seen.add(updates_df.filter("seen IS NULL"), batch_id),
            lambda: self.counts.add(counts_df, batch_id),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return self.counts.read()
