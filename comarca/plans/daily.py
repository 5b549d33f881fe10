"""End-to-end pipeline from downloads or landed tables to the warehouse, with an exit code per country."""

from collections.abc import Callable
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.distribution import KeySet
from comarca.plans import landing, staging, star
from comarca.plans.lake import Lake
from comarca.plans.run_log import RunLog
from comarca.plans.warehouse import (
    Warehouse,
    get_loaded_countries,
    refresh_warehouse,
    count_stored_rows,
)
from comarca.runtime import checkpoint
from comarca.sources.csv_files import ParseResult
from comarca.sources.datasets import COUNTRY_COL, Tables
from comarca.sources.downloads import Downloads

# Only landing is retried, as it depends on external systems. Cleaning and loading failures are deterministic.
MAX_LANDING_ATTEMPTS = 3
# Name of the report that holds the result of each country's latest run.
CONTROL_TOTALS = "control_totals"


class RunExitCode(IntEnum):
    """The stage at which a country's run ended."""

    LOADED = 0
    NOT_STAGED = 2
    NOT_LOADED = 4


def run_from_downloads(
    source: DataFrame | Downloads,
    geography_lookup: ParseResult,
    lake: Lake,
    *,
    decimal_comma: bool = False,
    log: RunLog | None = None
) -> DataFrame:
    """Land numbered lines or opened downloads, then clean, validate and load all landed data for their countries.

    Returns the exit code and control totals per country, which are also written to the CONTROL_TOTALS report.
    """
    log = log or RunLog(lake)
    land_fn = landing.land_downloads if isinstance(source, Downloads) else landing.land
    landing_report = log.run(
        "landing", lambda: land_fn(source, lake), attempts=MAX_LANDING_ATTEMPTS
    )
    countries = KeySet(landing_report.select(COUNTRY_COL))
    stage_fn = partial(
        staging.stage_landed,
        lake,
        geography_lookup,
        countries,
        decimal_comma=decimal_comma,
    )
    return _build_control_totals(
        landing_report, *_stage_and_load(stage_fn, lake, log), lake
    )


def run_from_landed(
    geography_lookup: ParseResult, lake: Lake, *, decimal_comma: bool = False
) -> DataFrame:
    """Clean, validate and load all previously landed files. Returns the same report as `run_from_downloads`."""
    stage_fn = partial(
        staging.stage_landed, lake, geography_lookup, decimal_comma=decimal_comma
    )
    staging_status, validation_results = _stage_and_load(stage_fn, lake, RunLog(lake))
    return _build_control_totals(
        staging_status, staging_status, validation_results, lake
    )


def run_from_raw(
    raw: Tables,
    lake: Lake,
    *,
    repairs: bool,
    decimal_comma: bool = False,
    unusable_files: Tables | None = None
) -> DataFrame:
    """Clean, validate and load already landed raw tables. Returns the same report as `run_from_downloads`."""

    def stage_fn() -> staging.StagingResult:
        return staging.stage_raw(
            raw,
            lake,
            repairs=repairs,
            decimal_comma=decimal_comma,
            unusable_files=unusable_files,
        )

    staging_status, validation_results = _stage_and_load(stage_fn, lake, RunLog(lake))
    return _build_control_totals(
        staging_status, staging_status, validation_results, lake
    )


def run_from_staging(staged: Tables, lake: Lake) -> DataFrame:
    """Validate and load staged datasets, which may have been edited. Returns the same report as `run_from_downloads`."""
    validation_results = RunLog(lake).run(
        "loading", lambda: refresh_warehouse(staged, Warehouse(lake))
    )
    return _build_control_totals(
        validation_results,
        validation_results.selectExpr(COUNTRY_COL, "'staged' AS status"),
        validation_results,
        lake,
    )


def _stage_and_load(
    stage_fn: Callable[[], staging.StagingResult], lake: Lake, log: RunLog
) -> tuple[DataFrame, DataFrame]:
    staging_status, tables = log.run(
        "cleaning", stage_fn, statuses=lambda result: result.outcome
    )
    return staging_status, log.run(
        "loading", lambda: refresh_warehouse(tables, Warehouse(lake))
    )


def _build_control_totals(
    input_countries: DataFrame,
    staging_status: DataFrame,
    validation_results: DataFrame,
    lake: Lake,
) -> DataFrame:
    progress = (
        input_countries.selectExpr(COUNTRY_COL, "0 AS stages_passed")
        .union(
            staging.get_staged_countries(staging_status).selectExpr(COUNTRY_COL, "1")
        )
        .union(get_loaded_countries(validation_results).selectExpr(COUNTRY_COL, "2"))
    )
    exit_codes = F.lit(
        [
            RunExitCode.NOT_STAGED.value,
            RunExitCode.NOT_LOADED.value,
            RunExitCode.LOADED.value,
        ]
    )
    total_definitions = {
        "dimension_rows": ("stored_rows", star.DIMENSIONS),
        "death_rows": ("stored_rows", [star.FACT_DEATHS]),
        "sector_rows": ("stored_rows", [star.FACT_SECTOR]),
        "population_rows": ("stored_rows", [star.FACT_POPULATION]),
        "deaths_sum": ("control_total", [star.FACT_DEATHS]),
        "population_sum": ("control_total", [star.FACT_POPULATION]),
    }
    aggregations = [
        F.sum(
            F.when(
                F.col("table_name").isin([spec.name for spec in specs]),
                F.col(metric_col),
            )
        ).alias(name)
        for name, (metric_col, specs) in total_definitions.items()
    ]
    country_exit_codes = progress.groupBy(COUNTRY_COL).agg(
        F.get(exit_codes, F.max("stages_passed")).alias("exit_code")
    )
    stored_totals = (
        count_stored_rows(
            Warehouse(lake).read(KeySet(input_countries.select(COUNTRY_COL)))
        )
        .groupBy(COUNTRY_COL)
        .agg(*aggregations)
    )
    result = checkpoint(
        country_exit_codes.join(stored_totals, COUNTRY_COL, "left").fillna(0)
    )
    lake.publish(CONTROL_TOTALS, result, result.select(COUNTRY_COL))
    return result
