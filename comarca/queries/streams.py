"""Streaming jobs backfilled by replaying a stored dataset in several batches, stopping the stream after each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.plans.lake import Lake
from comarca.queries.inputs import (
    get_countries_with_population,
    seed_population_warehouse,
    build_staged_star,
)
from comarca.sources.datasets import FILE_KEY, read_dataset
from comarca.streaming import jobs
from comarca.streaming.inbox import replay


def stream_population_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage population files as they arrive, then return row counts and totals per file."""
    job = jobs.PopulationStagingJob(Lake(spark), repairs=True)
    replay(read_dataset(spark, data_dir, "raw_population"), job, together=FILE_KEY)
    sum_exprs = (
        F.sum(name).alias(f"{name}_sum") for name in ("population", "male", "female")
    )
    return (
        job.read()
        .groupBy(*FILE_KEY, "ref_year")
        .agg(F.expr("count(*) AS staged_rows"), *sum_exprs)
    )


def stream_population_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the population fact as staged rows arrive."""
    job = jobs.PopulationFactJob(Lake(spark))
    replay(read_dataset(spark, data_dir, "staged_population"), job)
    return job.read()


def stream_population_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into the population fact, handling late and redelivered updates."""
    star_tables = build_staged_star(spark, data_dir)
    warehouse = seed_population_warehouse(
        star_tables, Lake(spark), get_countries_with_population(spark, data_dir)
    )
    job = jobs.PopulationCorrectionsJob(warehouse, star_tables["dim_municipality"])
    replay(read_dataset(spark, data_dir, "population_updates"), job)
    return job.read().drop("outcome")


def stream_deaths_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate yearly deaths by autonomy, cause and sex as staged rows arrive."""
    job = jobs.DeathsDashboardJob(
        Lake(spark), build_staged_star(spark, data_dir)["dim_province"]
    )
    replay(read_dataset(spark, data_dir, "staged_deaths"), job)
    return job.read()


def stream_update_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's updates, redeliveries, late arrivals and unknown municipalities per country and day."""
    job = jobs.UpdateMonitorJob(
        Lake(spark), build_staged_star(spark, data_dir)["dim_municipality"]
    )
    replay(read_dataset(spark, data_dir, "population_updates"), job)
    return job.read()
