"""The seven dimension tables and three fact tables, built from staging and not yet validated."""

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.star import materialize_population_fact
from comarca.queries.inputs import build_staged_star
from comarca.sources.datasets import read_dataset


def dim_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct autonomy code and name pairs. A code with multiple names will fail validation."""
    return build_staged_star(spark, data_dir)["dim_autonomy"]


def dim_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per province, keeping its first entry in the lookup."""
    return build_staged_star(spark, data_dir)["dim_province"]


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct years across all staged datasets."""
    return build_staged_star(spark, data_dir)["dim_time"]


def dim_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sex labels in the deaths dataset."""
    return build_staged_star(spark, data_dir)["dim_sex"]


def dim_death_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cause-of-death code, keeping the first name seen."""
    return build_staged_star(spark, data_dir)["dim_death_cause"]


def dim_economic_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sector labels in the employment dataset."""
    return build_staged_star(spark, data_dir)["dim_economic_sector"]


def dim_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per municipality, keyed by province and number, keeping the first name seen."""
    return build_staged_star(spark, data_dir)["dim_municipality"]


def fact_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged deaths rows that have all required fields, including duplicates."""
    return build_staged_star(spark, data_dir)["fact_deaths"]


def fact_economic_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged employment share rows that have all required fields, including duplicates."""
    return build_staged_star(spark, data_dir)["fact_economic_sector"]


def fact_population_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population per municipality and year. Duplicate keys keep each total's maximum, with a warning."""
    return materialize_population_fact(
        read_dataset(spark, data_dir, "staged_population")
    )
