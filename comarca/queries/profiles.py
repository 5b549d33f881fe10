"""Data profiles of the landed datasets and audits of the cleaning steps."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from comarca.operators import profile
from comarca.operators.cleaning import union_with_source
from comarca.plans import audits
from comarca.sources.datasets import COUNTRY_COL, RAW_FIELDS, read_dataset


def _profile_raw(
    spark: SparkSession, data_dir: str, measure: Callable[..., DataFrame], *by: str
) -> DataFrame:
    profiles = {
        f"raw_{dataset}": measure(
            read_dataset(spark, data_dir, f"raw_{dataset}").select(*by, *fields), by
        )
        for dataset, fields in RAW_FIELDS.items()
    }
    combined_df = union_with_source(profiles, "table_name")
    return combined_df.select(*dict.fromkeys([*by, "table_name", *combined_df.columns]))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, blank and distinct counts and the maximum length of each landed column, per country."""
    return _profile_raw(spark, data_dir, profile.text_profile, COUNTRY_COL)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cheap approximate distinct count for each landed column across all countries."""
    return _profile_raw(spark, data_dir, profile.distinct_estimates)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each landed column, per country."""
    return _profile_raw(spark, data_dir, profile.null_counts, COUNTRY_COL)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and null counts and the inferred column types of each landed dataset, per country."""
    return _profile_raw(spark, data_dir, profile.table_profile, COUNTRY_COL)


def population_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, missing numeric values and distinct province names in each yearly population file."""
    return audits.population_file_profile(
        read_dataset(spark, data_dir, "raw_population")
    )


def population_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each null filter during population cleaning."""
    return audits.population_drop_counts(
        read_dataset(spark, data_dir, "raw_population"), repairs=True
    )


def impute_deaths_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each death count was observed, imputed at group level or imputed at country level."""
    return audits.deaths_imputation_trace(read_dataset(spark, data_dir, "raw_deaths"))
