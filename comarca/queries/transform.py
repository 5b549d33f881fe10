"""Transform raw tables into staging. The raw population table comes from the legacy ingestion, so it needs repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from comarca.operators.cleaning import cast_columns
from comarca.plans import cleaning, provinces, staging
from comarca.plans.lake import Lake
from comarca.queries.inputs import read_province_lookup
from comarca.sources.datasets import SCHEMAS, read_dataset, read_layer, require_layer


def _clean_and_stage(
    dataset: str, spark: SparkSession, data_dir: str, lake_dir: str | None
) -> DataFrame:
    cleaned = cleaning.clean_dataset(
        dataset, read_dataset(spark, data_dir, f"raw_{dataset}"), repairs=True
    )
    return staging.stage_dataset(dataset, cleaned, Lake(spark, lake_dir))


def clean_population(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage the yearly population files as one typed table and quarantine unparseable rows."""
    return _clean_and_stage("population", spark, data_dir, lake_dir)


def clean_geography(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage the province lookup and quarantine rows with an unparseable code."""
    return _clean_and_stage("geography", spark, data_dir, lake_dir)


def clean_sector(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage quarterly employment shares as yearly means, dropping national rows and imputing missing values."""
    return _clean_and_stage("sector", spark, data_dir, lake_dir)


def clean_deaths(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage deaths, dropping national and foreign rows, imputing missing values and splitting labels."""
    return _clean_and_stage("deaths", spark, data_dir, lake_dir)


def clean_sector_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly employment shares, preserving fractional values in exports that use decimal commas."""
    return cleaning.clean_sector(
        read_dataset(spark, data_dir, "raw_sector"), decimal_comma=True
    ).rows


def transform_to_staging(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stage all four datasets for each country with complete, parseable input, and report row and null counts."""
    staged = staging.stage_raw(
        require_layer(spark, data_dir, "raw"), Lake(spark, lake_dir), repairs=True
    )
    return staging.build_staging_report(staged)


def staging_csv_round_trip(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export staged population to CSV with a header, read it back and cast it to the warehouse types."""
    lake = Lake(spark, lake_dir)
    staging.export_csv(
        lake, "population", read_dataset(spark, data_dir, "staged_population")
    )
    imported_df = staging.import_csv(lake, "population", SCHEMAS["staged_population"])
    return cast_columns(imported_df, {"cpro": LongType(), "mun_name": StringType()})


def impute_province_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank province names in the population files from the lookup so those rows are not dropped."""
    return provinces.fill_province_names(
        read_dataset(spark, data_dir, "raw_population"),
        read_province_lookup(spark, data_dir),
    )


def match_unparsed_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match province labels that have no code to the closest name in the lookup."""
    raw_dfs = read_layer(spark, data_dir, "raw")
    return provinces.fuzzy_match_labels(
        raw_dfs["deaths"], raw_dfs["sector"], read_province_lookup(spark, data_dir)
    )
