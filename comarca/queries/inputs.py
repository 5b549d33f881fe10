"""Shared input helpers for queries."""

from pyspark.sql import DataFrame, SparkSession

from comarca.operators.distribution import KeySet
from comarca.plans.cleaning import clean_geography
from comarca.plans.lake import Lake
from comarca.plans.star import FACT_POPULATION, build_star
from comarca.plans.warehouse import Warehouse
from comarca.sources.datasets import COUNTRY_COL, Tables, read_dataset, read_layer
from comarca.sources.tables import StoredTable


def build_staged_star(spark: SparkSession, data_dir: str) -> Tables:
    """Build the star schema for all staged countries, including those that would fail validation."""
    return build_star(read_layer(spark, data_dir, "staged"))


def get_countries_with_population(spark: SparkSession, data_dir: str) -> KeySet:
    """Return the countries that have staged population rows, without parsing those rows."""
    return KeySet(
        read_dataset(spark, data_dir, "staged_population").select(COUNTRY_COL)
    )


def read_province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw province lookup table."""
    return clean_geography(read_dataset(spark, data_dir, "raw_geography")).rows


def seed(table: StoredTable, initial_df: DataFrame) -> None:
    """Initialise an incremental job's target table if it does not already exist."""
    if not table.exists():
        table.replace(initial_df)


def seed_population_warehouse(
    star: Tables, lake: Lake, countries: KeySet | None = None, *, regroup: bool = True
) -> Warehouse:
    """Return the lake's warehouse, seeding its population fact table from `star` if it does not exist.

    Passing `countries` avoids computing the fact table a second time to determine its partition layout.
    """
    warehouse = Warehouse(lake, regroup=regroup)
    fact = warehouse.table(FACT_POPULATION)
    seed(
        fact.layout_for(countries) if countries and not fact.exists() else fact,
        star[FACT_POPULATION.name],
    )
    return warehouse
