"""Test tables that group countries into shared bucket partitions, and the migration to that layout."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comarca.operators.distribution import KeySet
from comarca.plans import updates
from comarca.plans.star import FACT_POPULATION
from comarca.plans.warehouse import Warehouse, refresh_warehouse
from comarca.sources.country_tables import NUM_BUCKETS
from comarca.sources.datasets import SCHEMAS
from tests.samples import staged_rows, build_staged_tables, update
from tests.support import make_df, collect_sorted_rows

SCHEMA = "country_id long, ref_year long, value long"
ROWS = [
    (country, year, 1) for country in range(2 * NUM_BUCKETS) for year in (2020, 2021)
]


def test_countries_sharing_a_bucket_are_read_and_replaced_independently(spark, lake):
    table = lake.country_table("table", SCHEMA, partition_by=("country_id", "ref_year"))
    table.replace(make_df(spark, SCHEMA, ROWS))
    original_files = set(Path(table.path).rglob("part-*"))
    table.replace_partitions(make_df(spark, SCHEMA, [(0, 2020, 5)]))
    assert [path.parent.name for path in original_files if not path.exists()] == [
        "ref_year=2020"
    ]
    assert collect_sorted_rows(
        table.read(KeySet(make_df(spark, "country_id long", [(0,)])))
    ) == [(0, 2020, 5), (0, 2021, 1)]

    table.replace(
        make_df(spark, SCHEMA, []), KeySet(spark.range(NUM_BUCKETS).toDF("country_id"))
    )
    with pytest.raises(Exception, match="poisoned"):
        table.replace(
            table.read().withColumn(
                "value", F.expr("IF(value > 0, raise_error('poisoned'), 0)")
            )
        )
    assert collect_sorted_rows(table.read()) == ROWS[2 * NUM_BUCKETS :]


def test_bucket_migration_and_reload_of_other_countries_preserve_corrections_and_catalog(
    spark, lake
):
    warehouse = Warehouse(lake)
    other_countries = range(2, 100)
    refresh_warehouse(build_staged_tables(spark, staged_rows(1)), warehouse)
    updates_df = make_df(spark, SCHEMAS["population_updates"], [update(7, 30)])
    updates.apply_corrections(
        warehouse, updates_df, warehouse.read()["dim_municipality"]
    )
    for total in (11, 12):
        refresh_warehouse(
            build_staged_tables(
                spark, *(staged_rows(country, total) for country in other_countries)
            ),
            warehouse,
        )
        fact_rows = collect_sorted_rows(
            updates.read_fact_with_outcomes(warehouse),
            "country_id",
            "population_total",
            "update_id",
        )
        assert fact_rows == [
            (1, 30, 7),
            *((country, total, None) for country in other_countries),
        ]
        catalog_df = spark.table(f"{lake.namespace}.{FACT_POPULATION.name}")
        assert collect_sorted_rows(catalog_df, "country_id", "population_total") == [
            row[:2] for row in fact_rows
        ]
    assert (
        len(
            {
                path.parent
                for path in Path(warehouse.table(FACT_POPULATION).path).rglob(
                    "*.parquet"
                )
            }
        )
        == NUM_BUCKETS
    )


def test_year_overwrite_preserves_other_countries_in_same_bucket(spark, lake):
    warehouse = Warehouse(lake)
    countries = range(1, 100)
    fact_df = make_df(
        spark,
        FACT_POPULATION.schema.toDDL(),
        [(country, 1, 2, 2020, 10, 4, 6) for country in countries],
    )
    warehouse.table(FACT_POPULATION).replace(fact_df)
    updates_df = make_df(
        spark,
        SCHEMAS["population_updates"],
        [update(1, 30, kind="year", municipality=3)],
    )
    actual = collect_sorted_rows(
        updates.overwrite_years(warehouse, updates_df, updates_df),
        "country_id",
        "mun_number",
        "replaced",
    )
    assert actual == [(1, 3, True), *((country, 2, False) for country in countries[1:])]
