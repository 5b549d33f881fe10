"""Tests that loads avoid redundant scans and shuffles of large tables. All rows are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comarca.operators import distribution
from comarca.operators.distribution import KeySet
from comarca.plans import cleaning, landing, redelivery, staging, star, updates
from comarca.plans.warehouse import Warehouse, refresh_warehouse
from comarca.queries import streams
from comarca.sources.csv_files import ParseResult
from comarca.sources.datasets import DATASETS, SCHEMAS
from comarca.sources.tables import StoredTable
from tests.samples import (
    DOWNLOADS,
    raw_geography,
    source_lines,
    staged_rows,
    build_staged_tables,
    update,
)
from tests.support import (
    count_jobs,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_datasets,
)

COUNTRIES = range(1, 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    staged = {
        f"staged_{name}": [staged_rows(country)[name][0] for country in COUNTRIES]
        for name in DATASETS
    }
    update_rows = [update(1, 30, kind="year")]
    return write_datasets(
        tmp_path_factory.mktemp("load_costs"),
        {**staged, "population_updates": update_rows},
    )


@pytest.fixture
def last_write(monkeypatch):
    """Record the physical plan of each table's latest write, keyed by the table's directory name."""
    plans = {}
    original_partitioned = StoredTable._partitioned

    def spy_partitioned(table, df, columns):
        if set(table.schema.names) <= set(df.columns):
            plans[Path(table.path).name] = get_physical_plan(df)
        return original_partitioned(table, df, columns)

    monkeypatch.setattr(StoredTable, "_partitioned", spy_partitioned)
    return plans


def with_row_counter(df, accumulator):
    """Return the same rows, incrementing `accumulator` each time a row is computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_upsert_shuffles_target_and_batch_once_each(spark, folder, last_write):
    fact_rows = collect_sorted_rows(
        streams.stream_population_upsert(spark, folder),
        "country_id",
        "population_total",
    )
    assert fact_rows == [(1, 30), *((country, 10) for country in COUNTRIES[1:])]
    # Exclude the only aggregate shuffle, which handles just the partition values.
    assert (
        len(re.findall(r"\bExchange .*\n(?!.*HashAggregate)", last_write["grouped"]))
        == 2
    )


def test_clustered_join_splits_only_large_partitions_and_preserves_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(distribution, "ROWS_PER_TASK", 100)
    left_df = spark.range(1000).selectExpr(
        "IF(id < 20, nullif(id % 3, 0), 0) AS folder", "id", "1 AS old"
    )
    right_df = spark.range(900, 1100).selectExpr(
        "IF(id < 1090, 0L, 7L) AS folder", "nullif(id, 950) AS id", "2 AS new"
    )
    joined_df = distribution.clustered_full_join(left_df, right_df, ["folder"], ["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, ["folder", "id"], "full")
    )
    task_counts = dict(
        joined_df.select("folder", F.spark_partition_id())
        .distinct()
        .groupBy("folder")
        .count()
        .collect()
    )
    assert (
        task_counts[0] >= 4 and task_counts[1] == task_counts[2] == task_counts[7] == 1
    )


def test_reload_registers_partitions_in_catalog_without_extra_scan(spark, lake):
    warehouse = Warehouse(lake)
    spec = star.FACT_POPULATION
    warehouse.create()
    for year in (2020, 2021):
        df = make_df(
            spark,
            spec.schema.toDDL(),
            [(country, 1, 2, year, 10, 4, 6) for country in COUNTRIES],
        )
        row_counter = spark.sparkContext.accumulator(0)
        warehouse.replace(
            spec, with_row_counter(df, row_counter), KeySet(df.select("country_id"))
        )
        assert collect_sorted_rows(
            spark.table(f"{lake.namespace}.{spec.name}"), *spec.columns
        ) == collect_sorted_rows(df)
        assert row_counter.value == len(COUNTRIES)


def test_landed_files_are_listed_once_for_all_datasets(spark, lake, monkeypatch):
    landing.land(source_lines(spark, {1: DOWNLOADS}), lake)
    read_paths, original_read = [], StoredTable.read

    def spy_read(table, scope=None):
        read_paths.append(table.path)
        return original_read(table, scope)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    staged = staging.stage_landed(lake, ParseResult(raw_geography(spark, 1)))
    assert [staged.tables[dataset].count() for dataset in DATASETS] == [2, 2, 1, 2]
    assert read_paths.count(landing.get_landed_table(lake).path) == 1


def test_death_cause_is_parsed_once_per_distinct_value(spark):
    causes = ["007  Fever", " 007  Fever  and chills ", "Fever", "", None, "007  Fever"]
    raw_rows = [
        (1, line_no, cause, "Total", "01 North", "2020", "5")
        for line_no, cause in enumerate(causes)
    ]
    cleaned_df = cleaning.clean_deaths(
        make_df(spark, SCHEMAS["raw_deaths"], raw_rows)
    ).rows
    assert "split(" not in get_physical_plan(cleaned_df).partition("HashJoin")[0]
    parsed_causes = [
        row[1:]
        for row in collect_sorted_rows(
            cleaned_df, "line_no", "death_cause_code", "death_cause_name"
        )
    ]
    fever = "007", "Fever"
    assert parsed_causes == [
        fever,
        ("007", "Fever  and chills"),
        ("Fever", None),
        ("", None),
        (None, None),
        fever,
    ]


def test_large_key_set_is_computed_once_and_reused(spark, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_LISTED_KEYS", 1)
    monkeypatch.setattr(distribution, "SMALL_INPUT_BYTES", 0)
    keys = KeySet(make_df(spark, "a long, b long", [(0, 1), (1, 0)]))
    df = spark.range(6).selectExpr("id DIV 2 AS a", "id % 2 AS b")
    assert collect_sorted_rows(keys.restrict(df)) == [(0, 1), (1, 0)]
    assert count_jobs(spark, lambda: keys.restrict(df)) == 0
    assert collect_sorted_rows(keys.restrict(keys.restrict(df))) == [(0, 1), (1, 0)]
    assert collect_sorted_rows(keys.select(["a"]).restrict(df)) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


def test_materialized_population_fact_supports_column_pruning(spark):
    fact_df = star.materialize_population_fact(
        build_staged_tables(spark, staged_rows(1), staged_rows(1, 12))["population"]
    )
    assert collect_sorted_rows(fact_df) == [(1, 1, 2, 2020, 12, 4, 8)]
    assert "ReadSchema: struct<ref_year:bigint>" in get_physical_plan(
        fact_df.select("ref_year")
    )


def test_duplicate_population_rows_are_counted_without_extra_job(spark, caplog):
    staged_df = build_staged_tables(
        spark, staged_rows(1), staged_rows(1), staged_rows(1, 12), staged_rows(None)
    )["population"]
    baseline_job_count = count_jobs(
        spark,
        lambda: star.checkpoint_as_parquet(
            star.build_population_with_counts(staged_df)
        ),
    )
    assert (
        count_jobs(spark, lambda: star.materialize_population_fact(staged_df))
        == baseline_job_count
    )
    for input_df in (
        staged_df.limit(0),
        staged_df.filter("country_id IS NULL"),
        staged_df.repartition(2).filter("rand() > 2"),
    ):
        assert collect_sorted_rows(star.materialize_population_fact(input_df)) == []
    assert [
        record.args for record in caplog.records if record.name == star.logger.name
    ] == [(2,)]


def test_reload_scans_input_once_and_diffs_only_loaded_countries(
    spark, lake, monkeypatch
):
    warehouse = Warehouse(lake)
    compared_countries = set()
    original_changes = redelivery._changes
    refresh_warehouse(
        build_staged_tables(spark, *map(staged_rows, (1, 2, 3))), warehouse
    )
    modified_rows = staged_rows(1, 20)
    null_name_row = (1, 2, "01", None, 3, None, 9, 4, 5, 2020)
    null_key_row = (1, 3, None, None, 4, "Ford", 9, 4, 5, 2021)
    modified_rows["population"] = [
        *modified_rows["population"] * 2,
        null_name_row,
        null_key_row,
    ]
    incoming_tables = build_staged_tables(
        spark, modified_rows, staged_rows(2, 20, deaths_province="99")
    )
    row_counter = spark.sparkContext.accumulator(0)

    def spy_changes(spec, before_df, stored_df):
        compared_countries.update(
            collect_sorted_rows(before_df, "country_id"),
            collect_sorted_rows(stored_df, "country_id"),
        )
        return original_changes(spec, before_df, stored_df)

    monkeypatch.setattr(redelivery, "_changes", spy_changes)
    report_df = redelivery.reload_with_diff(
        {
            name: with_row_counter(df, row_counter)
            for name, df in incoming_tables.items()
        },
        warehouse,
    )
    actual = collect_sorted_rows(report_df)
    assert len(actual) == 30 and {row[0]: row[2] for row in actual} == {
        1: "loaded",
        2: "refused",
        3: "not_delivered",
    }
    assert [row for row in actual if row[3:] != (1, 1, 0, 0, 0)] == [
        (1, "dim_municipality", "loaded", 1, 2, 1, 0, 0),
        (1, "dim_time", "loaded", 1, 2, 1, 0, 0),
        (1, "fact_deaths", "loaded", 1, 1, 0, 0, 1),
        (1, "fact_population_municipality", "loaded", 1, 2, 1, 0, 1),
    ]
    assert row_counter.value == sum(df.count() for df in incoming_tables.values())
    assert compared_countries == {(1,)}
