"""Test code paths used only for large inputs and the query plan properties needed at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from comarca import runtime
from comarca.operators import distribution
from comarca.operators.distribution import KeySet, cluster_by, lookup_join
from comarca.plans import landing, staging
from comarca.sources.datasets import DATASETS, read_dataset
from tests.support import (
    assert_matches_sql,
    count_jobs,
    get_data_dir,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tests.test_queries_match_sql import QUERIES, SQL_BY_QUERY

SMALL_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    for threshold in (
        "SMALL_INPUT_BYTES",
        "SMALL_WRITE_BYTES",
        "MAX_BROADCAST_BYTES",
        "MAX_LISTED_KEYS",
    ):
        monkeypatch.setattr(distribution, threshold, 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which half of the rows share one key."""
    with settings(spark, SMALL_SKEW_THRESHOLDS):
        yield spark.range(0, 120_000, 1, 16).selectExpr(
            "IF(id % 2 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
        )


@pytest.mark.parametrize("name", ["star_join_deaths"])
def test_results_match_sql_with_broadcast_disabled(spark, nothing_is_small, name):
    assert_matches_sql(
        QUERIES[name](spark, get_data_dir("sf0.001")),
        get_data_dir("sf0.001"),
        SQL_BY_QUERY[name],
    )


def test_lookup_join_broadcasts_small_aggregate_of_large_table(skewed, monkeypatch):
    monkeypatch.setattr(distribution, "SMALL_INPUT_BYTES", 0)
    plan = get_physical_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_join_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    skewed, nothing_is_small
):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 120_000
    assert "skew=true" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)


def test_shuffled_lookup_join_enables_skew_handling_unless_explicitly_disabled(
    spark, nothing_is_small
):
    with settings(spark, {distribution.SPLIT_HOT_KEYS: "false"}):
        lookup_join(spark.range(3), spark.range(3), ["id"])
        assert spark.conf.get(distribution.SPLIT_HOT_KEYS) == "false"
        spark.conf.unset(distribution.SPLIT_HOT_KEYS)
        lookup_join(spark.range(3), spark.range(3), ["id"])
        assert spark.conf.get(distribution.SPLIT_HOT_KEYS) == "true"


def test_skewed_partition_is_written_by_multiple_tasks(
    skewed, nothing_is_small, tmp_path
):
    two_key_df = skewed.withColumn("key", F.least("key", F.lit(1)))
    cluster_by(two_key_df, "key").write.partitionBy("key").parquet(f"{tmp_path}/t")
    assert len(list(tmp_path.glob("t/key=0/*.parquet"))) >= 4


def test_key_set_prunes_partitions_above_max_listed_keys(spark, lake, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_LISTED_KEYS", 3)
    table = lake.table("table", "a long, b long, v long", partition_by=("a", "b"))
    table.replace(spark.range(9).selectExpr("id DIV 3 AS a", "id % 3 AS b", "id AS v"))
    filtered_df = KeySet(
        make_df(spark, "a long, b long", [(0, 1), (1, 0), (None, 1), (None, 0)])
    ).restrict(table.read())
    assert collect_sorted_rows(filtered_df) == [(0, 1, 1), (1, 0, 3)]
    assert re.search(
        r"PartitionFilters: \[a#\d+L IN \(0,1\), b#\d+L IN \(0,1\)",
        get_physical_plan(filtered_df),
    )


@pytest.mark.parametrize(
    "name",
    ["largest_municipalities", "leading_death_causes", "population_header_drift"],
)
def test_top_n_limit_is_applied_before_shuffle(spark, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES[name](spark, get_data_dir("sf0.001"))),
    )


def test_landing_scans_input_once_and_staging_at_most_twice(spark, lake):
    def read_with_scan_counter(name):
        df = read_dataset(spark, get_data_dir("sf0.001"), name)
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        scan_counters[name] = lambda: rows_read.value / df.count()
        return df.mapInArrow(count_rows, df.schema)

    scan_counters = {}
    landing.land(read_with_scan_counter("source_lines"), lake)
    staging.stage_raw(
        {dataset: read_with_scan_counter(f"raw_{dataset}") for dataset in DATASETS},
        lake,
        repairs=True,
    )
    expected = {
        "source_lines": 1,
        "raw_population": 2,
        "raw_geography": 1,
        "raw_sector": 1,
        "raw_deaths": 2,
    }
    assert {
        name: get_scan_count() for name, get_scan_count in scan_counters.items()
    } == expected


def test_staged_rows_are_copied_to_csv_without_shuffle(spark, lake):
    shares = [
        (country, "07", "Name", "Farming", year, 1.5)
        for country in (1, 2, 3)
        for year in (2020, 2021)
    ]
    staging.get_staging_table(lake, "sector").replace(
        make_df(spark, staging.STAGING_SCHEMAS["sector"], shares)
    )
    countries = KeySet(make_df(spark, "country_id long", [(1,), (2,)]))
    assert countries.values("country_id") == [1, 2]
    assert (
        count_jobs(spark, lambda: staging.sync_csv_copy(lake, "sector", countries)) == 1
    )
    assert collect_sorted_rows(staging.import_csv(lake, "sector")) == shares[:4]


def test_report_prunes_unused_columns(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            QUERIES["population_by_sex"](spark, get_data_dir("sf0.001"))
        )
    assert "mun_name" not in plan and "IsNotNull(population)" in plan


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
