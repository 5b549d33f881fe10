"""Test full and partial overwrites of stored tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comarca.operators.distribution import KeySet
from tests.support import count_jobs, make_df, collect_sorted_rows

SCHEMA = "country long, name string, value long"
# One name needs escaping when used in a partition path.
EXISTING_ROWS = [(1, "a", 1), (1, "b/%20 c", 2), (2, "a", 3), (3, "a", 4)]


@pytest.fixture(
    params=[(), ("country",), ("country", "name")],
    ids=["whole", "by_country", "by_country_and_name"],
)
def table(request, spark, lake):
    table = lake.table("table", SCHEMA, partition_by=request.param)
    assert collect_sorted_rows(table.read()) == []
    table.replace(make_df(spark, SCHEMA, EXISTING_ROWS))
    return table


def test_scoped_replace_deletes_keys_without_new_rows(spark, table):
    table.replace(
        make_df(spark, SCHEMA, [(1, "a", 10)]),
        KeySet(make_df(spark, "country long", [(1,), (2,), (9,)])),
    )
    assert collect_sorted_rows(table.read()) == [(1, "a", 10), (3, "a", 4)]


def test_scoped_replace_preserves_other_rows_in_same_partition(spark, table):
    table.replace(
        make_df(spark, SCHEMA, [(1, "z", 1)]),
        KeySet(make_df(spark, "country long, value long", [(1, 1)])),
    )
    assert collect_sorted_rows(table.read()) == sorted(
        [(1, "z", 1), *EXISTING_ROWS[1:]]
    )


def test_replace_with_empty_df_truncates_table(spark, table):
    table.replace(make_df(spark, SCHEMA, []))
    assert collect_sorted_rows(table.read()) == []


def test_stale_partitions_are_cleared_in_bulk_and_only_once(spark, lake):
    def count_cleanup_jobs(num_partitions):
        table = lake.table(f"table_{num_partitions}", SCHEMA, partition_by=("country",))
        table.replace(
            make_df(
                spark,
                SCHEMA,
                [(country, "a", 1) for country in range(2, 2 + num_partitions)],
            )
        )
        job_count = count_jobs(
            spark, lambda: table.replace(make_df(spark, SCHEMA, EXISTING_ROWS[:1]))
        )
        marker_sizes = {
            path: path.stat().st_size for path in Path(table.path).rglob("*.csv")
        }
        table.replace(make_df(spark, SCHEMA, EXISTING_ROWS[:1]))
        assert list(marker_sizes.values()) == [0] * num_partitions and all(
            path.exists() for path in marker_sizes
        )
        assert collect_sorted_rows(spark.read.parquet(table.path), "country") == [(1,)]
        return job_count

    assert count_cleanup_jobs(40) <= count_cleanup_jobs(2) + 1


def test_scoped_read_does_not_list_other_partitions(spark, lake):
    table = lake.table("table", SCHEMA, partition_by=("country", "name"))
    table.replace(make_df(spark, SCHEMA, EXISTING_ROWS))
    scoped_df = table.read(KeySet(make_df(spark, "country long", [(2,), (9,)])))
    assert len(scoped_df.inputFiles()) == 1 and collect_sorted_rows(scoped_df) == [
        (2, "a", 3)
    ]


def test_replace_preserves_unrelated_files(spark, lake):
    table = lake.table("table", SCHEMA)
    notes_path = Path(table.path, "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    table.replace(make_df(spark, SCHEMA, []))
    assert notes_path.read_text() == "keep me"


def test_failed_write_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "value", F.expr("IF(value > 3, raise_error('poisoned'), 0)")
    )
    with pytest.raises(Exception, match="poisoned"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


@pytest.mark.parametrize("partition_by", [(), ("name",)])
def test_rows_are_sorted_within_each_file(spark, lake, partition_by):
    table = lake.table(
        "sorted",
        SCHEMA,
        partition_by=partition_by,
        sort_by=("value",),
        file_format="csv",
    )
    table.replace(
        spark.range(500).selectExpr(
            "1L AS country", "string(id % 2) AS name", "hash(id) AS value"
        )
    )
    lines_per_file = [
        path.read_text().splitlines() for path in Path(table.path).rglob("*.csv")
    ]
    assert sum(map(len, lines_per_file)) == 500
    for lines in lines_per_file:
        assert lines == sorted(lines, key=lambda line: int(line.rpartition(",")[2]))
