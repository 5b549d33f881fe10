"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comarca.sources.datasets import SCHEMAS


def get_data_dir(scale_factor):
    """Return the directory of generated datasets for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples and a DDL schema string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_datasets(data_dir, datasets):
    """Write each named list of tuples as a Parquet input dataset. Omitted datasets are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, datasets.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def _row_sort_key(row):
    non_float_key = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(spark, expression_fn, values, value_type="string"):
    """Evaluate an expression on each value, in input order. `expression_fn` builds it from a column name."""
    input_df = make_df(
        spark, f"place long, value {value_type}", list(enumerate(values))
    )
    return [
        result
        for _, result in sorted(
            input_df.select("place", expression_fn("value")).collect()
        )
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the datasets in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def arrow_to_tuples(table):
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same columns, types and rows as the DuckDB result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), actual.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted(arrow_to_tuples(actual), key=_row_sort_key),
        sorted(arrow_to_tuples(expected), key=_row_sort_key),
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df):
    """Return the physical plan as text. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action):
    """Run `action` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))
