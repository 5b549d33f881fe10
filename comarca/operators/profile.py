"""Table and column profiling. Each profile scans its input once and covers every column not in `by`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.functions.numbers import MISSING_TOKENS
from comarca.functions.text import strip
from comarca.operators.cleaning import with_columns_evaluated_once
from comarca.operators.dedupe import sum_columns
from comarca.operators.distribution import repartition_small_input

# 2**14 buckets give a relative standard error of 0.8 percent.
SKETCH_BITS = 14


def _columns_to_profile(rows: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in by]


def _aggregate_per_column(
    rows: DataFrame, by: Sequence[str], *agg_templates: str
) -> DataFrame:
    """Return one row per group and column. In the SQL `agg_templates`, {0} is the placeholder for the column."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(F.expr(template.format(f"`{name}`")) for template in agg_templates),
        )
        for name in _columns_to_profile(rows, by)
    ]
    return (
        rows.groupBy(*by)
        .agg(F.array(*structs).alias("_columns"))
        .select(*by, F.inline("_columns"))
    )


def null_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `row_count` and `null_rows` for each column."""
    return _aggregate_per_column(
        rows, by, "count(*) AS row_count", "count_if({0} IS NULL) AS null_rows"
    )


def distinct_estimates(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's row count, null count and HyperLogLog distinct count, without shuffling its values."""
    # The HLL sketch ignores empty strings, so hash the values first.
    estimate_sql = f"hll_sketch_estimate(hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {SKETCH_BITS}))"
    return _aggregate_per_column(
        rows,
        by,
        "count(*) AS row_count",
        "count_if({0} IS NULL) AS null_count",
        f"{estimate_sql} AS distinct_estimate",
    )


def value_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each `value` in each string column, including null."""
    unpivoted_df = repartition_small_input(rows, *rows.columns).unpivot(
        list(by), _columns_to_profile(rows, by), "column_name", "value"
    )
    return unpivoted_df.groupBy(*by, "column_name", "value").agg(
        F.expr("count(*) AS row_count")
    )


def text_profile(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row, null, blank and exact distinct counts and the maximum length of each string column."""
    return (
        value_counts(rows, by)
        .groupBy(*by, "column_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(nvl2(value, 0, row_count)) AS null_count"),
            F.sum(F.when(strip("value") == "", F.col("row_count")).otherwise(0)).alias(
                "blank_count"
            ),
            F.expr("count(value) AS distinct_count"),
            F.expr("CAST(max(length(value)) AS BIGINT) AS max_length"),
        )
    )


def infer_types(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the `inferred_type` that schema inference would give each group of strings, with counts by value kind.

    The type is 'string' if any value is non-numeric or there are no values. Otherwise, any decimal or missing value
    makes it 'double', which is how the code 28 becomes 28.0 and the count 2.460 becomes 2.46. Rows are weighted by
    `weight_col`, and any `extra_aggs` are added to the result.
    """
    text = F.coalesce(strip(value_col), F.lit(""))
    kind = (
        F.when(text.isin(*MISSING_TOKENS), "missing")
        .when(~text.rlike(r"\A[+-]?[0-9]{1,18}(\.[0-9]+)?\z"), "text")
        .when(text.contains("."), "decimal")
        .otherwise("integer")
    )
    count_cols = {
        f"{name}_values": name for name in ("missing", "integer", "decimal", "text")
    }
    count_aggs = (
        F.expr(f"sum(IF(kind = '{name}', {weight_col}, 0)) AS {count_col}")
        for count_col, name in count_cols.items()
    )
    inferred_type_sql = f"""
        CASE WHEN text_values > 0 OR {" + ".join(count_cols)} = 0 THEN 'string'
             WHEN decimal_values + missing_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type"""
    counts_df = (
        with_columns_evaluated_once(df, kind=kind)
        .groupBy(*by)
        .agg(*count_aggs, *extra_aggs)
    )
    return counts_df.selectExpr(*by, inferred_type_sql, *counts_df.columns[len(by) :])


def table_profile(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `table_shape` for string columns, plus `column_types`: each column's name and inferred type, in order."""
    col_names = _columns_to_profile(rows, by)
    null_count = F.expr("sum(nvl2(value, 0, row_count)) AS null_cells")
    column_stats = infer_types(
        value_counts(rows, by),
        [*by, "column_name"],
        "value",
        "row_count",
        null_count,
        *sum_columns("row_count"),
    )
    type_exprs = (
        F.expr(f"'{name} ' || max(inferred_type) FILTER (WHERE column_name = '{name}')")
        for name in col_names
    )
    return column_stats.groupBy(*by).agg(
        F.expr("coalesce(max(row_count), 0) AS row_count"),
        F.expr(f"{len(col_names)}L AS column_count"),
        F.expr("coalesce(sum(null_cells), 0) AS null_cells"),
        F.concat_ws(", ", *type_exprs).alias("column_types"),
    )


def table_shape(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows, columns and null cells."""
    col_names = _columns_to_profile(rows, by)
    null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in col_names)
    return rows.groupBy(*by).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"{len(col_names)}L AS column_count"),
        F.expr(f"coalesce(sum({null_count_sql}), 0) AS null_cells"),
    )
