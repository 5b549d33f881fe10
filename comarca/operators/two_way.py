"""Imputation of missing cells in two-way tables (grids) by iterative proportional fitting.

Each estimate is a row factor times a column factor. All column factors start at 1. An iteration sets each row's
factor to the sum of its observed cells divided by the sum of their column factors, then updates each column's
factor in the same way. A zero divisor gives a factor of 0.

Rows with the same observed columns share a divisor, so they are summed into one row for fitting. This reduces
a grid of any size to its distinct missingness patterns, so all iterations run inside a single expression
instead of requiring two shuffles each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.operators.distribution import lookup_join
from comarca.runtime import checkpoint


def estimate_missing_cells(
    df: DataFrame,
    grid_keys: Sequence[str],
    row_key: str,
    column_key: str,
    value_col: str,
    iterations: int,
) -> DataFrame:
    """Estimate `value_col` for each combination of a grid's rows and columns that is missing from `df`.

    `df` has one row per observed cell. `column_key` must have low cardinality (e.g. years); `row_key` has no limit.
    """
    if iterations < 1:
        raise ValueError("Estimates need at least one sweep.")
    observed_cells = F.expr(
        f"sort_array(collect_list(struct(`{column_key}` AS label, double(`{value_col}`) AS total))) AS known"
    )
    rows_df = checkpoint(
        df.groupBy(*grid_keys, row_key)
        .agg(observed_cells)
        .withColumn("total", _sum(F.col("known.total")))
    )

    prior_iterations = F.array_repeat(F.lit(0), iterations - 1)
    initial_factors = F.array_repeat(F.lit(1.0), F.size("labels"))
    factors_df = (
        _summarize_incomplete_grids(rows_df, grid_keys)
        .withColumn(
            "previous",
            F.aggregate(
                prior_iterations,
                initial_factors,
                lambda acc, _: _update_column_factors(acc),
            ),
        )
        .select(
            *grid_keys,
            "labels",
            "previous",
            _update_column_factors(F.col("previous")).alias("final"),
        )
    )
    row_factor = _row_factor(
        F.col("total"), _observed_mask(F.col("known.label")), F.col("previous")
    )
    return (
        lookup_join(rows_df, factors_df, grid_keys)
        .select(
            "*", F.explode(F.array_except("labels", "known.label")).alias(column_key)
        )
        .select(
            *grid_keys,
            row_key,
            column_key,
            (
                row_factor * F.map_from_arrays("labels", "final")[F.col(column_key)]
            ).alias(value_col),
        )
    )


def _summarize_incomplete_grids(
    rows_df: DataFrame, grid_keys: Sequence[str]
) -> DataFrame:
    """Return each incomplete grid's column `labels`, `column_totals` and missingness `patterns` (mask and total)."""
    columns_df = (
        rows_df.select(*grid_keys, F.inline("known"))
        .groupBy(*grid_keys, "label")
        .agg(F.expr("sum(total) AS total"))
        .groupBy(*grid_keys)
        .agg(F.expr("sort_array(collect_list(struct(label, total))) AS columns"))
        .selectExpr(
            *grid_keys, "columns.label AS labels", "columns.total AS column_totals"
        )
    )
    patterns_df = (
        rows_df.groupBy(*grid_keys, F.expr("known.label AS pattern"))
        .agg(F.expr("sum(total) AS total"))
        .groupBy(*grid_keys)
        .agg(F.expr("collect_list(struct(pattern, total)) AS patterns"))
        .filter("size(patterns) > 1")
    )
    pattern_masks = F.transform(
        "patterns",
        lambda p: F.struct(
            _observed_mask(p.pattern).alias("mask"), p.total.alias("total")
        ),
    )
    return patterns_df.join(columns_df, list(grid_keys)).withColumn(
        "patterns", pattern_masks
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _divide_or_zero(total: Column, divisor: Column) -> Column:
    return F.coalesce(F.try_divide(total, divisor), F.lit(0.0))


def _observed_mask(observed_labels: Column) -> Column:
    """Return an array with 1 for each observed grid column and 0 for each missing one."""
    return F.transform(
        "labels", lambda label: F.array_contains(observed_labels, label).cast("double")
    )


def _row_factor(total: Column, mask: Column, column_factors: Column) -> Column:
    return _divide_or_zero(
        total,
        _sum(
            F.zip_with(mask, column_factors, lambda observed, factor: observed * factor)
        ),
    )


def _update_column_factors(column_factors: Column) -> Column:
    """Return the column factors after one more iteration."""

    def with_row_factor(pattern: Column) -> Column:
        factor = _row_factor(pattern.total, pattern.mask, column_factors)
        return F.struct(pattern.mask.alias("mask"), factor.alias("factor"))

    def accumulate_divisors(divisors: Column, pattern: Column) -> Column:
        return F.zip_with(
            divisors,
            pattern.mask,
            lambda divisor, observed: divisor + observed * pattern.factor,
        )

    zeros = F.array_repeat(F.lit(0.0), F.size("labels"))
    return F.zip_with(
        "column_totals",
        F.aggregate(
            F.transform("patterns", with_row_factor), zeros, accumulate_divisors
        ),
        _divide_or_zero,
    )
