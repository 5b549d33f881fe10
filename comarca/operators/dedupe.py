"""Deduplication by key. All operators are aggregations, so duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_with_position(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate on all columns except `position_col`, keeping each row's lowest position."""
    return df.groupBy(*(name for name in df.columns if name != position_col)).agg(
        F.min(position_col).alias(position_col)
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in `order_by` order, preserving its nulls and dropping the ordering columns."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    first = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, "_first.*")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in `order_by` order, with all of its columns."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def max_per_key(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Group by `keys` and compute the maximum of each other column independently, plus any `extra_aggs`."""
    max_aggs = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*max_aggs, *extra_aggs)


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]
