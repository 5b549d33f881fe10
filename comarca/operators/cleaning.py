"""Row-level transformations shared by the cleaning jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, LongType, StringType

from comarca.functions.numbers import coerce_double, coerce_integer, finite_or_null
from comarca.functions.text import is_label, strip_or_empty
from comarca.operators.distribution import lookup_join


def with_columns_evaluated_once(df: DataFrame, **parsed: Column) -> DataFrame:
    """Add or replace columns, evaluating each expensive expression only once.

    Predicate pushdown inlines an expression into every downstream filter on its column, which reruns its regexes
    for each use. Spark does not inline through a generator, hence the single-element array.
    """
    passthrough_cols = [name for name in df.columns if name not in parsed]
    parsed_struct = F.struct(*(expr.alias(name) for name, expr in parsed.items()))
    return (
        df.select(*passthrough_cols, F.inline(F.array(parsed_struct))) if parsed else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames with `union_by_name`, recording each one's name in `source_col`."""
    return union_by_name(
        df.withColumn(source_col, F.lit(name)) for name, df in dfs.items()
    )


def name_by_position(
    array_col: str, names: Sequence[str], null_tokens: Sequence[str] = ("",)
) -> list[Column]:
    """Extract named columns from an array by position, for files whose headers vary but whose column order is fixed."""
    values = (F.get(array_col, position) for position in range(len(names)))
    return [
        F.when(~value.isin(*null_tokens), value).alias(name)
        for name, value in zip(names, values)
    ]


def drop_incomplete(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Drop rows with a null in a required column. Unlike `dropna`, the filter is pushed down to the file scan."""
    return df.filter(is_complete(required_cols))


def is_complete(required_cols: Iterable[str]) -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in required_cols) or "true"
    )


def drop_labels(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Drop rows whose label is missing or matches one of `labels`, ignoring case."""
    return df.filter(~is_label(column, labels))


def drop_first_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    summary_df: DataFrame | None = None,
) -> DataFrame:
    """Drop the row with the lowest position in each group, using an anti join to avoid sorting or collecting groups.

    Pass a `summary_df` that still contains the minimum positions to avoid an extra scan of `df`.
    """
    min_positions = (
        (summary_df or df)
        .groupBy(*group_cols)
        .agg(F.min(position_col).alias(position_col))
    )
    return lookup_join(df, min_positions, [*group_cols, position_col], "left_anti")


def cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to string, long or double. Strings are trimmed and never null; invalid numbers become null."""
    cast_exprs, parse_exprs = {}, {}
    for name, target in target_types.items():
        source = df.schema[name].dataType
        if isinstance(target, StringType):
            cast_exprs[name] = strip_or_empty(
                name if source == target else F.col(name).cast(target)
            )
        elif isinstance(source, StringType) and isinstance(
            target, LongType | DoubleType
        ):
            parse_exprs[name] = (
                coerce_integer(name)
                if isinstance(target, LongType)
                else coerce_double(name)
            )
        elif isinstance(target, DoubleType):
            cast_exprs[name] = finite_or_null(F.col(name).cast(target))
        elif not (isinstance(source, IntegralType) and isinstance(target, LongType)):
            raise TypeError(
                f"Cannot conform {name} from {source.simpleString()} to {target.simpleString()}"
            )
        elif source != target:
            cast_exprs[name] = F.col(name).cast(target)
    columns = [
        cast_exprs[name].alias(name) if name in cast_exprs else name
        for name in df.columns
    ]
    return with_columns_evaluated_once(df, **parse_exprs).select(*columns)
