"""Mean imputation of missing values.

Means are aggregated first and joined back, because a window would send all rows of a group to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.operators.cleaning import is_complete
from comarca.operators.dedupe import sum_columns
from comarca.operators.distribution import lookup_join
from comarca.runtime import checkpoint

# Each group contributes its observed values plus its mean for every imputed value. Decimals make
# the sum independent of task order, so a mean of exactly x.5 is rounded the same way on every run.
_MEAN_AFTER_GROUP_FILL = """
    sum(CAST(observed_sum AS DECIMAL(37, 16)) + CAST(observed_sum * fills / observed_rows AS DECIMAL(37, 16)))
    / sum(observed_rows + fills)"""


def compute_mean_stats(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute the per-key statistics for mean imputation: `observed_sum`, `observed_rows` and `missing_rows`."""
    return df.groupBy(*keys).agg(
        F.expr(f"sum(double(`{value_col}`)) AS observed_sum"),
        F.expr(f"count(`{value_col}`) AS observed_rows"),
        F.expr(f"count_if(`{value_col}` IS NULL) AS missing_rows"),
    )


def fill_with_mean(
    df: DataFrame, value_col: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add `filled_value`: `value_col` with nulls replaced by the group mean, or the global mean if `group` is empty.

    Rows with a null in any grouping column belong to no group and are not imputed.
    """
    if not group:
        mean = df.agg(F.avg(value_col)).first()[0]
        return df.withColumn(
            "filled_value", F.coalesce(value_col, F.lit(mean).cast("double"))
        )
    group_means = df.groupBy(*group).agg(F.avg(value_col).alias("filled_value"))
    return _prefer_observed_value(
        lookup_join(df, group_means, group, "left").select(*df.columns, "filled_value"),
        value_col,
    )


def fill_with_hierarchical_mean(
    df: DataFrame,
    value_col: str,
    scope: Sequence[str],
    group: Sequence[str],
    stats_df: DataFrame | None = None,
) -> DataFrame:
    """Impute nulls with the group mean, falling back to the scope mean computed after group-level imputation.

    Groups are nested within scopes, and each scope is imputed independently. Adds `filled_value` and `fill_source`
    ('observed', 'group', 'scope' or 'none'). Pass materialised group statistics as `stats_df` to scan `df` only once.
    """
    filled_df = _join_fill_values(
        df,
        stats_df or checkpoint(compute_mean_stats(df, value_col, [*scope, *group])),
        scope,
        group,
    )
    return _prefer_observed_value(filled_df, value_col).withColumn(
        "fill_source", F.nvl2(value_col, F.lit("observed"), "fill_source")
    )


def add_fill_values_to_stats(
    stats_df: DataFrame, scope: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Add the values that `fill_with_hierarchical_mean` would impute to materialised `compute_mean_stats` output.

    `stats_df` must be at group grain or finer. Jobs that only aggregate the imputed rows can then skip a second scan.
    """
    group_stats = stats_df.groupBy(*scope, *group).agg(
        *sum_columns("observed_sum", "observed_rows", "missing_rows")
    )
    return _join_fill_values(stats_df, group_stats, scope, group)


def _prefer_observed_value(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn(
        "filled_value", F.coalesce(F.col(value_col).cast("double"), "filled_value")
    )


def _join_fill_values(
    df: DataFrame, group_stats: DataFrame, scope: Sequence[str], group: Sequence[str]
) -> DataFrame:
    join_keys = [*scope, *group]
    fill_count = F.when(is_complete(group), F.col("missing_rows")).otherwise(0)
    group_stats = group_stats.filter("observed_rows > 0").withColumn(
        "fills", fill_count
    )
    group_means = group_stats.filter("fills > 0").select(
        *join_keys, F.expr("observed_sum / observed_rows AS _group_mean")
    )
    scope_means = group_stats.groupBy(*scope).agg(
        F.expr(f"double({_MEAN_AFTER_GROUP_FILL}) AS _scope_mean")
    )
    return lookup_join(
        lookup_join(df, group_means, join_keys, "left"), scope_means, scope, "left"
    ).select(
        *df.columns,
        F.expr("coalesce(_group_mean, _scope_mean) AS filled_value"),
        F.expr(
            "nvl2(_group_mean, 'group', nvl2(_scope_mean, 'scope', 'none')) AS fill_source"
        ),
    )
