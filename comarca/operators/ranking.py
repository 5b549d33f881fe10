"""Ranking and order statistics that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.operators.distribution import lookup_join
from comarca.runtime import checkpoint

# Sizes are sorted within range buckets (bands). 32-bit sizes give at most 32,768 bands of up to this many values.
BAND_WIDTH = 65_536


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group in `order_by` order, with their row number in `rank_col`.

    Spark applies the window group limit before and after the shuffle, so each task emits at most `k` rows per group.
    """
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def top_k_with_share(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    tiebreakers: Sequence[str],
    k: int,
    rank_col: str,
    share_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group by `measure_col`, with their share of the group total in `share_col`."""
    totals_df = df.groupBy(*group_cols).agg(F.sum(measure_col).alias("_total"))
    top_df = top_k(
        df, group_cols, [F.desc(measure_col), *tiebreakers], k, rank_col
    ).join(totals_df, list(group_cols))
    return top_df.withColumn(share_col, F.try_divide(measure_col, "_total")).drop(
        "_total"
    )


def compute_concentration(
    df: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Compute exact concentration metrics for the positive integer sizes in each group.

    Returns `members`, their `total`, the `median`, the `gini` coefficient and `half_count`, the minimum number
    of members that account for half of the total. All are derived from a cumulative histogram.
    """
    histogram = _cumulative_histogram(df, group_cols, size_col)

    def size_at_rank(rank: str) -> str:
        return (
            f"max(size) FILTER (WHERE {rank} BETWEEN smaller + 1 AND smaller + copies)"
        )

    # Sum of the Gini weights 2i - n - 1 over the ranks i occupied by tied sizes.
    gini_weight = "CAST(copies AS DECIMAL(38, 0)) * (2 * smaller + copies - members)"
    remaining_to_half = "(total + 1) DIV 2 - (total - smaller_sum - copies * size)"
    return histogram.groupBy(*group_cols, "members", "total").agg(
        F.expr(
            f"({size_at_rank('(members + 1) DIV 2')} + {size_at_rank('members DIV 2 + 1')}) / 2 AS median"
        ),
        F.expr(
            f"double(sum({gini_weight} * size)) / (double(members) * total) AS gini"
        ),
        F.expr(
            f"""max(members - smaller - copies + ({remaining_to_half} + size - 1) DIV size)
                FILTER (WHERE {remaining_to_half} BETWEEN 1 AND copies * size) AS half_count"""
        ),
    )


def _cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Return each size's frequency (`copies`), the count and sum of `smaller` sizes, and the group's count and sum."""
    sizes_df = df.selectExpr(
        *group_cols, f"`{size_col}` DIV {BAND_WIDTH} AS band", f"`{size_col}` AS size"
    )
    by_size = sizes_df.groupBy(*group_cols, "band", "size")
    histogram = checkpoint(
        by_size.agg(F.expr("count(*) AS copies"), F.expr("sum(size) AS mass"))
    )

    def sum_preceding(
        col_name: str, partition_by: Sequence[str], order_by: str
    ) -> Column:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(col_name).over(running_window) - F.col(col_name)

    band_keys = [*group_cols, "band"]
    group_window = Window.partitionBy(*group_cols)
    band_stats = (
        histogram.groupBy(*band_keys)
        .agg(F.expr("sum(copies) AS copies"), F.expr("sum(mass) AS mass"))
        .select(
            *band_keys,
            sum_preceding("copies", group_cols, "band").alias("copies_below"),
            sum_preceding("mass", group_cols, "band").alias("mass_below"),
            F.sum("copies").over(group_window).alias("members"),
            F.sum("mass").over(group_window).alias("total"),
        )
    )
    return lookup_join(histogram, band_stats, band_keys).withColumns(
        {
            "smaller": sum_preceding("copies", band_keys, "size")
            + F.col("copies_below"),
            "smaller_sum": sum_preceding("mass", band_keys, "size")
            + F.col("mass_below"),
        }
    )


def distributed_ntile(
    df: DataFrame, order_by: Sequence[str], num_buckets: int, bucket_col: str
) -> DataFrame:
    """Split rows in `order_by` order into equal buckets numbered from 0. Earlier buckets get one extra row if needed.

    Unlike `ntile`, this avoids a single-partition window by using a range-partitioned sort and per-partition counts.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_task": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_task").agg(F.min("_serial"), F.count("*")).drop("_task")
    )
    partitions = sorted(partition_stats.collect())
    bucket_size, remainder = divmod(sum(count for _, count in partitions), num_buckets)

    bucket_id, offset = F.lit(0), 0
    for first_row_id, count in partitions:
        for bucket_start in (
            i * bucket_size + min(i, remainder) for i in range(1, num_buckets)
        ):
            if offset <= bucket_start < offset + count:
                bucket_id += (
                    F.col("_serial") >= first_row_id + bucket_start - offset
                ).cast("int")
        offset += count
    return sorted_df.select(*df.columns, bucket_id.alias(bucket_col))


def exact_median(df: DataFrame, value_expr: str) -> float | None:
    """Return the exact median of a SQL expression's non-null values, taken from the midpoint of a distributed sort."""
    values_df = df.selectExpr(f"double({value_expr}) AS value").filter(
        "value IS NOT NULL"
    )
    halves = distributed_ntile(values_df, ["value"], 2, "half").groupBy("half")
    match sorted(halves.agg(F.count("*"), F.min("value"), F.max("value")).collect()):
        case [(_, lower_count, _, lower_max), (_, upper_count, upper_min, _)] if (
            lower_count == upper_count
        ):
            return (lower_max + upper_min) / 2
        case [(_, _, _, lower_max), *_]:
            return lower_max
    return None
