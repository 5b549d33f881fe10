"""Join and sampling helpers whose resource use stays bounded under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.batches import temp_column_name
from comarca.operators.distribution import broadcast_if_measured_small

BROADCAST_KEYS = 20_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join `df` with a narrow lookup table that has one row per `key` and that key's row count in `count_col`.

    Hot keys, which each account for more than 1 / BROADCAST_KEYS of the rows, use a broadcast join so their rows are
    not shuffled. There are always fewer than BROADCAST_KEYS of them. The remaining keys use a shuffle join. Both
    inputs are read several times and should be materialized or cheap to recompute.
    """
    is_hot = (
        F.col(count_col)
        > (lookup_df.agg(F.sum(count_col)).first()[0] or 0) / BROADCAST_KEYS
    )
    hot_lookup = lookup_df.filter(is_hot).drop(count_col)
    cold_lookup = lookup_df.filter(~is_hot).drop(count_col)
    cold_df = df.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return df.join(F.broadcast(hot_lookup), key).unionByName(
        cold_df.join(cold_lookup, key)
    )


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join if the measured size of `lookup_df` allows it; otherwise shuffle and let Spark split hot keys."""
    return df.join(broadcast_if_measured_small(lookup_df), list(on), how)


def split_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose `key` is in the single-column `keys_df` and the remaining rows.

    `keys_df` is broadcast if its measured size is small, which avoids shuffling the document text.
    """
    temp_col = temp_column_name()
    lookup_df = broadcast_if_measured_small(keys_df.toDF(temp_col))
    join_condition = key.eqNullSafe(F.col(temp_col))
    return df.join(lookup_df, join_condition, "left_semi"), df.join(
        lookup_df, join_condition, "left_anti"
    )


def exclude_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is not in the single-column `keys_df`."""
    return split_by_keys(df, key, keys_df)[1]


def sample_distinct_keys(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most `size` distinct values of the column `key`, deterministically and independently of partitioning.

    Values are filtered by a hash threshold before the shuffle, so the amount of data to sort does not grow with
    the number of tasks.
    """
    unit_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        df.select(key)
        .filter(unit_hash <= 2 * size / max(df.count(), 1))
        .distinct()
        .orderBy(unit_hash, key)
        .limit(size)
    )
