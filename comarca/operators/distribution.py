"""Partitioning and join strategies, each chosen according to the size of the data."""

import copy
import math
import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from comarca.runtime import checkpoint
from comarca.sources import filesystem

# Spark reads a table of this size in one or two tasks and would broadcast it automatically.
SMALL_INPUT_BYTES = 8 * 2**20
# Up to this input size, one task can handle the write even if all rows share a key.
SMALL_WRITE_BYTES = 16 * 2**20
SMALL_INPUT_TASKS = 32
ROWS_PER_TASK = 500_000
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_LISTED_KEYS = 5_000
SPLIT_HOT_KEYS = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def _get_input_sizes(rows: DataFrame) -> list[int]:
    """Return each source's size in bytes. Checkpoints only inherit an estimate, so their files are measured."""

    def get_size_bytes(relation) -> int:
        if (
            relation.nodeName() == "LogicalRDD"
            and (checkpoint_dir := relation.rdd().getCheckpointFile()).isDefined()
        ):
            return filesystem.size(rows.sparkSession, checkpoint_dir.get())
        return relation.stats().sizeInBytes()

    relations = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [get_size_bytes(relations.apply(i)) for i in range(relations.size())]


def _repartition_across_cores(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.repartition(
        min(rows.sparkSession.sparkContext.defaultParallelism, SMALL_INPUT_TASKS), *keys
    )


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a single small file across cores before expensive parsing. Other inputs have enough partitions."""
    is_one_small_file = (
        max(_get_input_sizes(rows)) <= SMALL_INPUT_BYTES and len(rows.inputFiles()) == 1
    )
    return _repartition_across_cores(rows, keys) if is_one_small_file else rows


def cluster_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by key before a partitioned write to limit the number of files per partition.

    Rebalancing splits a skewed key across as many tasks as its size requires. Small inputs are repartitioned
    instead, because rebalancing would coalesce them into one task that writes every partition sequentially.
    """
    is_small = max(_get_input_sizes(rows)) <= SMALL_WRITE_BYTES
    return (
        _repartition_across_cores(rows, keys)
        if is_small
        else rows.hint("rebalance", *keys)
    )


def clustered_full_join(
    left: DataFrame, right: DataFrame, partition_cols: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Full outer join on `partition_cols` and `key`. The result needs no `cluster_by` before a partitioned write.

    Both sides are shuffled once, to the tasks that will write them. A partition with more than ROWS_PER_TASK rows is
    split into buckets by key hash.
    """
    partition_counts = checkpoint(
        left.select(*partition_cols)
        .union(right.select(*partition_cols))
        .groupBy(*partition_cols)
        .count()
    )
    total_rows = partition_counts.agg(F.sum("count")).first()[0] or 0
    num_tasks = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        left.sparkSession.sparkContext.defaultParallelism,
    )
    bucket_counts = F.broadcast(
        partition_counts.select(
            *partition_cols, F.ceil(F.col("count") / ROWS_PER_TASK).alias("_slices")
        )
    )
    task_id = F.pmod(
        F.hash(*partition_cols, F.pmod(F.xxhash64(*key), "_slices")), num_tasks
    )

    def repartition_by_task(rows: DataFrame) -> DataFrame:
        assigned_df = rows.join(bucket_counts, list(partition_cols), "left").select(
            *rows.columns, task_id.alias("_task")
        )
        return assigned_df.repartitionById(num_tasks, "_task")

    # Stored files are already sorted in this column order, which keeps the join and write sorts cheap.
    return (
        repartition_by_task(left)
        .join(
            repartition_by_task(right),
            list(dict.fromkeys([*partition_cols, *key, "_task"])),
            "full",
        )
        .drop("_task")
    )


def _measure_size_bytes(rows: DataFrame) -> int:
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(8 * (len(rows.columns) + len(string_cols) + 1))
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        fixed_bytes,
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_measured_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a table with a flat schema and add a broadcast hint if it measures at most MAX_BROADCAST_BYTES.

    Spark estimates an aggregate's size from its input, so it would shuffle an entire fact table before
    discovering that the other side is small. If the lookup is too large to broadcast, skew join optimisation
    (SPLIT_HOT_KEYS) is enabled, unless that option is already set on the session.
    """
    lookup_df = checkpoint(lookup_df)
    if _measure_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return F.broadcast(lookup_df)
    if lookup_df.sparkSession.conf.get(SPLIT_HOT_KEYS, None) is None:
        lookup_df.sparkSession.conf.set(SPLIT_HOT_KEYS, "true")
    return lookup_df


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with a flat schema if it has a single small source or a small measured size."""
    source_size, *other_sizes = _get_input_sizes(lookup_df)
    return (
        F.broadcast(lookup_df)
        if source_size <= SMALL_INPUT_BYTES and not other_sizes
        else broadcast_if_measured_small(lookup_df)
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup is small, otherwise a shuffle join in which Spark splits skewed keys."""
    return rows.join(broadcast_if_small(lookup_df), list(on), how)


def _is_in(name: str, values: list) -> Column:
    if values and isinstance(values[0], int):
        # A SQL expression takes one JVM call, whereas `isin` makes several per value.
        return F.expr(f"`{name}` IN ({', '.join(map(str, values))})")
    return F.col(name).isin(values)


class KeySet:
    """The distinct, non-null rows of `keys`, used to filter other tables.

    Each column with at most MAX_LISTED_KEYS values becomes an IN predicate, which lets Spark prune partitions and
    skip row groups. A semi join is added when those predicates alone cannot give an exact match.
    """

    def __init__(self, keys: DataFrame) -> None:
        self.keys = keys
        self._lists: dict[str, list | None] = {}
        self._lookups: dict[tuple[str, ...], DataFrame] = {}
        self._lock = threading.Lock()

    def values(self, name: str) -> list | None:
        """Return a column's distinct values, or None if there are too many. Collected on first use and cached."""
        with self._lock:
            if name not in self._lists:
                rows = self.keys.select(name).distinct().take(MAX_LISTED_KEYS + 1)
                self._lists[name] = (
                    sorted({row[0] for row in rows} - {None})
                    if len(rows) <= MAX_LISTED_KEYS
                    else None
                )
            return self._lists[name]

    def select(self, col_names: Sequence[str]) -> "KeySet":
        """Return the key set projected onto the given columns."""
        projected = copy.copy(self)
        projected.keys = self.keys.select(*col_names)
        return projected

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        values_by_col = {
            name: values
            for name in self.keys.columns
            if (values := self.values(name)) is not None
        }
        for name, values in values_by_col.items():
            rows = rows.filter(_is_in(name, values))
        if len(values_by_col) == len(self.keys.columns) <= 1:
            return rows
        return rows.join(self._lookup(), self.keys.columns, "left_semi").select(
            *rows.columns
        )

    def _lookup(self) -> DataFrame:
        """Return the distinct keys, computed and measured once and reused for every filtered table."""
        col_names = tuple(self.keys.columns)
        with self._lock:
            if col_names not in self._lookups:
                self._lookups[col_names] = broadcast_if_small(self.keys.distinct())
            return self._lookups[col_names]
