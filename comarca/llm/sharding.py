"""Balance shards by byte size with the Karmarkar-Karp differencing method, without splitting groups.

Each group starts as a partial solution with one non-empty shard. The two solutions with the largest spread between
their largest and smallest shard are merged, pairing the largest shard of one with the smallest of the other, until
one solution remains.

Each task runs this on one block of groups. Groups that are too heavy for their block are assigned first, in a
recursive pass. Every block then starts with its share of the resulting imbalance and compensates for it.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.batches import text_or_empty
from comarca.llm.joins import size_aware_join, skew_aware_join
from comarca.runtime import checkpoint

GROUPS_PER_BLOCK = 1_024
# A group is heavy if this many groups of its size would overfill one shard of a block.
_HEAVY_FILL_FACTOR = 2
_ROWS_PER_RUN = 100_000


def difference(sizes: Sequence[float], initial_loads: Sequence[float]) -> np.ndarray:
    """Return a shard index for each of `sizes` using Karmarkar-Karp, starting from the shards' `initial_loads`."""
    num_items = len(sizes)
    num_shards = len(initial_loads)

    def make_heap_entry(bins: list[tuple[float, int]]) -> tuple[float, int, list]:
        bins.sort(reverse=True)
        return (
            (bins[-1][0] if len(bins) == num_shards else 0) - bins[0][0],
            bins[0][1],
            bins,
        )

    # A bin is (load, highest item index); empty bins are omitted. Indices from `num_items` up represent the shards.
    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry(
            [(load, num_items + shard) for shard, load in enumerate(initial_loads)]
        )
    )
    heapq.heapify(heap)
    parents = list(range(num_items + num_shards))
    while len(heap) > 1:
        first = heapq.heappop(heap)[2]
        second = heapq.heappop(heap)[2]
        for i in range(num_shards - len(second), len(first)):
            (load, item), (other_load, other_item) = first[i], second.pop()
            parents[min(item, other_item)] = max(item, other_item)
            first[i] = load + other_load, max(item, other_item)
        heapq.heappush(heap, make_heap_entry(first + second))
    for item in reversed(range(num_items)):
        parents[item] = parents[parents[item]]
    return np.array(parents[:num_items], np.int32) - num_items


def _assign_shards_by_block(
    groups: DataFrame, num_blocks: int, loads: np.ndarray
) -> DataFrame:
    def assign_block(key: tuple, block: pa.Table) -> pa.Table:
        # Rotate the starting shard per block so that residual imbalances do not accumulate on one shard.
        block = block.sort_by("group")
        offset = key[0].as_py() % len(loads)
        shard_ids = difference(
            block["bytes"].to_pylist(), (np.roll(loads, -offset) / num_blocks).tolist()
        )
        return block.drop_columns("block").append_column(
            "shard", pa.array((shard_ids + offset) % len(loads))
        )

    by_block = groups.withColumn("block", F.pmod("group", F.lit(num_blocks))).groupBy(
        "block"
    )
    return by_block.applyInArrow(
        assign_block, "group long, bytes long, rows long, shard int"
    )


def assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_block: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Add a `shard` column to a materialized DataFrame of `group` (a hash), `bytes` and `rows`.

    A block has about `groups_per_block` groups and at least 64 per shard, so at most one group in 16 is heavy.
    """
    num_groups, total_bytes = groups.agg(F.count("*"), F.sum("bytes")).first()
    num_blocks = math.ceil(num_groups / max(groups_per_block, 64 * num_shards))
    loads = np.zeros(num_shards)
    if num_blocks <= 1:
        return checkpoint(_assign_shards_by_block(groups, 1, loads))
    is_heavy = F.col("bytes") > total_bytes / (
        num_blocks * num_shards * _HEAVY_FILL_FACTOR
    )
    heavy_groups = assign_groups_to_shards(
        groups.filter(is_heavy), num_shards, groups_per_block
    )
    for shard, load in heavy_groups.groupBy("shard").sum("bytes").collect():
        loads[shard] = load
    return checkpoint(
        heavy_groups.union(
            _assign_shards_by_block(groups.filter(~is_heavy), num_blocks, loads)
        )
    )


def _with_slot_numbers(df: DataFrame, num_runs: int) -> DataFrame:
    """Number the rows of each shard in `num_runs` hash buckets, so that no task has to process a whole shard."""
    df = df.withColumn("run", F.pmod(F.xxhash64("order"), F.lit(num_runs)))
    shard_window = Window.partitionBy("shard").orderBy("run")
    offsets = df.groupBy("shard", "run").count()
    offsets = offsets.select(
        "shard",
        "run",
        (F.sum("count").over(shard_window) - F.col("count")).alias("start"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("order")
    )
    numbered = size_aware_join(
        df.withColumn("place", row_number), offsets, ["shard", "run"]
    )
    return numbered.withColumn("slot", F.col("start") + F.col("place") - 1)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    keep_cols: Sequence[str | Column] = ("doc_id",),
    group_col: str = "text",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `keep_cols` plus each row's `size`, `shard` and `slot`, a contiguous zero-based index within the shard.

    `size` is the text's UTF-8 byte length plus one, so 1 for a null or empty text. Rows with the same `group_col`
    value (null equals empty) go to the same shard even if they overfill it; the remaining rows are balanced across
    the other shards. Duplicate rows and rows with a null id each get their own slot. The assignment does not depend
    on input partitioning. Columns outside `keep_cols` are dropped, and the three new columns replace any with the
    same name.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    sized = checkpoint(
        docs.select(
            F.struct(*keep_cols).alias("row"),
            F.xxhash64(text_or_empty(group_col)).alias("group"),
            F.struct(F.col(id_col), F.xxhash64(text_col)).alias("order"),
            (F.octet_length(text_or_empty(text_col)).cast("long") + 1).alias("size"),
        )
    )
    groups = checkpoint(
        sized.groupBy("group").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    assigned = skew_aware_join(
        sized,
        assign_groups_to_shards(groups, num_shards).drop("bytes"),
        "group",
        "rows",
    )
    num_rows = groups.agg(F.sum("rows")).first()[0] or 0
    numbered = _with_slot_numbers(
        assigned, max(math.ceil(num_rows / _ROWS_PER_RUN), 64)
    )
    columns = [
        name
        for name in sized.schema["row"].dataType.names
        if name.lower() not in ("size", "shard", "slot")
    ]
    return numbered.select(
        *(F.col("row")[name].alias(name) for name in columns), "size", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, group_col: str = "text"
) -> None:
    """Write all columns to a new Parquet directory partitioned by `shard`, with a sorted range of slots per file."""
    assigned = assign_shards(docs, num_shards, ["*"], group_col)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
