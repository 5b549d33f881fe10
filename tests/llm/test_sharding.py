import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca.llm import queries, sharding
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows


def validate_and_get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes, sorted ascending."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


def test_differencing_beats_greedy_partitioning_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(sharding.difference(sizes, [0, 0]), sizes)) == [14, 16]


@given(st.lists(st.integers(1, 1_000), min_size=1, max_size=30))
def test_two_shard_imbalance_matches_reference_karmarkar_karp(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert (
        np.ptp(np.bincount(sharding.difference(sizes, [0, 0]), sizes, 2))
        == remaining[0]
    )


def test_balances_initial_shard_loads():
    assert sharding.difference([10, 4], [6, 10, 0]).tolist() == [2, 0]


def test_balances_shards_with_many_blocks_and_skewed_groups(spark):
    rng = random.Random(0)
    texts = [f"{n} " + "é" * int(rng.lognormvariate(3, 1)) for n in range(6_000)]
    docs = documents(spark, texts + ["heavy" * 20] * 200 + ["large" * 3_000])
    assignments = collect_sorted_by_id(
        sharding.assign_shards(docs, 16, ["doc_id", "text"])
    )
    shard_sizes = validate_and_get_shard_sizes(assignments)
    assert (
        len(shard_sizes) == 16
        and shard_sizes[-1] - shard_sizes[0] < 0.002 * shard_sizes[0]
    )
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {row.text for row in assignments}
    )
    assert (
        collect_sorted_by_id(
            sharding.assign_shards(docs.repartition(3), 16, ["doc_id", "text"])
        )
        == assignments
    )


def test_oversized_group_gets_dedicated_shard(spark):
    docs = documents(spark, [f"text {n}" for n in range(3_000)] + ["hot text!"] * 1_500)
    *other_sizes, hot_shard_size = validate_and_get_shard_sizes(
        sharding.assign_shards(docs, 8).collect()
    )
    assert hot_shard_size == 15_000 and other_sizes[-1] - other_sizes[0] <= 30


def test_writes_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "word")]
    docs = make_df(spark, DOCS_SCHEMA, rows).withColumns(
        {"shard": F.lit("old"), "group": F.lit(1), "order": F.lit(2)}
    )
    sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "group", "order"
    ) == collect_sorted_rows(docs.drop("shard"))
    assert sum(validate_and_get_shard_sizes(written_df.collect())) == sum(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert collect_sorted_rows(sharding.assign_shards(docs.limit(0), 3)) == []


def test_query_assigns_every_document_to_a_shard(spark):
    data_dir = get_data_dir("sf0.01")
    texts = [
        doc.text.encode()
        for doc in collect_sorted_by_id(
            queries.read_table(spark, data_dir, "documents")
        )
    ]
    assignments = collect_sorted_by_id(queries.balanced_shards(spark, data_dir))
    assert [(row.size, row.text_crc32) for row in assignments] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    shard_sizes = validate_and_get_shard_sizes(assignments)
    assert (
        len(shard_sizes) == queries.NUM_SHARDS
        and shard_sizes[-1] < 1.001 * shard_sizes[0]
    )
