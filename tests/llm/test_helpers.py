import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca.llm import batches, joins
from comarca.llm.words import HashIndex, TokenizedTexts
from comarca.operators import distribution
from tests.llm.corpus import documents
from tests.support import make_df, get_physical_plan, collect_sorted_rows, settings


@given(st.lists(st.text("abÉé1 ,\n’\u0301😀", max_size=30), max_size=5))
def test_tokenization_matches_reference_split(texts):
    tokenized = TokenizedTexts(texts)
    expected = [
        "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split()
        for text in texts
    ]
    actual = [
        [text[slice(*tokenized.span(n, i, i))] for i in range(tokenized.counts[n])]
        for n, text in enumerate(texts)
    ]
    assert actual == expected
    all_words = [word.lower() for words in expected for word in words]
    assert tokenized.hashes().tolist() == [
        TokenizedTexts([word]).hashes()[0] for word in all_words
    ]
    assert tokenized.hashes(2).tolist() == [
        TokenizedTexts([word[:2]]).hashes()[0] for word in all_words
    ]
    assert len(set(tokenized.hashes())) == len(set(all_words))
    assert tokenized.ngrams(3)[1].tolist() == [
        ngram for text in texts for ngram in TokenizedTexts([text]).ngrams(3)[1]
    ]


def test_each_ideograph_is_a_word():
    assert TokenizedTexts(["abc日本語def"]).counts.tolist() == [5]


def test_hash_index_handles_slot_collisions():
    positions, ranks = HashIndex([7, -3]).find(np.array([7 + 2**40, -3, 5, 7]))
    assert (positions.tolist(), ranks.tolist()) == ([1, 3], [0, 1])
    assert HashIndex([]).find(np.array([1]))[0].size == 0


def test_rebatch_by_group_merges_groups_that_span_batches():
    input_batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([None], [None, 1], [], [1], [1, 2])
    ]
    assert [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, ["key"])
    ] == [[None] * 2, [1] * 3, [2]]


def test_add_arrow_columns_evaluates_udf_once_under_filter_and_replaces_existing_columns(
    spark,
):
    docs = (
        documents(spark, ["x" * 300_000, "ab", "c" * 300_000])
        .withColumn("SIZE", F.lit("old"))
        .coalesce(1)
    )
    with_size_df = batches.add_arrow_columns(
        docs,
        F.col("text"),
        lambda texts: [[len(t.as_py()) for t in texts]],
        "size long",
    )
    filtered_df = with_size_df.filter("size > 2")
    assert collect_sorted_rows(filtered_df.drop("text")) == [(0, 300_000), (2, 300_000)]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    batches.limit_arrow_batch_size(spark)
    texts = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id), 100000) AS text"
    )
    batch_sizes = texts.mapInArrow(
        lambda iterator: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in iterator
        ),
        "size long",
    )
    assert batch_sizes.agg(F.max("size")).first()[0] < 2 * batches.BATCH_BYTES


def test_skew_aware_join_matches_hot_and_cold_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 2)
    df = make_df(spark, "key long", [(1,), (1,), (2,), (3,)])
    lookup_df = make_df(
        spark, "key long, uses long, value string", [(1, 2, "a"), (2, 1, "b")]
    )
    assert collect_sorted_rows(joins.skew_aware_join(df, lookup_df, "key", "uses")) == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
    ]


def test_size_aware_join_broadcasts_by_data_size_not_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(distribution, "MAX_BROADCAST_BYTES", 100_000)
    spark.range(1_000).selectExpr("id", "repeat('x', 1000) AS text").write.parquet(
        path := str(tmp_path / "table")
    )
    df = spark.range(10)
    lookup_df = spark.read.parquet(path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(
            joins.size_aware_join(df, lookup_df, ["id"])
        )
        assert "Broadcast" in get_physical_plan(
            joins.size_aware_join(df, lookup_df.select("id"), ["id"])
        )


def test_sample_distinct_keys_is_bounded_and_deterministic(spark):
    df = spark.range(6_000).selectExpr("least(id, 4000) AS key")
    sample = collect_sorted_rows(joins.sample_distinct_keys(df, "key", 100))
    assert len(set(sample)) == 100 and sample == collect_sorted_rows(
        joins.sample_distinct_keys(df.repartition(3), "key", 100)
    )
    assert joins.sample_distinct_keys(df, "key", 5_000).count() == 4_001
