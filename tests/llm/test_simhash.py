import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from comarca.llm import golay, queries, simhash
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import get_data_dir, make_df, collect_sorted_rows


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance=4):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            labels[a] != labels[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def flip_random_bits(value, num_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_words_within_hamming_distance_two_share_a_codeword():
    words = np.arange(2**11) ^ (0b101101 << 15)

    def get_codeword_keys(values):
        positions, codeword_indices = golay.find_nearby_codewords(values)
        assert set(np.bincount(positions)) == {1, 6}
        return positions << 12 | codeword_indices

    for bit_a, bit_b in combinations(range(24), 2):
        shared_keys = np.intersect1d(
            get_codeword_keys(words),
            get_codeword_keys(words ^ ((1 << bit_a | 1 << bit_b) % 2**23)),
        )
        assert len(set(shared_keys >> 12)) == len(words)


def test_hash_tables_cover_every_four_bit_difference():
    error_masks = (1 << np.array(list(combinations(range(64), 4)))).sum(axis=1)
    covered = np.zeros(len(error_masks), bool)
    for shift, segment_mask, zone_mask in zip(
        simhash._SHIFTS, simhash._SEGMENT_MASKS, simhash._ZONE_MASKS
    ):
        covered |= (error_masks & zone_mask == 0) & (
            np.bitwise_count(error_masks >> shift & segment_mask) <= 2
        )
    assert covered.all()


def test_fingerprints_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two three",
        "a b c d e",
        "x " * 70_000 + generate_text(1, 50),
    ]
    actual = [
        row.fingerprint % 2**64
        for row in collect_sorted_by_id(
            simhash.with_fingerprints(documents(spark, texts))
        )
    ]
    assert actual == [fingerprint(text) for text in texts]


@pytest.mark.parametrize(
    ("distance", "tile"), [(4, simhash.FINGERPRINTS_PER_TILE), (4, 20), (2, 20)]
)
def test_components_match_brute_force(spark, distance, tile):
    rng = random.Random(3)
    fingerprints = [0, 0, 15, 2**64 - 1]
    for _ in range(300):
        fingerprints += [
            base := rng.getrandbits(64),
            flip_random_bits(base, rng.randint(0, 6), rng),
        ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(fingerprints[-1], 4, rng))
    cluster_center = rng.getrandbits(64)
    fingerprints += [
        flip_random_bits(cluster_center, rng.randint(1, 7), rng) for _ in range(900)
    ]
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = make_df(
        spark, "doc_id long, fingerprint long", list(enumerate(signed_fingerprints))
    )
    actual = collect_sorted_by_id(simhash.cluster_fingerprints(df, distance, tile))
    assert [row.component_id for row in actual] == reference_connected_components(
        fingerprints, distance
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(1, 3_000)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (8, other_text),
        (10, None),
        (9, ""),
        *[(None, text)] * 2,
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows).withColumns(
        {name: F.lit(1) for name in ("fingerprint", "place", "row", "stays")}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (3,), (8,), (9,)]


def test_duplicate_id_does_not_merge_components(spark):
    distant_fingerprint = 0x0F0F0F0F0F00
    df = make_df(
        spark,
        "doc_id long, fingerprint long",
        [(5, 0), (7, 1), (5, distant_fingerprint), (3, distant_fingerprint + 1)],
    )
    expected = [
        (3, distant_fingerprint + 1, 3, True),
        (5, 0, 5, True),
        (5, distant_fingerprint, 3, False),
        (7, 1, 5, False),
    ]
    assert collect_sorted_rows(simhash.cluster_fingerprints(df)) == expected


def test_rows_with_duplicate_ids_are_deduplicated_by_text(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (5, f" {text_b}"),
        (5, text_c),
        (6, text_c),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_df(spark, "key int, body string", rows), id_col="key", text_col="body"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, text_a),
        (5, f" {text_b}"),
        (5, text_c),
    ]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert collect_sorted_rows(simhash.drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="distances"):
        simhash.find_components(documents(spark, []), max_distance=5)


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    docs = collect_sorted_by_id(queries.read_table(spark, data_dir, "documents"))
    fingerprints = [fingerprint(doc.text) for doc in docs]
    expected = [
        (docs[i].doc_id, f"{fingerprints[i]:016x}", docs[root].doc_id)
        for i, root in enumerate(reference_connected_components(fingerprints))
    ]
    assert collect_sorted_rows(queries.simhash_components(spark, data_dir)) == expected
