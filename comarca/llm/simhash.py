"""Near-duplicate detection using SimHash fingerprints, bucketed by Golay codewords.

A fingerprint has three segments of two blocks each. Four differing bits are distributed over the segments as
(4, 0, 0), (3, 1, 0), (2, 2, 0) or (2, 1, 1). Some segment therefore has at most two of them, while either another
whole segment or one block of each other segment matches exactly. Each of these 18 cases is a hash table. A bucket
key combines the index of a codeword near the table's segment with its two matching blocks. Keys have at least
33 bits, and there are no false negatives.

Within a table, all keys of a fingerprint share the same two blocks, stored as `zone`. Each fingerprint is therefore
shuffled once per table and decoded after the shuffle. Identical fingerprints are deduplicated first, and skewed
zones are split into tiles.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.batches import (
    add_arrow_columns,
    group_start_mask,
    text_or_empty,
    rebatch_by_group,
)
from comarca.llm.golay import INDEX_BITS, find_nearby_codewords
from comarca.llm.joins import (
    size_aware_join,
    skew_aware_join,
    split_by_keys,
    exclude_keys,
)
from comarca.operators.components import find_component_roots
from comarca.runtime import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
FINGERPRINTS_PER_TILE = 16_384
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_SMALL_BUCKET_SIZE = 32
_TILE_KEYS = ("table", "zone", "low_part", "high_part")

_BLOCK_BOUNDARIES = (0, 11, 22, 33, 43, 54, 64)
_BLOCK_MASKS = [2**stop - 2**start for start, stop in pairwise(_BLOCK_BOUNDARIES)]


def _tables() -> Iterator[tuple[int, int, int]]:
    """Yield each hash table's segment shift, segment mask and the mask of the blocks that must match exactly."""
    for segment in range(3):
        start = _BLOCK_BOUNDARIES[2 * segment]
        stop = _BLOCK_BOUNDARIES[2 * segment + 2]
        first, second = (
            _BLOCK_MASKS[2 * other : 2 * other + 2]
            for other in range(3)
            if other != segment
        )
        for block_masks in (first, second, *product(first, second)):
            yield start, 2 ** (stop - start) - 1, sum(block_masks)


_SHIFTS, _SEGMENT_MASKS, _ZONE_MASKS = (
    np.array(list(_tables()), np.uint64).view(np.int64).T
)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8")[0]
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` with the bits that are set in more than half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated as
    a single shingle. A null text or one without words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    return add_arrow_columns(
        docs,
        text_or_empty(text_col).cast("binary"),
        compute_fingerprints,
        "fingerprint long",
    )


def _within_hamming_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance


def _find_spanning_edges(
    unvisited: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield spanning edges for a large bucket by breadth-first search, skipping members that were already visited."""
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            is_neighbor = _within_hamming_distance(
                fingerprints[frontier[:_SMALL_BUCKET_SIZE], None],
                fingerprints[unvisited],
                max_distance,
            ).any(axis=0)
            neighbors = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
            frontier = np.concatenate([frontier[_SMALL_BUCKET_SIZE:], neighbors])
            yield np.stack([neighbors, np.full_like(neighbors, root)])


def _find_verified_edges(
    keys: np.ndarray, rows: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Self-join `rows` on `keys` and yield enough edges to connect all pairs within `max_distance`."""
    order = np.argsort(keys)
    rows = rows[order]
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    is_large = sizes > _SMALL_BUCKET_SIZE
    for start, size in zip(starts[is_large], sizes[is_large]):
        yield from _find_spanning_edges(
            rows[start : start + size], fingerprints, max_distance
        )
    remaining_in_bucket = (
        np.repeat(np.where(is_large, 0, starts + sizes), sizes)
        - np.arange(len(keys))
        - 1
    )
    positions = np.flatnonzero(remaining_in_bucket > 0)
    for offset in range(1, _SMALL_BUCKET_SIZE):
        positions = positions[remaining_in_bucket[positions] >= offset]
        pairs = np.stack([rows[positions], rows[positions + offset]])
        yield pairs[:, _within_hamming_distance(*fingerprints[pairs], max_distance)]


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce `edges` to one edge per non-root node, pointing to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots][is_child]})


def _assign_tiles(distinct_df: DataFrame, fingerprints_per_tile: int) -> DataFrame:
    """Explode fingerprints by hash table. Skewed zones are hashed into parts, with one tile per pair of parts."""
    zones = F.array(
        *(F.col("fingerprint").bitwiseAND(mask) for mask in _ZONE_MASKS.tolist())
    )
    exploded = distinct_df.select(
        "fingerprint", F.posexplode(zones).alias("table", "zone")
    )
    part_counts = exploded.groupBy("table", "zone").agg(
        F.ceil(F.count("*") / fingerprints_per_tile).cast("int").alias("parts")
    )
    exploded = size_aware_join(
        exploded, part_counts.filter("parts > 1"), ["table", "zone"], "left"
    ).fillna({"parts": 1})
    part_id = F.pmod(F.hash("fingerprint"), F.col("parts"))
    paired = exploded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return (
        paired.filter((F.col("other") != part_id) | (F.col("parts") == 1))
        .withColumns(
            {
                "low_part": F.least(part_id, "other"),
                "high_part": F.greatest(part_id, "other"),
            }
        )
        .drop("parts", "other")
    )


def _build_edges(
    distinct_df: DataFrame, max_distance: int, fingerprints_per_tile: int
) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _TILE_KEYS):
            fingerprints = batch["fingerprint"].to_numpy()
            tables = batch["table"].to_numpy()
            rows, codewords = find_nearby_codewords(
                fingerprints >> _SHIFTS[tables] & _SEGMENT_MASKS[tables]
            )
            keys = (
                group_start_mask(batch, _TILE_KEYS).cumsum()[rows] << INDEX_BITS
                | codewords
            )
            pairs = np.concatenate(
                list(_find_verified_edges(keys, rows, fingerprints, max_distance)),
                axis=1,
            )
            yield _to_star_edges(fingerprints[pairs])

    tiles = (
        _assign_tiles(distinct_df, fingerprints_per_tile)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )
    return tiles.mapInArrow(find_partition_edges, "node long, root long")


def _find_representatives(distinct_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each fingerprint with its `copies` and its component's `leader` (the smallest id and its fingerprint)."""
    roots = find_component_roots(edges, [], "node", "root").withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct_df.join(roots, "fingerprint", "left")
    with_roots = checkpoint(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representative = F.min(F.struct("doc_id", "fingerprint")).alias("leader")
    components = checkpoint(
        with_roots.groupBy("root").agg(representative, F.count("*").alias("members"))
    )
    return checkpoint(
        skew_aware_join(with_roots, components, "root", "members").select(
            "fingerprint", "copies", "leader"
        )
    )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_tile: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Label each `doc_id` and `fingerprint` row with `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; sharing an id does not connect
    rows. `leads` marks each component's representative (smallest id, then smallest fingerprint) and its duplicates.
    A row with a null id is isolated, with a null `component_id` and `leads` set to true. `fingerprints_per_tile`
    bounds task memory and does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The tables cover distances from 0 to {MAX_DISTANCE}, not {max_distance}."
        )
    df = checkpoint(df.select(F.col("doc_id").cast("long"), "fingerprint"))
    non_null_df = df.filter("doc_id IS NOT NULL")
    min_id = F.min("doc_id").alias("doc_id")
    distinct_df = checkpoint(
        non_null_df.groupBy("fingerprint").agg(min_id, F.count("*").alias("copies"))
    )
    representatives = _find_representatives(
        distinct_df, _build_edges(distinct_df, max_distance, fingerprints_per_tile)
    )
    labelled = skew_aware_join(non_null_df, representatives, "fingerprint", "copies")
    return labelled.unionByName(
        df.filter("doc_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_id IS NULL OR (doc_id = leader.doc_id AND fingerprint = leader.fingerprint) AS leads",
    )


def find_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `leads` for every row, including duplicates.

    Ids must be integers. Texts are never truncated. Null and empty texts have fingerprint zero and are matched like
    any other text. Sharing an id does not connect rows, and a row with a null id has a null `component_id`. Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return cluster_fingerprints(with_fingerprints(texts, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Ties are broken by the smallest fingerprint and then by row values. Rows that share an id but belong to
    different components are handled independently. Rows with a null id are deduplicated only against each other,
    by exact fingerprint.
    """
    components = find_components(docs, shingle_words, max_distance, id_col, text_col)
    id_stats = components.groupBy("doc_id").agg(
        F.bool_or("leads").alias("stays"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_ids = checkpoint(id_stats.filter("NOT stays OR rows > 1"))
    unique_docs = exclude_keys(
        docs, F.col(id_col), dropped_or_duplicate_ids.select("doc_id")
    )
    duplicate_ids = dropped_or_duplicate_ids.filter("stays").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs

    # The id is not a unique key for these rows, so recompute their fingerprints to distinguish them.
    duplicate_id_docs, _ = split_by_keys(docs, F.col(id_col), duplicate_ids)
    packed = duplicate_id_docs.select(
        F.struct("*").alias("row"), F.col(text_col).alias("text")
    )
    join_key = F.struct(
        F.col("row")[id_col].cast("long").alias("doc_id"), "fingerprint"
    ).alias("key")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json("row"))
    )
    deduplicated = (
        with_fingerprints(packed, shingle_words)
        .select("row", join_key)
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    representative_keys = (
        components.filter("leads")
        .select(F.struct("doc_id", "fingerprint").alias("key"))
        .distinct()
    )
    return unique_docs.union(
        deduplicated.join(representative_keys, "key").select("row.*")
    )
