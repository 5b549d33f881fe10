"""Detect benchmark items in a training corpus, including edited or reworded copies.

The first pass computes the document frequency of each benchmark word n-gram over distinct texts. Rare n-grams become
seeds; an item with no rare n-gram falls back to its rarest ones. Because an item may have leaked thousands of times,
pairs of nearby n-grams are also used as seeds, unless they are boilerplate. The second pass selects the candidate
documents that contain a seed. Joining their seeds with the groups of items that contain them yields candidate
passages, and Smith-Waterman scores each passage against every item in its group.

Scan tasks access the benchmark only through Bloom filters of bounded size. Only hashes are shuffled for non-candidate
documents, and identical texts are deduplicated so that each is joined and aligned once.
"""

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.batches import add_arrow_columns, text_or_empty
from comarca.llm.joins import size_aware_join, split_by_keys, exclude_keys
from comarca.llm.words import TokenizedTexts, mix_bits
from comarca.operators.distribution import broadcast_if_measured_small
from comarca.runtime import checkpoint

MATCH, MISMATCH, GAP = 2, -1, -2
# Maximum distance in words between the starts of the two n-grams in a pair. The n-grams must not overlap.
_PAIR_WORDS = 16
# A Bloom filter has one 64-bit word per key, capped at 64 MiB. Each key sets three bits in each of two words.
# A probe lists the right shifts of the key that select the word index and its bit positions.
_MOST_FILTER_WORDS = 2**23
_PROBES = ((0, (23, 29, 35)), (41, (5, 11, 17)))
_SEEDS = "array<struct<place: long, seed: long>>"
_PAIRS = "array<struct<place: long, seed: long, distance: long>>"


@dataclasses.dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for seed selection and leak detection.

    An n-gram of `seed_words` words is rare if it occurs in at most `rare_count + rare_rate * num_docs` distinct texts.
    N-gram pairs that occur in more than `pair_items` items are shared wording. Shared wording that covers less than
    `min_share` of an item, such as task instructions, is treated as boilerplate. All other pairs are seeds.
    A passage is a leak if its alignment score reaches that of a verbatim copy of `min_share` of the item, and at
    least that of `min_words` words (or the whole item, if shorter). The threshold is capped at the score of
    `enough_words` matching words.
    """

    seed_words: int = 3
    rare_count: int = 5
    rare_rate: float = 1e-5
    pair_items: int = 8
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13


def _find_best_alignment_cell(
    passage: np.ndarray, item: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment score and the first cell that reaches it.

    Gaps within a row are vectorized as a single cumulative maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_pos, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := row.argmax()] > best[0]:
            best = int(row[end]), int(end), item_pos
    return best


def smith_waterman(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end in the passage. Keeps one matrix row in memory."""
    score, end, item_end = _find_best_alignment_cell(passage, item)
    _, length, _ = _find_best_alignment_cell(passage[:end][::-1], item[:item_end][::-1])
    return score, end - length, end


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    bloom = np.zeros(min(2 ** seeds.count().bit_length(), _MOST_FILTER_WORDS), np.int64)

    def build_probe(word_shift: int, bit_shifts: Sequence[int]) -> Column:
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in bit_shifts
        )
        return F.expr(
            f"struct(shiftright(seed, {word_shift}) & {len(bloom) - 1} AS word, {mask} AS mask)"
        )

    probes = seeds.select(
        F.inline(F.array(*(build_probe(*shifts) for shifts in _PROBES)))
    )
    word_indices, masks = probes.groupBy("word").agg(F.bit_or("mask")).toArrow().columns
    bloom[word_indices.to_numpy()] = masks.to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bloom)


def _apply_bloom_filter(
    bloom: Broadcast, positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for word_shift, bit_shifts in _PROBES:
        mask = np.bitwise_or.reduce([1 << (keys >> shift & 63) for shift in bit_shifts])
        maybe_present = (
            bloom.value[keys >> word_shift & len(bloom.value) - 1] & mask == mask
        )
        positions, keys = positions[maybe_present], keys[maybe_present]
    return positions, keys


def _build_ngram_pairs(
    tokens: TokenizedTexts, positions: np.ndarray, ngrams: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the start position, hash and distance in words of every pair formed by the n-grams at `positions`."""
    padded_positions = positions + _PAIR_WORDS * tokens.owners(positions)
    starts = []
    keys = []
    distances = []
    for step in range(1, _PAIR_WORDS + 1):
        distance = padded_positions[step:] - padded_positions[:-step]
        left_indices = np.flatnonzero((distance >= size) & (distance <= _PAIR_WORDS))
        starts.append(positions[left_indices])
        keys.append(mix_bits(ngrams[left_indices]) + ngrams[left_indices + step])
        distances.append(distance[left_indices])
    return np.concatenate(starts), np.concatenate(keys), np.concatenate(distances)


def _deduplicate_keys(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, positions))
    positions, keys = positions[order], keys[order]
    is_first = (np.diff(positions, prepend=-1) != 0) | (np.diff(keys, prepend=0) != 0)
    return positions[is_first], keys[is_first]


def _group_seeds_by_text(
    tokens: TokenizedTexts,
    positions: np.ndarray,
    keys: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.ListArray:
    order = np.argsort(positions)
    positions, *rest = (
        values[order] for values in (positions, keys, *extra_fields.values())
    )
    seeds = pa.StructArray.from_arrays(
        [positions - tokens.bounds[tokens.owners(positions)], *rest],
        ["place", "seed", *extra_fields],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, tokens.bounds).astype(np.int32), seeds
    )


def _prepare_benchmark_items(benchmark: DataFrame, size: int) -> DataFrame:
    def extract_ngrams_and_pairs(texts: pa.Array) -> list[Sequence]:
        tokens = TokenizedTexts(texts.to_pylist())
        ngrams = tokens.ngrams(size)
        *pairs, distances = _build_ngram_pairs(tokens, *ngrams, size)
        return [
            tokens.counts,
            _group_seeds_by_text(tokens, *ngrams),
            _group_seeds_by_text(tokens, *pairs, distance=distances),
        ]

    items = benchmark.groupBy(text_or_empty("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = add_arrow_columns(
        items,
        F.col("text"),
        extract_ngrams_and_pairs,
        f"length long, grams {_SEEDS}, pairs {_PAIRS}",
    )
    return checkpoint(items.withColumn("item", F.xxhash64("text")))


def _with_item_counts(seeds: DataFrame) -> DataFrame:
    return seeds.join(
        seeds.groupBy("seed").agg(F.count_distinct("item").alias("holders")), "seed"
    )


def _find_mostly_shared_items(
    pairs: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Return each `item` that is at least `min_share` shared wording, flagged as `mostly_shared`."""
    starts = F.col("place"), F.col("place") + F.col("distance")
    word_positions = F.concat(
        *(F.sequence(start, start + criteria.seed_words - 1) for start in starts)
    )
    shared_words = pairs.filter(F.col("holders") > criteria.pair_items).withColumn(
        "word", F.explode(word_positions)
    )
    coverage = shared_words.groupBy("item", "length").agg(
        F.count_distinct("word").alias("words")
    )
    mostly_shared = coverage.filter(
        F.col("words") >= criteria.min_share * F.col("length")
    )
    return mostly_shared.select("item", F.lit(True).alias("mostly_shared"))


def _select_seeds(
    docs: DataFrame,
    items: DataFrame,
    ngram_filter: Broadcast,
    criteria: ContaminationCriteria,
) -> DataFrame:
    """Return each `seed` with its `item`, the item's `length` and the seed's `earliest` and `latest` position in it.

    There is one row per item and seed, so repetitive content such as a table of zeros cannot cause a join explosion
    with the repeats in a document.
    """

    def find_ngram_hits(texts: pa.Array) -> list[pa.Array]:
        tokens = TokenizedTexts(texts.to_pylist())
        return [
            _group_seeds_by_text(
                tokens,
                *_apply_bloom_filter(ngram_filter, *tokens.ngrams(criteria.seed_words)),
            )
        ]

    pairs = _with_item_counts(items.select("item", "length", F.inline("pairs")))
    mostly_shared = broadcast_if_measured_small(
        _find_mostly_shared_items(pairs, criteria)
    )
    is_informative = (F.col("holders") <= criteria.pair_items) | F.col("mostly_shared")
    pair_seeds = pairs.join(mostly_shared, "item", "left").filter(is_informative)

    hits = add_arrow_columns(
        docs, F.col("text"), find_ngram_hits, f"hits {_SEEDS}"
    ).select("doc", F.inline("hits"))
    doc_freqs = hits.groupBy("seed").agg(F.count_distinct("doc").alias("texts"))
    ngrams = _with_item_counts(
        items.select(
            "item", "length", F.expr("size(pairs) = 0 AS unpaired"), F.inline("grams")
        )
    )
    ngrams = checkpoint(
        ngrams.join(doc_freqs, "seed").join(mostly_shared, "item", "left")
    )
    min_doc_freqs = (
        ngrams.filter(is_informative)
        .groupBy("item")
        .agg(F.min("texts").alias("fewest"))
    )
    is_rare = F.col("texts") <= criteria.rare_count + criteria.rare_rate * docs.count()
    is_rarest = is_informative & (F.col("texts") == F.col("fewest"))
    # An item that is too short to form a pair needs all of its n-grams as seeds.
    ngram_seeds = ngrams.join(min_doc_freqs, "item", "left").filter(
        is_rare | is_rarest | F.col("unpaired")
    )
    key_cols = ("seed", "item", "length")
    seeds = ngram_seeds.select(*key_cols, "place").union(
        pair_seeds.select(*key_cols, "place")
    )
    return checkpoint(
        seeds.groupBy(*key_cols).agg(
            F.min("place").alias("earliest"), F.max("place").alias("latest")
        )
    )


def _find_candidate_docs(
    docs: DataFrame, seeds: DataFrame, ngram_filter: Broadcast, size: int
) -> DataFrame:
    """Return the documents that may contain a seed, with their Bloom filter `hits` and a unique `row` ID."""
    seed_filter = _build_bloom_filter(seeds)

    def find_seed_hits(texts: pa.Array) -> list[pa.Array]:
        tokens = TokenizedTexts(texts.to_pylist())
        ngrams = _apply_bloom_filter(ngram_filter, *tokens.ngrams(size))
        hits = _apply_bloom_filter(
            seed_filter,
            *np.concatenate(
                [ngrams, _build_ngram_pairs(tokens, *ngrams, size)[:2]], axis=1
            ),
        )
        return [_group_seeds_by_text(tokens, *_deduplicate_keys(*hits))]

    candidates = add_arrow_columns(
        docs, F.col("text"), find_seed_hits, f"hits {_SEEDS}"
    ).filter("size(hits) > 0")
    return checkpoint(candidates.withColumn("row", F.monotonically_increasing_id()))


def _group_seeds(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per `seed` with the `group` of items containing it, and the members of multi-item groups.

    `before` and `after` bound the window, in words around the seed, that can contain a copy of any member.
    A single-item group uses the item's key as its group key.
    """
    groups = seeds.groupBy("seed").agg(
        F.bit_xor("item").alias("group"),
        F.min("length").alias("shortest"),
        F.expr("max(latest + length) AS before"),
        F.expr("max(2 * length - earliest) AS after"),
        F.expr("count(*) > 1 AS several"),
    )
    members = size_aware_join(
        seeds, groups.filter("several").select("seed", "group"), ["seed"]
    )
    return groups.drop("several"), members.select("group", "item", "length").distinct()


def _merge_passages(passages: DataFrame, key_col: str, length: str) -> DataFrame:
    """Merge passages that share a `doc` and `key_col` value and end in the same bucket of `length` words."""
    buckets = passages.groupBy(
        "doc", key_col, length, F.floor(F.col("last") / F.col(length)).alias("stretch")
    )
    return buckets.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop(
        "stretch"
    )


def _find_passages(suspects: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the candidate passages around seed hits as `doc`, `item` and the word range [`first`, `last`).

    To limit fan-out, each hit joins a single group row no matter how many items share its seed. Only merged passages
    are expanded to one row per item.
    """
    groups, members = _group_seeds(seeds)
    matched = size_aware_join(
        suspects.select("doc", F.inline("hits")), groups, ["seed"]
    )
    windows = matched.withColumns(
        {
            "first": F.expr("greatest(place - before, 0)"),
            "last": F.expr("place + after"),
        }
    )
    passages = size_aware_join(
        _merge_passages(windows, "group", "shortest"), members, ["group"], "left"
    )
    passages = passages.withColumns(
        {
            "item": F.coalesce("item", "group"),
            "length": F.coalesce("length", "shortest"),
        }
    )
    return _merge_passages(passages, "item", "length").drop("length")


def _align_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alignments = []
        for row_idx, (text, passages) in enumerate(
            zip(batch["text"], batch["passages"])
        ):
            tokens = TokenizedTexts([text.as_py()])
            hashes = tokens.hashes()
            for passage in passages.as_py():
                offset = passage["first"]
                item_hashes = TokenizedTexts([passage["text"]]).hashes()
                score, start, end = smith_waterman(
                    hashes[offset : passage["last"]], item_hashes
                )
                span = (
                    tokens.span(0, offset + start, offset + end - 1)
                    if score
                    else (0, 0)
                )
                alignments.append(
                    (row_idx, passage["item"], len(item_hashes), score, *span)
                )
        row_indices, *columns = np.array(alignments, np.int64).reshape(-1, 6).T
        yield pa.record_batch(
            [batch["doc"].take(row_indices), *columns],
            ["doc", "item", "length", "points", "start", "end"],
        )


def _doc_key_columns(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return the `doc_id` column and `doc`, a content hash shared by identical texts."""
    return F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(
        text_or_empty(text_col)
    ).alias("doc")


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria,
    id_col: str,
    text_col: str,
) -> DataFrame:
    texts = docs.select(
        *_doc_key_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    items = _prepare_benchmark_items(benchmark, criteria.seed_words)
    ngram_filter = _build_bloom_filter(items.select(F.inline("grams")))
    seeds = _select_seeds(texts, items, ngram_filter, criteria)
    candidates = _find_candidate_docs(texts, seeds, ngram_filter, criteria.seed_words)
    deduplicated, _ = split_by_keys(
        candidates, F.col("row"), candidates.groupBy("doc").min("row").drop("doc")
    )

    passages = size_aware_join(
        _find_passages(deduplicated, seeds), items.select("item", "text"), ["item"]
    )
    # Collect passages into one row per text so that a long text is sent to the Python worker only once.
    passages_by_doc = passages.groupBy("doc").agg(
        F.collect_list(F.struct("item", "text", "first", "last")).alias("passages")
    )
    schema = "doc long, item long, length long, points long, start long, end long"
    aligned = (
        deduplicated.select("doc", "text")
        .join(passages_by_doc, "doc")
        .mapInArrow(_align_passages, schema)
    )

    length = F.col("length")
    raw_score = F.col("points")
    required_words = F.greatest(criteria.min_share * length, F.lit(criteria.min_words))
    leaks = aligned.filter(
        raw_score
        >= MATCH * F.least(required_words, length, F.lit(criteria.enough_words))
    )
    best_match = F.min(
        F.struct((-raw_score / (MATCH * length)).alias("rank"), "start", "end")
    ).alias("best")
    leaks = size_aware_join(
        leaks.groupBy("doc", "item").agg(best_match),
        items.select("item", "item_id"),
        ["item"],
    )
    leaks = leaks.select(
        "doc", "item_id", (-F.col("best.rank")).alias("score"), "best.start", "best.end"
    )
    return size_aware_join(
        candidates.select("doc", "doc_id").distinct(), leaks, ["doc"]
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that leaked into it.

    The output columns are the integer `doc_id`, `item_id`, `score` (1 for a complete verbatim copy) and the `start`
    and `end` of the best passage in code points. Ties go to the earliest passage. Matching ignores case and
    punctuation, and texts are searched in full. Null and empty texts, and texts shorter than a seed, never match.
    Items with identical text are deduplicated under their smallest ID, and documents are deduplicated by ID and
    text. Null IDs are passed through, and other columns are ignored.
    """
    return _compute_leaks(docs, benchmark, criteria, id_col, text_col).drop("doc")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all input columns."""
    leaks = _compute_leaks(docs, benchmark, criteria, id_col, text_col)
    return exclude_keys(
        docs,
        F.xxhash64(*_doc_key_columns(id_col, text_col)),
        leaks.select(F.xxhash64("doc_id", "doc")),
    )
