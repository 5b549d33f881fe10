"""Rule-based quality filtering: compute metrics once per text and store rule failures as a bitmask.

Policy changes and rule ablations then read only the metrics table, without rescanning the texts. All metrics are
row-level Spark expressions, so building the table needs no shuffle.
"""

import dataclasses
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comarca.llm.batches import text_or_empty

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
_ASCII_WHITESPACE = r"\x20\x09-\x0D"

# Failure condition for each rule. A rule's position is its bit in persisted metrics, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_non_letters > 40 * word_chars",
    "shouting": "2 * n_capitals > word_chars - n_non_letters",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "many_ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "too_many_words": "n_words > 100000",
}
_RULE_BITS = {rule: 1 << i for i, rule in enumerate(RULES)}


@dataclasses.dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the rules in this policy."""
        return sum({_RULE_BITS[rule] for rule in self.rules})

    def failures(self) -> Column:
        """Return `failure_bits` masked to the rules in this policy."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass this policy."""
        return self.failures() == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "mostly_bullets",
        "many_ellipses",
        "unfinished_lines",
        "too_many_words",
    ),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark does not eliminate common subexpressions across lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _map_sliding_windows(
    items: Column, func: Callable[[Column, Column], Column]
) -> Column:
    positions = F.sequence(F.lit(1), F.size(items) - WINDOW_WORDS + 1)
    return F.transform(
        positions, lambda pos: func(F.slice(items, pos, WINDOW_WORDS), pos)
    )


def _duplicate_window_positions(windows: Column) -> Column:
    """Return the sorted positions (`place`) of windows with a duplicate `key`. Sorting makes duplicates adjacent."""

    def filter_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows,
            lambda x, i: x.key.isin(
                F.get(sorted_windows, i - 1).key, F.get(sorted_windows, i + 1).key
            ),
        )

    return F.sort_array(_let(F.sort_array(windows), filter_duplicates).place)


def _count_covered_words(places: Column) -> Column:
    new_word_counts = F.transform(
        places, lambda pos, i: F.least(pos - F.get(places, i - 1), F.lit(WINDOW_WORDS))
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, words: acc + words)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams. A hash check rules out most texts; the rest are compared exactly."""
    ngram_hashes = _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda word_hashes: _map_sliding_windows(
            word_hashes, lambda window, _: F.xxhash64(window)
        ),
    )
    ngrams = _map_sliding_windows(
        words,
        lambda window, pos: F.struct(
            F.concat_ws(" ", window).alias("key"), pos.alias("place")
        ),
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(
            F.size(F.array_distinct(ngram_hashes)) == F.size(words) - WINDOW_WORDS + 1,
            0,
        )
        .otherwise(_let(_duplicate_window_positions(ngrams), _count_covered_words))
    )


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _word_metrics(words: Column) -> Column:
    return _counts_struct(
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_repeat_words=_count_repeated_words(words),
    )


def _line_metrics(lines: Column) -> Column:
    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        return F.size(
            F.filter(lines, lambda line: predicate(F.btrim(line, F.lit(" \t\r"))))
        )

    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_bullet_lines=count_lines(lambda line: F.substring(line, 1, 1).isin(*"-*•‣◦")),
        n_ellipsis_lines=count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        n_finished_lines=count_lines(
            lambda line: reduce(or_, map(line.endswith, '.!?"”。'))
        ),
    )


def _character_metrics(unusual: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(unusual) - F.length(
            F.regexp_replace(unusual, f"{char_class}+", "")
        )

    return _counts_struct(
        n_symbols=count_chars(f"[{SYMBOLS}]"),
        n_capitals=count_chars(r"\p{Lu}"),
        n_non_letters=count_chars(r"[^\p{L}\p{M}]"),
    )


def build_ledger(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """Return the `keep` columns, quality metrics and a `failure_bits` bitmask with one bit per rule in RULES.

    Words are split on ASCII whitespace and blank lines are ignored. Null or empty text has all-zero metrics and
    fails `too_few_words`. Texts are never truncated, values exactly at a threshold pass, and duplicate rows and
    null ids are preserved. Columns outside `keep` are dropped, and metrics replace any `keep` columns with the
    same name.
    """
    text = text_or_empty(text_col)
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_ASCII_WHITESPACE}]")
    )
    non_lowercase_chars = F.regexp_replace(text, f"[a-z{_ASCII_WHITESPACE}]+", "")
    metric_groups = F.struct(
        _let(words, _word_metrics).alias("word_measures"),
        _let(lines, _line_metrics).alias("line_measures"),
        _let(non_lowercase_chars, _character_metrics).alias("character_measures"),
    )
    # Projections and filters are not pushed through a generator, so rules cannot cause metrics to be recomputed.
    metrics_df = docs.select(
        F.struct(*keep).alias("row"), F.inline(F.array(metric_groups))
    )
    metric_cols = [f"{group}.*" for group in metrics_df.columns[1:]]
    passthrough_cols = [
        name
        for name in keep
        if name.lower() not in metrics_df.select(metric_cols).columns
    ]
    metrics_df = metrics_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *metric_cols
    )
    bits = (
        F.when(F.expr(condition), _RULE_BITS[rule]).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )


def write_quality_metrics(metrics_df: DataFrame, path: str) -> DataFrame:
    """Write the metrics to a new directory as Parquet and return a DataFrame that reads them back."""
    metrics_df.write.parquet(path)
    return metrics_df.sparkSession.read.schema(metrics_df.schema).parquet(path)


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `policy_version`, the `kept` flag and a comma-separated list of `failed_rules`."""
    failed_rules = (
        F.when(F.col("failure_bits").bitwiseAND(_RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    )
    policy_cols = {"policy_version": F.lit(policy.version), "kept": policy.keeps()}
    return metrics_df.withColumns(
        {**policy_cols, "failed_rules": F.concat_ws(",", *failed_rules)}
    )


def ablate_rules(
    metrics_df: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Measure the impact of each rule under a policy, grouped by the `by` columns.

    `failing` counts documents that fail the rule. `documents_changed` and `words_changed` are the corpus gain from
    removing an `enforced` rule, or the loss (negative) from adding an unenforced one. `fails_with` is the bitmask of
    all rules that ever fail together with it. Rows are pre-aggregated by `failure_bits`.
    """
    bitmask_counts_df = metrics_df.groupBy(*by, "failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = (
        F.struct(F.lit(rule).alias("rule"), F.lit(bit).cast("long").alias("bit"))
        for rule, bit in _RULE_BITS.items()
    )
    failure_bits = F.col("failure_bits")
    bit = F.col("bit")
    fails_rule = failure_bits.bitwiseAND(bit) != 0
    kept_delta = (failure_bits.bitwiseAND(bit.bitwiseXOR(policy.mask)) == 0).cast(
        "long"
    ) - policy.keeps().cast("long")
    return (
        bitmask_counts_df.select("*", F.inline(F.array(*rules)))
        .groupBy(*by, "rule", (bit.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias("failing"),
            F.sum(kept_delta * F.col("documents")).alias("documents_changed"),
            F.sum(kept_delta * F.col("words")).alias("words_changed"),
            F.bit_or(
                F.when(fails_rule, failure_bits.bitwiseXOR(bit)).otherwise(0)
            ).alias("fails_with"),
        )
    )
