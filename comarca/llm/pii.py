"""Detection and redaction of personally identifiable information (PII).

Emails, IP addresses, card numbers and international phone numbers in standard formats are always detected by rules.
In addition, high-recall patterns generate overlapping candidate spans, boosted trees score them on format and context,
and per-kind thresholds calibrated on a holdout set filter them. Inference is a single pass with no shuffle.
"""

import dataclasses
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.batches import add_arrow_columns, temp_column_name, text_or_empty
from comarca.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    threshold_for_precision,
)
from comarca.llm.pii_candidates import (
    FEATURE_COUNT,
    PII_KINDS,
    SPANS_TYPE,
    PREFILTER_PATTERN,
    Span,
    certain_spans,
    build_feature_matrix,
    find_candidate_spans,
)

MAX_CANDIDATES = 50_000
TARGET_PRECISION = 0.98
_HOLDOUT_MODULUS = 4
_SCORING_BATCH_SIZE = 4_096


def _iter_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Return (text index, start offset in code points, line) for each line that passes the prefilter."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = lines_by_text.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(lines).to_numpy() + 1
    starts = lengths.cumsum() - lengths
    starts -= starts[lines_by_text.offsets.to_numpy()[text_indices]]
    match_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).to_numpy()
    return zip(
        text_indices[match_indices].tolist(),
        starts[match_indices].tolist(),
        lines.take(match_indices).to_pylist(),
    )


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)


@dataclasses.dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with a score threshold that candidates of each PII kind must exceed."""

    forest: BoostedTrees
    thresholds: dict[str, float]

    def _select(self, line: str, rule_spans: Sequence[Span]) -> Iterator[Span]:
        """Yield accepted candidates by descending score, skipping any fully covered by rule-based or earlier spans."""
        accepted = []
        for spans in batched(find_candidate_spans(line), _SCORING_BATCH_SIZE):
            scores = self.forest.probability(
                build_feature_matrix([(line, span) for span in spans])
            )
            accepted += [
                (-score, span)
                for score, span in zip(scores, spans)
                if score > self.thresholds[span.kind]
            ]
        covered = np.zeros(len(line), bool)
        for span in rule_spans:
            covered[span.start : span.end] = True
        for _, span in sorted(accepted):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                yield span

    def find(self, texts: pa.Array) -> list[list[list[Span]]]:
        """Return two lists: the rule-based spans of each text, and all detected spans of each text."""
        rule_spans = [[] for _ in texts]
        all_spans = [[] for _ in texts]
        for text_idx, offset, line in _iter_candidate_lines(texts):
            rule_matches = list(certain_spans(line))
            rule_spans[text_idx] += (_shift_span(span, offset) for span in rule_matches)
            all_spans[text_idx] += (
                _shift_span(span, offset)
                for span in (*rule_matches, *self._select(line, rule_matches))
            )
        return [
            [sorted(spans, key=Span.order) for spans in spans_by_text]
            for spans_by_text in (rule_spans, all_spans)
        ]


def _extract_candidate_features(texts: pa.Array) -> list[list]:
    candidates = [[] for _ in texts]
    for text_idx, offset, line in _iter_candidate_lines(texts):
        spans = find_candidate_spans(line)
        features = build_feature_matrix([(line, span) for span in spans])
        candidates[text_idx] += (
            (*_shift_span(span, offset), row) for span, row in zip(spans, features)
        )
    return [candidates]


def fit_span_model(
    examples: DataFrame,
    precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_CANDIDATES,
) -> SpanModel:
    """Train on `text` and ground-truth `spans`, using at most `max_candidates` candidates sampled by hash.

    A candidate is positive if it exactly matches a ground-truth span. A quarter of the texts is held out, and each
    kind gets the lowest threshold that reaches `precision` on them. Raises ValueError if no training candidates remain.
    """
    schema = "proposals array<struct<kind: string, start: int, end: int, features: array<float>>>"
    candidates_df = add_arrow_columns(
        examples.select("text", "spans"),
        text_or_empty("text"),
        _extract_candidate_features,
        schema,
    )
    candidates_df = candidates_df.select(
        F.xxhash64("text").alias("order"), "spans", F.inline("proposals")
    )
    label = F.coalesce(
        F.array_contains("spans", F.struct("kind", "start", "end")), F.lit(False)
    ).alias("right")
    sampled_df = candidates_df.orderBy("order", "start", "end", "kind").limit(
        max_candidates
    )
    table = sampled_df.select("order", "kind", label, "features").toArrow()
    text_hashes, kinds, labels = (column.to_numpy() for column in table.columns[:3])
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, FEATURE_COUNT)
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0
    if is_holdout.all():
        raise ValueError("The examples hold nothing that looks like personal data.")
    forest = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    scores, kinds, labels = (
        forest.probability(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    thresholds = (
        threshold_for_precision(scores[kinds == kind], labels[kinds == kind], precision)
        for kind in PII_KINDS
    )
    return SpanModel(forest, dict(zip(PII_KINDS, thresholds)))


def find_spans(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Add `certain_spans` (rule-based) and `spans` (all) as arrays of (kind, start, end), replacing existing columns.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then by kind in PII_KINDS order.
    Rows are scanned independently, without truncation or deduplication. Null or empty text has no spans.
    """
    return add_arrow_columns(
        docs,
        text_or_empty(text_col),
        model.find,
        f"certain_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder such as <EMAIL>, preserving all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Text without spans, including null,
    is unchanged and is not serialized back from the Python worker.
    """

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        _, all_spans = model.find(texts)
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, all_spans)
            ]
        ]

    temp_col = temp_column_name()
    masked_df = add_arrow_columns(
        docs, text_or_empty(text_col), redact_batch, f"{temp_col} string"
    )
    return masked_df.withColumn(text_col, F.coalesce(temp_col, text_col)).drop(temp_col)
