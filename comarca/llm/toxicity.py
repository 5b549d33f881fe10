"""Toxicity severity scoring using ordinal regression on word and stem frequencies.

Feature selection runs in Spark and picks the terms most associated with the toxic examples. The regression is
fitted on those terms, and scoring is a single pass over the corpus with no shuffle.
"""

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.batches import add_arrow_columns, text_or_empty
from comarca.llm.joins import sample_distinct_keys
from comarca.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from comarca.llm.words import HashIndex, TokenizedTexts
from comarca.runtime import checkpoint

MAX_EXAMPLES = 30_000
MAX_TERMS = 4_096
REJECT_THRESHOLD = 0.5
_STEM_LENGTHS = (5, 7)
# Term frequencies are per 100 words, log-scaled. This is added to the word count so one word cannot dominate a text.
_PRIOR_WORDS = 100
# Feature selection thresholds: chi-square statistic (p = 0.001) and lift (rate in toxic texts / rate in clean texts).
_MIN_CHI_SQUARE = 10.83
_MIN_LIFT = 4
_L2_PENALTY = 1.0


def _iter_term_hashes(tokens: TokenizedTexts) -> Iterator[np.ndarray]:
    yield tokens.hashes()
    for stem_length in _STEM_LENGTHS:
        yield tokens.hashes(stem_length) + stem_length


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """The selected terms and their log lifts, which scale the term frequencies."""

    terms: HashIndex
    scales: np.ndarray

    def features(self, texts: Sequence[str]) -> SparseRows:
        """Return a sparse feature matrix with one row per text and entries in row-major order."""
        tokens = TokenizedTexts(texts)
        num_terms = len(self.scales)
        matches = (self.terms.find(hashes) for hashes in _iter_term_hashes(tokens))
        flat_indices = np.concatenate(
            [
                tokens.owners(positions) * num_terms + terms
                for positions, terms in matches
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, num_terms)
        log_frequencies = np.log1p(100 * counts / (tokens.counts[rows] + _PRIOR_WORDS))
        return SparseRows(
            rows,
            columns,
            log_frequencies * self.scales[columns],
            (len(texts), num_terms),
        )


@dataclasses.dataclass(frozen=True)
class SeverityModel:
    """A fitted model: a vocabulary of at most `max_terms` terms, plus the regression weights and thresholds."""

    vocabulary: Vocabulary
    regression: OrdinalModel


def sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return `text` and `grade` for at most `max_examples` labelled documents, sampled by a hash of `doc_id`.

    Null or negative labels and null ids are ignored. Duplicate ids resolve to the highest label and the
    lexicographically greatest text.
    """
    grade = F.col(label_col).cast("int")
    valid_labels = labels.filter(grade >= 0).dropna(subset="doc_id")
    sampled = valid_labels.join(
        F.broadcast(sample_distinct_keys(valid_labels, "doc_id", max_examples)),
        "doc_id",
    )
    sampled = sampled.groupBy("doc_id").agg(F.max(grade).alias("grade"))
    examples = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def _extract_distinct_terms(texts: pa.Array) -> list[Sequence]:
    tokens = TokenizedTexts(texts.to_pylist())
    terms_by_text = np.split(
        np.stack(list(_iter_term_hashes(tokens)), axis=1), tokens.bounds[1:-1]
    )
    return [[np.unique_counts(terms).values for terms in terms_by_text]]


def _select_vocabulary(examples: DataFrame, max_terms: int) -> Vocabulary:
    is_toxic = F.col("grade") > 0
    counts = [
        F.count_if(is_toxic).cast("double").alias("toxic"),
        F.count_if(~is_toxic).cast("double").alias("clean"),
    ]
    n_toxic, n_clean = examples.agg(*counts).first()
    terms = add_arrow_columns(
        examples, F.col("text"), _extract_distinct_terms, "terms array<long>"
    )
    doc_frequencies = (
        terms.select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*counts)
    )
    in_toxic = F.col("toxic")
    in_clean = F.col("clean")
    total = n_toxic + n_clean
    denominator = (
        n_toxic * n_clean * (in_toxic + in_clean) * (total - in_toxic - in_clean)
    )
    chi_square = F.try_divide(
        total * (in_toxic * n_clean - in_clean * n_toxic) ** 2, denominator
    )
    smoothing = 1 / (min(n_toxic, n_clean) + 1)
    lift = (in_toxic / (n_toxic + 1) + smoothing) / (
        in_clean / (n_clean + 1) + smoothing
    )
    candidates = doc_frequencies.filter(
        (chi_square >= _MIN_CHI_SQUARE) & (lift >= _MIN_LIFT)
    )
    top_terms = (
        candidates.orderBy(chi_square.desc(), "term")
        .limit(max_terms)
        .select("term", F.log(lift).alias("scale"))
    )
    selected = top_terms.toArrow().sort_by("term")
    return Vocabulary(
        HashIndex(selected["term"].to_numpy()), selected["scale"].to_numpy()
    )


def _collect_features(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[SparseRows, np.ndarray]:
    def compute_features(texts: pa.Array) -> list[pa.Array]:
        features = vocabulary.features(texts.to_pylist())
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (features.columns, features.values)
        ]

    featurized = add_arrow_columns(
        examples,
        F.col("text"),
        compute_features,
        "terms array<long>, rates array<double>",
    )
    table = featurized.select(
        "grade", "terms", "rates", F.xxhash64("text", "grade").alias("order")
    ).toArrow()
    grades, terms, rates = (
        column.combine_chunks() for column in table.sort_by("order").columns[:3]
    )
    coo_arrays = (
        terms.value_parent_indices().to_numpy(),
        terms.flatten().to_numpy(),
        rates.flatten().to_numpy(),
    )
    return (
        SparseRows(*coo_arrays, (len(table), len(vocabulary.scales))),
        grades.to_numpy(),
    )


def _grade_by_density(
    features: SparseRows, is_toxic: np.ndarray, toxic_grades: int
) -> np.ndarray:
    density = features.times(np.ones(features.shape[1]))
    bin_edges = (
        np.quantile(density[is_toxic], np.arange(1, toxic_grades) / toxic_grades)
        if is_toxic.any()
        else []
    )
    return is_toxic * (1 + np.searchsorted(bin_edges, density))


def fit_severity(
    examples: DataFrame, toxic_grades: int | None = None, max_terms: int = MAX_TERMS
) -> SeverityModel:
    """Fit a model on the bounded output of `sample_examples`, where grade 0 is clean and higher is more severe.

    For binary labels, set `toxic_grades` to split the toxic examples into that many quantile bins by the density
    of selected terms. If there are no toxic examples, every text scores zero.
    """
    examples = checkpoint(examples.select(text_or_empty("text").alias("text"), "grade"))
    vocabulary = _select_vocabulary(examples, max_terms)
    features, grades = _collect_features(examples, vocabulary)
    if toxic_grades:
        grades = _grade_by_density(features, grades > 0, toxic_grades)
    return SeverityModel(vocabulary, fit_ordinal(features, grades, _L2_PENALTY))


def score_severity(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = REJECT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add `severity` (expected grade), `grade` (median grade), `toxic_probability` and the `toxic` flag.

    Every row, including duplicates, is scored independently on its full text. Existing columns with these names are
    replaced. A null text is treated as empty and scores like any text without toxic terms. A probability equal to
    `threshold` is not flagged.
    """

    def compute_scores(texts: pa.Array) -> list[np.ndarray]:
        exceedance = model.regression.exceedance(
            model.vocabulary.features(texts.to_pylist())
        )
        probability = exceedance[:, :1].sum(axis=1)
        return [
            exceedance.sum(axis=1),
            (exceedance > 0.5).sum(axis=1),
            probability,
            probability > threshold,
        ]

    schema = "severity double, grade int, toxic_probability double, toxic boolean"
    return add_arrow_columns(docs, text_or_empty(text_col), compute_scores, schema)


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = REJECT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `score_severity` flags as toxic, leaving the input columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return score_severity(packed, model, threshold).filter("NOT toxic").select("row.*")
