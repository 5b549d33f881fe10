"""URL filtering using explicit rules, falling back to the likelihood ratio of two character language models.

One model is trained on allowed URLs and one on blocked URLs. Each is a variable-order Markov model with Witten-Bell
smoothing, which weights a longer context by how often it was observed. A URL's score is the mean per-character
log-likelihood ratio, and Platt scaling converts it to a probability.

URLs are hashed into two folds, and each is scored by the models of the other fold. Every example is therefore used
for both training and calibration, but is never scored by a model trained on it. The models are Spark DataFrames.

URLs matched by rules are a biased sample: if a rule blocks one directory of a site and no rule allows another, the
models learn to block the whole site. A list of unwanted words avoids this by weakly labelling URLs from all sites.
"""

import dataclasses
import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comarca.llm.batches import text_or_empty
from comarca.llm.joins import skew_aware_join
from comarca.llm.ordinal import minimise_lbfgs, sigmoid
from comarca.runtime import checkpoint

CONTEXT_CHARACTERS = 4
BLOCK_THRESHOLD = 0.9
# Words that are typical of the host names of gambling, adult, drug-selling, advertising and piracy sites.
UNWANTED_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "spam"),
    *("keygen", "torrent", "warez"),
)
# The model alphabet is printable ASCII, the escape byte for any other character, and start and end markers.
_START, _END, _OTHER = "\x02", "\x03", "\x1b"
_ALPHABET_SIZE = 97
_MODEL_NAMES = [
    f"{verdict}_{fold}" for verdict in ("allow", "block") for fold in (0, 1)
]
# For calibration, scores are clipped to this magnitude and grouped into bins of width 0.01.
_MAX_SCORE = 50.0


@dataclasses.dataclass(frozen=True)
class UrlRule:
    """An 'allow' or 'block' rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate that is true when the rule matches a row's `host` and `path`."""
        return F.concat(F.lit("."), "host").endswith(f".{self.host}") & F.col(
            "path"
        ).startswith(self.path)


def _match_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    url_parts = {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    null_string = F.lit(None).cast("string")
    return urls.withColumns(url_parts).withColumns(
        {
            "rule": F.coalesce(
                *(F.when(rule.fits(), str(rule)) for rule in sorted_rules), null_string
            ),
            "label": F.coalesce(
                *(F.when(rule.fits(), rule.verdict) for rule in sorted_rules), "label"
            ),
        }
    )


def _training_label(unwanted_words: Sequence[str]) -> Column:
    """Return the URL's training label, or null if it is not a training example."""
    if not unwanted_words:
        return F.col("label")
    has_unwanted_word = F.arrays_overlap(
        F.split("host", r"\P{L}+"), F.lit([word.lower() for word in unwanted_words])
    )
    weak_label = F.when(has_unwanted_word, "block").when(
        ~F.col("label").eqNullSafe("block"), "allow"
    )
    return F.coalesce(F.when(F.col("rule").isNull(), F.col("label")), weak_label)


def _explode_char_ngrams(urls: DataFrame, context_length: int) -> DataFrame:
    """Return one row per URL character and end marker, where `gram` is the preceding context plus that character."""
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower("url"), "^[a-z]+://", ""), "[^ -~]", _OTHER
    )
    # Spark indexes binary in constant time but scans strings from the start. Every character is one byte here.
    padded = urls.withColumn(
        "text",
        F.concat(F.lit(_START * context_length), normalized, F.lit(_END)).cast(
            "binary"
        ),
    )
    positions = padded.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("text") - context_length))
    )
    ngram = F.substring("text", "place", context_length + 1).cast("string")
    return positions.select("url_id", "fold", "example", ngram.alias("gram"))


def _compute_log_likelihood_ratios(ngrams: DataFrame, context_length: int) -> DataFrame:
    """Return each n-gram's occurrence count (`uses`) and, per fold, log P(gram | block) - log P(gram | allow)."""
    model_name = F.concat_ws("_", "example", "fold")
    count_exprs = (
        F.count_if(model_name == model).alias(model) for model in _MODEL_NAMES
    )
    ngram_counts = checkpoint(
        ngrams.groupBy("gram").agg(F.count("*").alias("uses"), *count_exprs)
    )
    suffixes = F.explode(
        F.array(
            *(F.right("gram", F.lit(size + 1)) for size in range(context_length + 1))
        )
    ).alias("ending")
    suffix_counts = ngram_counts.select(suffixes, "uses", *_MODEL_NAMES).groupBy(
        "ending"
    )
    suffix_counts = suffix_counts.agg(
        *(F.sum(name).alias(name) for name in ("uses", *_MODEL_NAMES))
    )

    # Window partitions stay small: a context has at most one row per character in the alphabet.
    context_window = Window.partitionBy(F.expr("left(ending, length(ending) - 1)"))
    smoothing_cols = []
    for model in _MODEL_NAMES:
        distinct_chars = F.count_if(F.col(model) > 0).over(context_window)
        denominator = F.sum(model).over(context_window) + distinct_chars
        discounted_prob = F.try_divide(model, denominator)
        backoff_weight = F.try_divide(distinct_chars, denominator)
        smoothing_cols.append(
            F.array(
                F.coalesce(discounted_prob, F.lit(0.0)),
                F.coalesce(backoff_weight, F.lit(1.0)),
            ).alias(model)
        )
    smoothed = checkpoint(suffix_counts.select("ending", "uses", *smoothing_cols))

    backoff_chains = skew_aware_join(
        ngram_counts.select("gram", F.col("uses").alias("total"), suffixes),
        smoothed,
        "ending",
        "uses",
    )
    backoff_chains = backoff_chains.groupBy("gram", "total")
    backoff_chains = backoff_chains.agg(
        F.sort_array(F.collect_list(F.struct(F.length("ending"), *_MODEL_NAMES))).alias(
            "steps"
        )
    )

    def likelihood(model: str) -> Column:
        return F.aggregate(
            f"steps.{model}",
            F.lit(1 / _ALPHABET_SIZE),
            lambda acc, step: step[0] + step[1] * acc,
        )

    ratios = (
        F.log(likelihood(f"block_{fold}") / likelihood(f"allow_{fold}"))
        for fold in (0, 1)
    )
    return checkpoint(
        backoff_chains.select(
            "gram", F.col("total").alias("uses"), F.array(*ratios).alias("ratios")
        )
    )


def _fit_platt_scaling(scores: DataFrame) -> Column:
    """Fit Platt scaling on `score` and return the block probability, or 0.5 if either class has no examples."""
    score_bin = F.round(
        F.greatest(F.lit(-_MAX_SCORE), F.least(F.lit(_MAX_SCORE), "score")), 2
    ).alias("step")
    count_exprs = (
        F.count_if(F.col("example") == verdict).alias(verdict)
        for verdict in ("allow", "block")
    )
    histogram = (
        scores.dropna(subset="example")
        .groupBy(score_bin)
        .agg(*count_exprs)
        .toArrow()
        .sort_by("step")
    )
    bins, allowed, blocked = (column.to_numpy() for column in histogram.columns)
    if not (allowed.any() and blocked.any()):
        return F.lit(0.5)
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * bins + params[1]
        errors = (allowed + blocked) * sigmoid(logits) - targets
        return (allowed + blocked) @ np.logaddexp(
            0, logits
        ) - targets @ logits, np.array([errors @ bins, errors.sum()])

    slope, intercept = minimise_lbfgs(loss_and_gradient, np.zeros(2)).tolist()
    return 1 / (1 + F.exp(-slope * F.col("score") - intercept))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    label_col: str | None = None,
    threshold: float = BLOCK_THRESHOLD,
    context_length: int = CONTEXT_CHARACTERS,
    url_col: str = "url",
    unwanted_words: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns `host`, `path`, `rule`, `verdict`, `score` and `block_probability`.

    The longest matching rule takes precedence, with ties going to 'block'. If no rule matches, `label_col` is used
    when it is 'allow' or 'block'. The models are trained on the distinct URLs labelled this way, and the remaining
    URLs are blocked if their probability exceeds `threshold`. If either class has no examples, the probability is 0.5.

    With `unwanted_words`, the models are trained on the labels and these words instead. A URL whose host contains
    such a word is a 'block' example, and any other is an 'allow' example unless a rule blocks it. The words only
    affect training and never set a verdict directly.

    A null URL is treated as empty. Null URLs and URLs without '://' have an empty host and path. URLs are never
    truncated. Rows with the same URL get the same verdict, which is 'block' if their labels conflict.
    """
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    label = F.when(label.isin("allow", "block"), label).alias("label")
    url_id = F.unhex(F.md5(text_or_empty(url_col))).alias("url_id")
    urls = pages.select(url_id, text_or_empty(url_col).alias("url"), label).groupBy(
        "url_id", "url"
    )
    urls = urls.agg(F.max("label").alias("label"), F.count("*").alias("pages"))
    training_cols = {
        "example": _training_label(unwanted_words),
        "fold": F.pmod(F.hash("url"), F.lit(2)),
    }
    urls = checkpoint(_match_rules(urls, rules).withColumns(training_cols))

    ngrams = _explode_char_ngrams(urls, context_length)
    scored_ngrams = skew_aware_join(
        ngrams, _compute_log_likelihood_ratios(ngrams, context_length), "gram", "uses"
    )
    # Decimal addition is exact, so the score does not depend on row order.
    ratio = F.col("ratios")[1 - F.col("fold")].cast("decimal(8, 5)")
    scores = scored_ngrams.groupBy("url_id").agg(
        F.avg(ratio).cast("double").alias("score")
    )
    scores = checkpoint(
        scores.join(urls.select("url_id", "label", "example", "pages"), "url_id")
    )

    packed = pages.select(
        F.struct("*").alias("row"), url_id, text_or_empty(url_col).alias("url")
    )
    scored_pages = _match_rules(
        skew_aware_join(packed, scores, "url_id", "pages"), rules
    )
    scored_pages = scored_pages.withColumn(
        "block_probability", _fit_platt_scaling(scores)
    )
    verdict = F.coalesce(
        "label",
        F.when(F.col("block_probability") > threshold, "block").otherwise("allow"),
    )
    added_cols = ("host", "path", "rule", "verdict", "score", "block_probability")
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    )
    return scored_pages.withColumn("verdict", verdict).select(
        *passthrough_cols, *added_cols
    )
