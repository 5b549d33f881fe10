"""Detect licence notices by aligning texts with templates using the patience diff algorithm.

Words that occur exactly once in both a text window and a template are anchors. The longest sequence of anchors in
the same order is kept, and the gaps between them are aligned recursively, since more words are unique within a gap.
Coverage is the fraction of template words that are aligned. The scan is a single pass with no shuffle, and a
bag-of-words prefilter limits alignment to windows that contain enough of a template's words.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comarca.llm.batches import add_arrow_columns, text_or_empty
from comarca.llm.license_templates import TEMPLATES, LicenseTemplate
from comarca.llm.words import HashIndex, TokenizedTexts

MIN_COVERAGE = 0.8
# Maximum length of a notice, including inserted words, as a multiple of its template's length.
_STRETCH = 1.5
# Tolerance in words for a single insertion in a notice, or for spurious matches at either end of it.
_LOOSE_WORDS = 3

_Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[_Pair]) -> list[_Pair]:
    """Return a longest subsequence of `pairs` whose second elements strictly increase, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence[int], template: Sequence[int]) -> list[_Pair]:
    """Return the longest in-order sequence of position pairs for words that are unique in both inputs.

    If no word is unique in both, fall back to the first occurrences of the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared_words = [word for word in template_counts if word in text_counts]
    if not shared_words:
        return []
    positions = {
        word: pos
        for pos, word in enumerate(template)
        if template_counts[word] == text_counts[word] == 1
    }
    if positions:
        return longest_increasing_subsequence(
            [
                (pos, positions[word])
                for pos, word in enumerate(text)
                if word in positions
            ]
        )
    rarest = min(
        shared_words, key=lambda word: text_counts[word] + template_counts[word]
    )
    return [(text.index(rarest), template.index(rarest))]


def align(text: Sequence[int], template: Sequence[int]) -> list[_Pair]:
    """Return the (text position, template position) pairs of aligned words in ascending order."""
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        low, high = gaps.pop()
        gap_anchors = _find_anchors(
            text[low[0] + 1 : high[0]], template[low[1] + 1 : high[1]]
        )
        if anchors := [
            (low[0] + 1 + text_pos, low[1] + 1 + template_pos)
            for text_pos, template_pos in gap_anchors
        ]:
            pairs += anchors
            gaps += (
                (a, b)
                for a, b in pairwise([low, *anchors, high])
                if b[0] - a[0] > 1 and b[1] - a[1] > 1
            )
    return sorted(pairs)


class _Match(NamedTuple):
    aligned: int
    coverage: float
    license: str
    first: int
    last: int


def _supply(
    starts: np.ndarray,
    positions: np.ndarray,
    word_ids: np.ndarray,
    max_counts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Count the words in the window at each of `starts`, capping each word's count at its `max_counts` entry.

    An occurrence counts towards the windows that contain it and start after the earlier occurrence of the same word
    that would put it over the cap.
    """
    order = np.argsort(word_ids, kind="stable")
    grouped_positions = positions[order]
    word_ids = word_ids[order]
    lag_indices = np.arange(len(word_ids)) - max_counts[word_ids]
    exceeds_cap = (lag_indices >= 0) & (
        word_ids.take(lag_indices, mode="clip") == word_ids
    )
    lower_bounds = np.maximum(
        grouped_positions - window_size,
        np.where(exceeds_cap, grouped_positions.take(lag_indices, mode="clip"), -1),
    )
    return np.searchsorted(np.sort(lower_bounds), starts) - np.searchsorted(
        positions, starts
    )


class _CompiledTemplate:
    """A template represented as a sequence of word hashes and as word counts over the shared vocabulary."""

    def __init__(
        self, template: LicenseTemplate, vocabulary: HashIndex, min_coverage: float
    ) -> None:
        words = TokenizedTexts([template.text]).hashes()
        keywords = np.unique(TokenizedTexts([template.marks]).hashes())
        if not len(words):
            raise ValueError(f"A template of {template.license} has no words.")
        self.license = template.license
        self.words = words.tolist()
        self.marks = keywords.tolist()
        self.needed = max(math.ceil(round(min_coverage * len(words), 9)), 1)
        self.reach = int(_STRETCH * len(words))
        self._word_counts, self._mark_counts = (
            np.bincount(vocabulary.find(hashes)[1], minlength=len(vocabulary.members))
            for hashes in (words, keywords)
        )

    def could_be_among(self, is_present: np.ndarray) -> bool:
        """Return whether the vocabulary words flagged in `is_present` could be enough to match this template."""
        return (
            self._mark_counts @ is_present == len(self.marks)
            and self._word_counts @ is_present >= self.needed
        )

    def starts(self, positions: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the `positions` that start a window containing all keywords and enough of the template's words."""
        in_template = self._word_counts[word_ids] > 0
        positions = positions[in_template]
        word_ids = word_ids[in_template]
        ends = positions[self.needed - 1 :]
        starts = positions[: len(ends)][ends - positions[: len(ends)] < self.reach]
        for counts, min_count in (
            (self._mark_counts, len(self.marks)),
            (self._word_counts, self.needed),
        ):
            if len(starts):
                starts = starts[
                    _supply(starts, positions, word_ids, counts, self.reach)
                    >= min_count
                ]
        return starts

    def _settled(self, start: int, pairs: Sequence[_Pair]) -> range:
        """Return the window starts to skip: those well inside an aligned notice, which would only match less of it.

        The notice must reach the minimum coverage without any long insertion, because words beyond such an insertion
        may belong to another notice.
        """
        offsets = [text_pos - template_pos for text_pos, template_pos in pairs]
        split_points = [
            i
            for i, (prev, curr) in enumerate(pairwise(offsets), 1)
            if curr - prev > _LOOSE_WORDS
        ]
        run_start, run_stop = max(
            pairwise([0, *split_points, len(pairs)]), key=lambda run: run[1] - run[0]
        )
        inner_pairs = pairs[run_start:run_stop][_LOOSE_WORDS:-_LOOSE_WORDS]
        is_truncated = (
            offsets[run_stop - 1] + len(self.words) + _LOOSE_WORDS > self.reach
        )
        if is_truncated or not inner_pairs or run_stop - run_start < self.needed:
            return range(0)
        return range(start + inner_pairs[0][0] + 1, start + inner_pairs[-1][0])

    def matches(self, text: np.ndarray, starts: Sequence[int]) -> Iterator[_Match]:
        """Align the windows of `text` at `starts` and yield the matches with enough coverage and all keywords."""
        skip_range = range(0)
        for start in starts:
            if start in skip_range:
                continue
            window = text[start : start + self.reach].tolist()
            pairs = align(window, self.words)
            if len(pairs) >= self.needed and {
                window[text_pos] for text_pos, _ in pairs
            }.issuperset(self.marks):
                first = start + pairs[0][0]
                last = start + pairs[-1][0]
                yield _Match(
                    len(pairs), len(pairs) / len(self.words), self.license, first, last
                )
                if start >= skip_range.stop:
                    skip_range = self._settled(start, pairs)


def _suppress_overlapping_matches(
    matches: Sequence[_Match], length: int
) -> Iterator[_Match]:
    """Yield matches by descending aligned word count, dropping any that are at least half covered by better ones."""
    covered = np.zeros(length, bool)
    for match in sorted(
        matches,
        key=lambda m: (-m.aligned, -m.coverage, m.last - m.first, m.first, m.license),
    ):
        if covered[match.first : match.last + 1].mean() < 0.5:
            covered[match.first : match.last + 1] = True
            yield match


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._vocabulary = HashIndex(
            TokenizedTexts([template.text for template in templates]).hashes()
        )
        self._patterns = [
            _CompiledTemplate(template, self._vocabulary, min_coverage)
            for template in templates
        ]

    def scan(self, texts: pa.Array) -> list[list]:
        tokens = TokenizedTexts(texts.to_pylist())
        hashes = tokens.hashes()
        matches = [[] for _ in texts]
        positions, word_ids = self._vocabulary.find(hashes)
        is_present = np.bincount(word_ids, minlength=len(self._vocabulary.members)) > 0
        for pattern in self._patterns:
            if not pattern.could_be_among(is_present):
                continue
            starts = pattern.starts(positions, word_ids)
            text_indices = tokens.owners(starts)
            for text_idx in set(text_indices.tolist()):
                low, high = tokens.bounds[text_idx : text_idx + 2]
                matches[text_idx] += pattern.matches(
                    hashes[low:high], (starts[text_indices == text_idx] - low).tolist()
                )
        notices = [
            [
                (m.license, m.coverage, *tokens.span(text_idx, m.first, m.last))
                for m in _suppress_overlapping_matches(text_matches, length)
            ]
            for text_idx, (text_matches, length) in enumerate(
                zip(matches, tokens.counts)
            )
        ]
        best_notices = [
            text_notices[0] if text_notices else (None, None)
            for text_notices in notices
        ]
        return [
            [notice[0] for notice in best_notices],
            [notice[1] for notice in best_notices],
            notices,
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    text_col: str = "text",
) -> DataFrame:
    """Add the `license` and `coverage` of the best notice, and all `notices` with start and end in code points.

    Matching ignores case, punctuation and line breaks. The best notice has the most aligned words; ties are broken by
    higher coverage, then shorter span, then earlier position. Every row, including duplicates, is scanned in full and
    independently. Existing columns with the output names are overwritten. Texts without a notice, including null and
    empty texts, get a null `license` and an empty `notices` array.
    """
    notice_type = "struct<license: string, coverage: double, start: int, end: int>"
    schema = f"license string, coverage double, notices array<{notice_type}>"
    return add_arrow_columns(
        docs,
        text_or_empty(text_col),
        _LicenseScanner(templates, min_coverage).scan,
        schema,
    )
