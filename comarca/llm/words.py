"""Vectorized tokenization of text batches into offsets and 64-bit hashes, without a Python object per word.

A word is a case-insensitive sequence of letters, digits and combining marks. Each Chinese or Japanese character
is a separate word. Everything else is a delimiter, including characters above U+FFFF such as emoji.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_CJK_RANGE = (0x3040, 0x9FFF)


def _fold_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


_CASE_FOLD_TABLE = np.array(
    [_fold_code_point(code_point) for code_point in range(2**16)], np.uint16
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finalizer that mixes the high and low bits of 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(_HASH_BASE)
    return (values ^ (values >> np.uint64(29))).view(np.int64)


class TokenizedTexts:
    """The words of `texts`, in order. Text i covers word indices `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        folded = _CASE_FOLD_TABLE.take(code_points, mode="clip")
        is_word_char = folded != 0
        is_non_cjk_word_char = is_word_char & (
            (folded < _CJK_RANGE[0]) | (folded > _CJK_RANGE[1])
        )
        is_boundary = ~(is_non_cjk_word_char[:-1] & is_non_cjk_word_char[1:])
        self._starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self._ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._powers = np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
        self._sums = (self._powers * folded).cumsum()
        self.bounds = np.searchsorted(self._starts, self._origins)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def span(self, text_index: int, first_word: int, last_word: int) -> tuple[int, int]:
        """Return the start and end code point offsets of a word range. Indices and offsets are relative to the text."""
        word_offset = self.bounds[text_index]
        text_start = self._origins[text_index]
        return int(self._starts[word_offset + first_word] - text_start), int(
            self._ends[word_offset + last_word] - text_start
        )

    def hashes(self, stem_length: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first `stem_length` characters.

        The difference of two prefix sums is a polynomial hash multiplied by a position-dependent power of the base.
        That power is divided out.
        """
        ends = (
            self._ends
            if stem_length is None
            else np.minimum(self._ends, self._starts + stem_length)
        )
        shifted = (self._sums[ends - 1] - self._sums[self._starts - 1]) * self._powers[
            -self._starts
        ]
        return mix_bits(shifted * np.uint64(pow(_HASH_BASE, -len(self._powers), 2**64)))

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of `size` words that does not cross a text boundary."""
        word_hashes = self.hashes().view(np.uint64)
        num_ngrams = max(len(word_hashes) - size + 1, 0)
        ngram_hashes = word_hashes[:num_ngrams]
        for offset in range(1, size):
            ngram_hashes = (
                ngram_hashes * np.uint64(_HASH_BASE)
                + word_hashes[offset : offset + num_ngrams]
            )
        is_valid = np.ones(num_ngrams, bool)
        crossing_starts = (self.bounds[:, None] - np.arange(1, size)).ravel()
        is_valid[
            crossing_starts[(crossing_starts >= 0) & (crossing_starts < num_ngrams)]
        ] = False
        return np.flatnonzero(is_valid), ngram_hashes[is_valid].view(np.int64)


class HashIndex:
    """Membership index over a fixed set of hashes. A small bitmap prefilter rejects most non-members in one lookup."""

    _SLOTS = 2**18

    def __init__(self, members: np.ndarray) -> None:
        self.members = np.unique(np.asarray(members, np.int64))
        self._taken = np.zeros(self._SLOTS, bool)
        self._taken[self.members & (self._SLOTS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in `hashes` and their corresponding indices in `members`."""
        candidates = np.flatnonzero(self._taken[hashes & (self._SLOTS - 1)])
        member_indices = np.searchsorted(self.members, hashes[candidates]).clip(
            max=len(self.members) - 1
        )
        is_match = self.members[member_indices] == hashes[candidates]
        return candidates[is_match], member_indices[is_match]
