"""Fuzzy hashing of 23-bit words with the binary Golay code.

The Golay code is a perfect code: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. Two
words within Hamming distance 2 have a common neighbour, so their neighbourhoods decode to overlapping codeword sets.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks from a word's index bits to those of each nearby codeword, padded with -1."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    error_by_syndrome = np.zeros(2**_CHECK_BITS, np.int64)
    error_by_syndrome[_compute_syndromes(np.array(patterns))] = patterns
    bit_flips = np.array(patterns[: WORD_BITS + 1])
    table = np.full((len(error_by_syndrome), _MAX_CODEWORDS), -1, np.int16)
    neighbour_syndromes = np.arange(len(error_by_syndrome))[
        :, None
    ] ^ _compute_syndromes(bit_flips)
    for row, masks in zip(
        table,
        ((bit_flips ^ error_by_syndrome[neighbour_syndromes]) >> _CHECK_BITS).tolist(),
    ):
        distinct_masks = sorted(set(masks))
        row[: len(distinct_masks)] = distinct_masks
    return table


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each word and its 23 single-bit neighbours.

    Return parallel arrays of input positions and codeword indices, with either one or six entries per word.
    """
    masks = _CORRECTION_TABLE[_compute_syndromes(words)]
    positions, columns = np.nonzero(masks >= 0)
    return positions, (words[positions] >> _CHECK_BITS) ^ masks[positions, columns]
