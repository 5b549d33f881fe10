"""An exact edit-distance join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and near its original offset.
Only strings that share such a segment are compared. See Li et al., "Pass-Join" (2011).
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_within_edit_distance(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    scope: Sequence[str],
    text_col: str,
    candidate_col: str,
    max_edits: int,
) -> DataFrame:
    """Return the distinct text and candidate pairs within each scope whose `edit_distance` is at most `max_edits`."""
    segment_start = f"_length * _piece DIV {max_edits + 1}"
    segment_length = f"_length * (_piece + 1) DIV {max_edits + 1} - {segment_start}"

    segments_df = (
        candidates_df.select(*scope, candidate_col)
        .distinct()
        .selectExpr(
            "*",
            f"length(`{candidate_col}`) AS _length",
            f"explode(sequence(0, {max_edits})) AS _piece",
        )
        .selectExpr(
            "*",
            f"substr(`{candidate_col}`, {segment_start} + 1, {segment_length}) AS _content",
        )
    )
    probes_df = (
        texts_df.select(*scope, text_col)
        .distinct()
        .selectExpr("*", f"inline(array({', '.join(_segment_placements(max_edits))}))")
        .selectExpr("*", f"length(`{text_col}`) - _growth AS _length")
        .filter(f"_length >= 0 AND {segment_start} + _shift >= 0")
        .selectExpr(
            "*",
            f"substr(`{text_col}`, {segment_start} + _shift + 1, {segment_length}) AS _content",
        )
    )
    pairs_df = probes_df.join(segments_df, [*scope, "_length", "_piece", "_content"])
    distances_df = pairs_df.select(
        *scope,
        text_col,
        candidate_col,
        F.levenshtein(text_col, candidate_col, max_edits).alias("edit_distance"),
    )
    return distances_df.filter("edit_distance >= 0").distinct()


def _segment_placements(max_edits: int) -> list[str]:
    """List the placements of an unchanged segment as SQL structs, allowing one edit per segment before or after it."""
    offsets = range(-max_edits, max_edits + 1)
    return [
        f"struct({segment} AS _piece, {shift} AS _shift, {length_diff} AS _growth)"
        for segment, shift, length_diff in product(
            range(max_edits + 1), offsets, offsets
        )
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]
