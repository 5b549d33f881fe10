"""Vectorized formatting of conversations as training text with a loss mask.

Each turn has five segments: its role, its text and three markers. Segment lengths give cumulative offsets, and each
segment type is scattered into one preallocated Arrow buffer with a single assignment, without creating Python strings.
"""

import dataclasses
import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comarca.llm.batches import (
    limit_arrow_batch_size,
    group_start_mask,
    text_or_empty,
    rebatch_by_group,
)
from comarca.llm.joins import split_by_keys

TURNS_PER_SECTION = 1_024
PART_BYTES = 2**22
_ASSEMBLY_BATCH_BYTES = 2**20
_PART_KEYS = ("conv_id", "section", "part")
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `begin`, role, `body`, text, `end`. Text from `trained_roles` counts toward the loss.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first character of any
    marker. Markers therefore appear in the output only where the template inserted them.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.marks}
        remaining_chars = "".join(marker[1:] for marker in self.marks)
        has_prefix_conflict = sum(
            marker.startswith(other) for marker in self.marks for other in self.marks
        ) > len(self.marks)
        if (
            has_prefix_conflict
            or min(map(len, self.marks)) < 2
            or "\\" in "".join(self.marks)
            or first_chars & set(remaining_chars)
        ):
            raise ValueError(
                "Marks must differ, have no backslash, and open with a character that none has later on."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The begin, body and end markers."""
        return self.begin, self.body, self.end

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers in the text."""
        for literal, escaped in [
            ("\\", "\\\\"),
            *((marker, f"{marker[0]}\\{marker[1:]}") for marker in self.marks),
        ]:
            text = F.replace(text, F.lit(literal), F.lit(escaped))
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into the original (role, text) pair of each turn."""
        turns = re.findall("(?s)" + "(.*?)".join(map(re.escape, self.marks)), formatted)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def _encode_column_segment(
    values: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and each value's length in bytes and in code points."""
    values = values.cast(pa.large_string())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
        np.diff(offsets),
        pc.utf8_length(values).to_numpy(),
    )


def _encode_marker_segment(
    marker: str, num_turns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(marker.encode(), np.uint8)
    return (
        np.tile(data, num_turns),
        np.full(num_turns, len(data)),
        np.full(num_turns, len(marker)),
    )


def _starts(lengths: Sequence[np.ndarray]) -> np.ndarray:
    """Return each segment's start offset in the output, indexed by turn and segment type."""
    length_matrix = np.stack(lengths, axis=1)
    return length_matrix.cumsum().reshape(length_matrix.shape) - length_matrix


def _assemble_batch(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    begin, body, end = (
        _encode_marker_segment(marker, len(turns)) for marker in template.marks
    )
    segments, byte_lengths, char_lengths = zip(
        begin,
        _encode_column_segment(turns["role"]),
        body,
        _encode_column_segment(turns["text"]),
        end,
    )
    byte_starts = _starts(byte_lengths)
    char_starts = _starts(char_lengths)
    buffer = pa.allocate_buffer(sum(map(len, segments)))
    output = np.frombuffer(buffer, np.uint8)
    for segment, lengths, dest_offsets in zip(segments, byte_lengths, byte_starts.T):
        output[
            np.arange(len(segment))
            + np.repeat(dest_offsets - (lengths.cumsum() - lengths), lengths)
        ] = segment

    is_part_start = group_start_mask(turns, _PART_KEYS)
    part_starts = np.flatnonzero(is_part_start)
    part_bounds = np.append(part_starts, len(turns))
    offsets = pa.py_buffer(np.append(byte_starts[part_starts, 0], len(output)))
    formatted = pa.LargeStringArray.from_buffers(
        len(part_starts), offsets, buffer
    ).cast(pa.string())
    trained_indices = np.flatnonzero(turns["trained"])
    spans = (
        char_starts[:, 3:] - char_starts[part_starts, :1][is_part_start.cumsum() - 1]
    )[trained_indices]
    spans = pa.StructArray.from_arrays(list(spans.T), ["start", "end"])
    spans = pa.ListArray.from_arrays(
        np.searchsorted(trained_indices, part_bounds).astype(np.int32), spans
    )
    key_columns = turns.select(_PART_KEYS).take(part_starts).columns
    return pa.record_batch(
        [*key_columns, np.diff(part_bounds), formatted, spans],
        [*_PART_KEYS, "n_turns", "formatted", "loss_spans"],
    )


def _split_into_batches(turns: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch at part boundaries to limit memory, since the scatter indices are eight times the size of the text."""
    sizes = pc.binary_length(turns["text"]).to_numpy().astype(np.int64)
    part_starts = np.flatnonzero(group_start_mask(turns, _PART_KEYS))
    batch_starts = part_starts[
        np.diff(
            (sizes.cumsum() - sizes)[part_starts] // _ASSEMBLY_BATCH_BYTES, prepend=-1
        )
        > 0
    ].tolist()
    return (
        turns[start:stop]
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(turns)])
    )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = TURNS_PER_SECTION,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to `formatted` text with `n_turns` and `loss_spans`.

    Spans are end-exclusive code point offsets. A typical conversation produces one row. So that long conversations
    need not fit in a single task, each `section` of `section_turns` turn numbers is formatted independently and
    starts a new `part` after `part_bytes`. Concatenating sections and parts in ascending order gives the full
    conversation. Turns are never split.

    A null role or text is treated as empty. Null turn numbers sort last, and turns with duplicate numbers are all
    kept, ordered by role and text. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    limit_arrow_batch_size(turns_df.sparkSession)
    role = text_or_empty("role")
    text = text_or_empty("text")
    turn = F.col("turn").cast("long")
    section = F.coalesce(F.floor(turn / section_turns), F.lit(2**63 - 1)).alias(
        "section"
    )
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        section,
        turn,
        role.alias("role"),
        text.alias("text"),
    )
    sort_cols = ("turn", "role", "text")
    turn_bytes = (
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + len("".join(template.marks))
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "section")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_part_df = normalized_df.withColumn(
        "part",
        F.floor((F.sum(turn_bytes).over(cumulative_window) - turn_bytes) / part_bytes),
    )
    escaped_df = with_part_df.sortWithinPartitions(
        "conv_id", "section", *sort_cols
    ).select(
        *_PART_KEYS,
        F.col("role").isin(*template.trained_roles).alias("trained"),
        *(template.escape(F.col(name)).alias(name) for name in ("role", "text")),
    )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _PART_KEYS):
            yield from (
                _assemble_batch(sub_batch, template)
                for sub_batch in _split_into_batches(batch)
            )

    spans_type = "array<struct<start: long, end: long>>"
    output_schema = f"conv_id long, section long, part long, n_turns long, formatted string, loss_spans {spans_type}"
    return escaped_df.mapInArrow(format_partition, output_schema)


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_sorted_parts(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute per-conversation digests. Each conversation's parts must be contiguous and sorted within one partition."""
    limit_arrow_batch_size(formatted_df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, conv_parts, template)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, 10_000):
            yield pa.record_batch([list(column) for column in zip(*rows)], arrow_schema)

    return formatted_df.mapInArrow(digest_partition, _DIGEST_SCHEMA)


def digest_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` into counts and digests for validation against the source.

    Returns one row per conversation with `n_turns`; `turns_sha256` over each role and text, both newline-terminated;
    `loss_chars` and `loss_sha256` over the unescaped text in the loss spans; and `formatted_chars`. Hashing is
    sequential, so a conversation's parts are streamed through a single task, one at a time.
    """
    return _digest_sorted_parts(
        formatted_df.repartition("conv_id").sortWithinPartitions(*_PART_KEYS), template
    )


def audit_round_trip(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations and digest the result, as in `digest_formatted_conversations`.

    Conversations that fit in the first section are shuffled only once.
    """
    overflow_ids_df = (
        turns_df.where(
            f"turn IS NULL OR turn NOT BETWEEN 0 AND {TURNS_PER_SECTION - 1}"
        )
        .select("conv_id")
        .distinct()
    )
    overflow_df, first_section_df = split_by_keys(
        turns_df, F.col("conv_id"), overflow_ids_df
    )
    digests_df = _digest_sorted_parts(
        format_conversations(first_section_df, template), template
    )
    return digests_df.union(
        digest_formatted_conversations(
            format_conversations(overflow_df, template), template
        )
    )
