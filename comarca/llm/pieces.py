"""SentencePiece encoding and decoding for BPE models with byte fallback, using dynamic programming over prefixes.

A piece sequence is a valid BPE encoding if and only if every adjacent pair is compatible: encoding their
concatenated text yields the same two pieces. Each prefix therefore has exactly one last piece, the one that ends
there and is compatible with the preceding last piece. An Aho-Corasick automaton lists the pieces ending at each
position, the DP table stores the compatible one, and token ids are recovered by backtracking.

Texts are first split into words between any two bytes that are never adjacent in a piece. Word encodings are cached.
"""

import hashlib
import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.llm.batches import add_arrow_columns, text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_ID_BYTES = 4
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Per-task limits: the size of the pair compatibility and word caches, and the longest word that is cached.
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 32

# Intermediate merge state of a piece: (first symbol, last symbol, score of the next merge).
_MergeStage = tuple[str, str, float]


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(_ID_BYTES, "little")


def _compute_merge_stages(
    piece: str, scores: dict[str, float]
) -> list[_MergeStage] | None:
    """Return the merge stages that build a piece from its characters, or None if BPE can never produce it."""
    symbols, stages = list(piece), []
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        if (best_score := max(merge_scores)) == -math.inf:
            return None
        stages.append((symbols[0], symbols[-1], best_score))
        pos = merge_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*stages, (piece, piece, -math.inf)]


def _build_split_table(pieces: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table, indexed by 16-bit byte pair, that is True where no piece or character spans the pair."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left_byte, right_byte in {pair for piece in pieces for pair in pairwise(piece)}:
        can_split[left_byte, right_byte] = False
    return can_split.ravel()


class _Piece(dict[bytes, bool]):
    """A vocabulary piece. The dict caches whether it can follow another piece, keyed by that piece's packed id."""

    __slots__ = ("length", "packed", "stages")

    def __init__(self, length: int, packed: bytes, stages: list[_MergeStage]) -> None:
        super().__init__()
        self.length = length
        self.packed = packed
        self.stages = stages


class _WordEncodingCache(dict[str, bytes]):
    """Lazily populated cache mapping each word to its packed token ids."""

    def __init__(
        self, ids: dict[str, int], scores: dict[str, float], byte_ids: Sequence[int]
    ) -> None:
        super().__init__()
        self._scores, self._verdict_count = scores, 0
        self._byte_ids = [_pack_token_id(token_id) for token_id in byte_ids]
        self._automaton = ahocorasick.Automaton()
        for text, token_id in ids.items():
            if stages := _compute_merge_stages(text, scores):
                self._automaton.add_word(
                    text, _Piece(len(text), _pack_token_id(token_id), stages)
                )
        self._automaton.make_automaton()

    def _compatible(self, left: _Piece, right: _Piece) -> bool:
        """Replay both pieces' merges, highest score then leftmost first, and check that no cross-boundary merge wins."""
        left_stages = iter(left.stages)
        right_stages = iter(right.stages)
        get_score = self._scores.get
        (_, tail, left_score), (head, _, right_score) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_score = get_score(tail + head)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if right_score > left_score:
                head, _, right_score = next(right_stages)
            elif left_score > -math.inf:
                _, tail, left_score = next(left_stages)
            else:
                return True

    def _test_pair(self, left: _Piece, right: _Piece) -> bool:
        self._verdict_count += 1
        if self._verdict_count % _MAX_CACHE_ENTRIES == 0:
            for piece in self._automaton.values():
                piece.clear()
        return right.setdefault(left.packed, self._compatible(left, right))

    def _last_pieces(self, word: str) -> list[_Piece | None]:
        """Return the last piece of the prefix ending at each position; None at index -1 and for unknown characters."""
        last_pieces = [None] * (len(word) + 1)
        for end, piece in self._automaton.iter(word):
            if last_pieces[end] is None:
                prev_piece = last_pieces[end - piece.length]
                is_compatible = prev_piece is None or piece.get(prev_piece.packed)
                if is_compatible or (
                    is_compatible is None and self._test_pair(prev_piece, piece)
                ):
                    last_pieces[end] = piece
        return last_pieces

    def __missing__(self, word: str) -> bytes:
        last_pieces, reversed_ids, end = self._last_pieces(word), [], len(word) - 1
        while end >= 0:
            if (piece := last_pieces[end]) is None:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
            else:
                reversed_ids.append(piece.packed)
                end -= piece.length
        ids = b"".join(reversed_ids[::-1])
        if len(word) <= _MAX_CACHED_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[word] = ids
        return ids


class PieceModel:
    """Tokenizer loaded from a SentencePiece model file, by default DEFAULT_MODEL in the TOKENIZER_DIR directory.

    The file is read on the driver and need not exist on executors. Unigram models and models that normalise
    their input or lack byte fallback are rejected.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        token_ids = range(processor.vocab_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        regular_ids = [
            token_id
            for token_id in token_ids
            if not any(check(token_id) for check in special_checks)
        ]
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        self._ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in regular_ids
        }
        self._scores = {
            piece: processor.get_score(token_id)
            for piece, token_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if errors := list(self._faults(processor)):
            raise ValueError(f"{path} is not supported: {'; '.join(errors)}.")
        surfaces = {token_id: piece.encode() for piece, token_id in self._ids.items()}
        self._cuts = _build_split_table(surfaces.values())
        self._opens_word = np.array(
            [surfaces.get(token_id, b"").startswith(b" ") for token_id in token_ids]
        )
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in token_ids], pa.large_binary()
        )
        self._sizes = pc.binary_length(self._surfaces).to_numpy()

    def _faults(self, processor: sentencepiece.SentencePieceProcessor) -> Iterator[str]:
        probe = " Ａﬁ\té  "
        if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
            yield "it normalises text or adds no leading space"
        if not all(map(processor.is_byte, self._byte_ids)):
            yield "it has no byte fallback"
        if not all(score.is_integer() for score in self._scores.values()):
            yield "its scores are no merge ranks"
        if not self._ids.keys() >= set("".join(self._ids)):
            yield "some pieces hold characters that are no pieces"

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_tables"}

    @cached_property
    def _tables(self) -> _WordEncodingCache:
        return _WordEncodingCache(self._ids, self._scores, self._byte_ids)

    def _words(self, texts: Sequence[str]) -> pa.ListArray:
        padded = [
            f" {text}".replace(_SPACE_MARKER, " ").encode() if text else b""
            for text in texts
        ]
        data = np.frombuffer(b"".join(padded), np.uint8)
        text_offsets = np.cumsum([0, *map(len, padded)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets).astype(np.int32),
            words.dictionary_encode(),
        )

    def encode(self, texts: Sequence[str], framed: bool = True) -> pa.ListArray:
        """Encode each text as token ids, adding BOS and EOS ids if `framed` is set."""
        bos, eos = (
            (_pack_token_id(self.begin_id), _pack_token_id(self.end_id))
            if framed
            else (b"", b"")
        )
        words = self._words(texts)
        unique_words = words.values.dictionary.to_numpy(zero_copy_only=False)
        word_encodings = pa.array(
            list(map(self._tables.__getitem__, unique_words)), pa.binary()
        )
        packed = pa.ListArray.from_arrays(
            words.offsets, word_encodings.take(words.values.indices)
        )
        rows = [bos + ids + eos for ids in pc.binary_join(packed, b"").to_pylist()]
        offsets = np.cumsum([0, *map(len, rows)]) // _ID_BYTES
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(rows), "<i4")
        )

    def decode(self, rows: pa.ListArray) -> list[str]:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        ids = rows.flatten().to_numpy()
        offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = []
        for data, row_ids in zip(joined, np.split(ids, offsets[1:-1])):
            sizes = self._sizes[row_ids]
            # A control token ends a UTF-8 sequence, even if the bytes around it would form a valid character.
            boundaries = [0, *sizes.cumsum()[sizes == 0].tolist(), len(data)]
            text = "".join(
                _decode_utf8(data[start:stop]) for start, stop in pairwise(boundaries)
            )
            texts.append(
                text[1:]
                if text and self._opens_word[row_ids[(sizes > 0).argmax()]]
                else text
            )
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def encode(
    docs: DataFrame, model: PieceModel, framed: bool = True, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text and add `ids` and `n_tokens`, replacing existing columns with those names.

    Rows are encoded independently, without truncation or deduplication. Null text is treated as empty and yields
    only the BOS and EOS ids. Ties between merge scores go to the leftmost merge.
    """
    encoded_df = add_arrow_columns(
        docs,
        text_or_empty(text_col),
        lambda texts: [model.encode(texts.to_pylist(), framed)],
        "ids array<int>",
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Decode the token ids into a `decoded` text column.

    Null arrays, null ids and control tokens produce no text, and each invalid UTF-8 byte becomes U+FFFD.
    An out-of-vocabulary id fails the job.
    """

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        if id_lists.flatten().null_count:
            id_lists = pa.array(
                [ids.values.drop_null().to_pylist() for ids in id_lists], id_lists.type
            )
        return [model.decode(id_lists)]

    return add_arrow_columns(
        df,
        F.coalesce(F.col(ids_col).cast("array<int>"), F.array()),
        decode_batch,
        "decoded string",
    )


def audit_round_trip(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Encode and decode each text, and add `n_tokens`, `ids_sha256`, `decoded_sha256` and `lossless`.

    Token ids are hashed as little-endian 32-bit integers. The round trip is lossless unless the text contains
    the SentencePiece space marker, U+2581.
    """

    def audit_batch(batch: pa.Array) -> list[Sequence]:
        texts = batch.to_pylist()
        ids = model.encode(texts)
        decoded = model.decode(ids)
        return [
            ids.value_lengths().to_numpy(),
            [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in ids
            ],
            [hashlib.sha256(text.encode()).hexdigest() for text in decoded],
            [before == after for before, after in zip(texts, decoded)],
        ]

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string, lossless boolean"
    return add_arrow_columns(docs, text_or_empty(text_col), audit_batch, schema)
