"""Encode and decode text with a SentencePiece BPE model, using backtracking instead of iterative merging.

A piece sequence matches the BPE output if and only if every adjacent pair is compatible, meaning that running BPE on
their concatenation yields the same two pieces. The encoder therefore takes the longest piece compatible with the
previous one and backtracks at dead ends. The sentencepiece library only supplies the vocabulary and the normaliser.
"""

import os
import struct
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pagequarry.llm.frames import add_columns
from pagequarry.llm.texts import (
    SegmentEncoder,
    to_utf8_bytes,
    from_bytes,
    lengths_to_offsets,
)
from pagequarry.operators.arrays import to_list_array
from pagequarry.runtime import ensure_parallelism

_SPACE_MARKER = "▁"
# Decoding emits one replacement character for each byte that is not valid UTF-8.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_texts(
    docs: DataFrame,
    model_path: str | None = None,
    with_ends: bool = True,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full ``text``, wrapped in BOS and EOS ids if ``with_ends``.

    The model, by default piece_bpe_32k.model in ``$TOKENIZER_DIR``, must be BPE with byte fallback and without
    user-defined pieces. Null text is treated as empty. Rows are encoded independently, so duplicates are preserved and
    empty input gives empty output. An existing ``ids`` column is replaced, and ``keep`` lists the input columns to
    return (all by default).
    """
    model = _broadcast_model(docs, model_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = _load_codec(model.value).encode(batch["text"], with_ends)
        return [to_list_array(ids, np.diff(offsets))]

    return add_columns(
        ensure_parallelism(docs), encode_batch, "ids array<int>", keep=keep
    )


def decode_ids(
    df: DataFrame, model_path: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``ids``.

    A null list is treated as empty. Null and out-of-vocabulary ids decode as the unknown token.
    """
    model = _broadcast_model(df, model_path)

    def decode_batch(batch: pa.RecordBatch) -> list:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        return [
            _load_codec(model.value).decode(
                batch["ids"].flatten().fill_null(-1).to_numpy(),
                lengths_to_offsets(lengths),
            )
        ]

    return add_columns(df, decode_batch, "decoded string", sized_by="ids", keep=keep)


def round_trip(
    docs: DataFrame, model_path: str | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, returning ``ids`` as little-endian int32 binary."""
    model = _broadcast_model(docs, model_path)

    def round_trip_batch(batch: pa.RecordBatch) -> list:
        codec = _load_codec(model.value)
        ids, offsets = codec.encode(batch["text"], with_ends=True)
        return [from_bytes(ids, offsets), codec.decode(ids, offsets)]

    return add_columns(
        ensure_parallelism(docs),
        round_trip_batch,
        "ids binary, decoded string",
        keep=keep,
    )


class PieceCodec:
    """Batch encoder and decoder for a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = struct.pack("<i", piece_id)
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece], self._scores[piece] = struct.pack(
                    "<i", piece_id
                ), processor.get_score(piece_id)
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
        if len(self._byte_ids) != 256:
            raise ValueError("the model must be BPE with byte fallback")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array([not surface for surface in surfaces])
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARKER)

        self._automaton = ahocorasick.Automaton()
        reachable = {piece for piece in self._ids if self._merge(piece) == [piece]}
        for piece in reachable:
            prefixes = [
                piece[:size]
                for size in range(len(piece), 1, -1)
                if piece[:size] in reachable
            ]
            if prefixes:
                self._automaton.add_word(piece, (len(piece) - 1, (*prefixes, piece[0])))
        self._automaton.make_automaton()
        self._compatible = lru_cache(1 << 18)(
            lambda left, right: self._merge(left + right) == [left, right]
        )

        # It is safe to split text at a character boundary if no piece contains the byte pair spanning it.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }
        self._may_cut[tuple(zip(*byte_pairs))] = False
        self._segments = SegmentEncoder(
            lambda segments: list(map(self._encode_segment, segments)), 340_000
        )

    def encode(self, texts: pa.Array, with_ends: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = pa.array(
            map(self._model.normalize, raw_texts),
            pa.large_binary(),
            size=len(raw_texts),
        )
        ids, offsets = self._segments(*to_utf8_bytes(normalized), self._may_cut)
        if not with_ends:
            return ids, offsets
        bos_eos_ids = np.tile(
            [self._model.bos_id(), self._model.eos_id()], len(raw_texts)
        )
        return np.insert(
            ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids
        ), offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between each pair of consecutive offsets into a string."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, byte_offsets = to_utf8_bytes(self._surfaces.take(ids))
        data, control_positions = data.tobytes(), np.flatnonzero(self._is_control[ids])
        control_offsets = np.searchsorted(control_positions, offsets).tolist()
        texts = []
        for row in range(len(offsets) - 1):
            # Split at control ids, because bytes on opposite sides of one never form a single character.
            boundaries = [
                offsets[row] - 1,
                *control_positions[
                    control_offsets[row] : control_offsets[row + 1]
                ].tolist(),
                offsets[row + 1],
            ]
            runs = [
                (start + 1, end)
                for start, end in zip(boundaries, boundaries[1:])
                if start + 1 < end
            ]
            text = "".join(
                _decode_utf8_lossy(data[byte_offsets[start] : byte_offsets[end]])
                for start, end in runs
            )
            has_dummy_prefix = (
                runs
                and self._adds_space
                and self._model.id_to_piece(int(ids[runs[0][0]])).startswith(
                    _SPACE_MARKER
                )
            )
            texts.append(text[1:] if has_dummy_prefix else text)
        return texts

    def split(self, text: str) -> list[str]:
        """Split normalised text into pieces. An out-of-vocabulary character becomes its own piece."""
        # Candidate pieces by start position, longest first. Later matches with the same start are always longer.
        candidates = list(text)
        for end, (end_offset, prefixes) in self._automaton.iter(text):
            candidates[end - end_offset] = prefixes
        # Only one sequence of compatible pieces reaches a given position, so failed positions need no retry.
        failed_bitset = bytearray(len(text) // 8 + 1)
        is_compatible = self._compatible
        pieces, position = [], 0
        while position < len(text):
            for piece in candidates[position]:
                end = position + len(piece)
                if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                    not pieces or is_compatible(pieces[-1], piece)
                ):
                    pieces.append(piece)
                    position = end
                    break
            else:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(pieces.pop())
        return pieces

    def _encode_segment(self, segment: bytes) -> bytes:
        get_piece_id = self._ids.get
        get_byte_id = self._byte_ids.get
        pieces = self.split(segment.decode())
        return b"".join(
            [
                get_piece_id(piece) or b"".join(map(get_byte_id, piece.encode()))
                for piece in pieces
            ]
        )

    def _merge(self, text: str) -> list[str]:
        """Run standard BPE on the text of one or two pieces, merging the top-scoring pair first (leftmost on ties)."""
        symbols = list(text)
        get_score = self._scores.get
        no_merge_score = -np.inf
        while len(symbols) > 1:
            scores = [
                get_score(left + right, no_merge_score)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == no_merge_score:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    return df.sparkSession.sparkContext.broadcast(path.read_bytes())


@lru_cache(1)
def _load_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)
