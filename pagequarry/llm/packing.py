"""Pack tokenized documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024)."""

import json
import os
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagequarry.llm.frames import (
    qualified_column,
    select_id_and_text,
    map_blocks,
    materialize_to_storage,
)
from pagequarry.llm.packing_plan import Configuration, plan_packing
from pagequarry.llm.texts import (
    SegmentEncoder,
    to_utf8_bytes,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from pagequarry.runtime import ensure_parallelism

DEFAULT_SEQUENCE_LENGTH = 2048

_SLICE_ROWS = 1_000_000
_MIN_SLICES = 256
_SEGMENTS_PER_CALL = 128
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids), where ``ids`` holds little-endian 32-bit integers. Every piece of a
    document except the first is full length. The default tokenizer is byte_bpe_50k.json in ``$TOKENIZER_DIR``. A null
    or empty text yields only the EOS token. Rows are processed independently, even if their id is null or duplicated.
    Other columns are ignored, and empty input gives empty output.
    """
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[list]:
        encoder, can_split = _load_tokenizer(definition.value)
        ids, offsets = encoder(*to_utf8_bytes(batch["text"]), can_split)
        ids = np.insert(ids, offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece = concat_ranges(0, piece_counts)
        end = token_counts[rows] - (piece_counts[rows] - 1 - piece) * capacity
        length = np.minimum(end, capacity)
        yield [
            batch["doc_id"].take(rows),
            piece,
            end - length,
            length,
            from_bytes(ids, lengths_to_offsets(length)),
        ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_blocks(
        ensure_parallelism(select_id_and_text(docs)), tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, bin-packing the pieces contiguously into as few sequences as can be found.

    The packing plan uses only the histogram of ``length``; pieces of each length then fill its slots in rank order.
    Duplicate rows each get their own slot. Other columns pass through, and existing ``sequence_id`` and ``offset``
    columns are replaced. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    payload = F.struct(
        *(
            qualified_column(name)
            for name in pieces.drop("sequence_id", "offset").columns
        )
    )
    row_hash = F.xxhash64(payload).alias("draw")
    rows = materialize_to_storage(
        pieces.select(F.col("length").cast("bigint"), row_hash, payload.alias("piece"))
    )
    is_valid_length = F.col("length").between(1, capacity)
    histogram = dict(
        rows.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length between 1 and {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _slots(plan_packing(histogram, capacity))
    )

    ranked = _rank_within_length(
        rows, max(_MIN_SLICES, sum(histogram.values()) // _SLICE_ROWS)
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank and rank < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div copies as sequence_id",
        "first_offset + (rank - first_rank) % copies * length as offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, concatenated ``ids``, and its pieces' doc_ids and offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )


def _rank_within_length(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Assign a zero-based rank within each length. Rows are salted into hash buckets to avoid skew on common lengths."""
    rows = rows.withColumn("slice", F.pmod("draw", F.lit(n_buckets)))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    )
    bucket_offsets = (
        rows.groupBy("length", "slice")
        .count()
        .withColumn("before", cumulative_count - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw")
    )
    joined = rows.join(bucket_offsets.hint("shuffle_hash"), ["length", "slice"])
    return joined.select(
        "length", "piece", (F.col("before") + rank_in_bucket - 1).alias("rank")
    )


def _slots(plan: list[tuple[Configuration, int]]) -> pa.Table:
    """Return one row per configuration and length, with its range of piece ranks and its first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for configuration, count in plan:
        offset = 0
        for length, copies in Counter(configuration).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + copies * count,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


@lru_cache(1)
def _load_tokenizer(definition: str) -> tuple[SegmentEncoder, np.ndarray]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_split = _safe_split_table(json.loads(definition))
    token_sizes = np.zeros(max(tokenizer.get_vocab().values()) + 1, int)
    added_tokens = tokenizer.get_added_tokens_decoder()
    for token, token_id in tokenizer.get_vocab().items():
        token_sizes[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )

    def encode(segments: list[bytes]) -> list[bytes]:
        """Concatenate segments at safe split points to reduce tokenizer calls, then split the tokens by byte offset."""
        texts = [segment.decode(errors="replace") for segment in segments]
        data, offsets = to_utf8_bytes(pa.array(texts, pa.large_string()))
        is_group_start = ~can_split[data[offsets[:-1] - 1], data[offsets[:-1]]] | (
            np.arange(len(texts)) % _SEGMENTS_PER_CALL == 0
        )
        joined = (
            "".join(texts[start:end])
            for start, end in pairwise([*np.flatnonzero(is_group_start), len(texts)])
        )
        encoded = [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in joined
        ]
        ids = np.fromiter(chain.from_iterable(encoded), "<i4")
        bounds = lengths_to_offsets(np.fromiter(map(len, encoded), int))
        if not is_group_start.all():
            bounds = np.searchsorted(lengths_to_offsets(token_sizes[ids]), offsets)
        return from_bytes(ids, bounds).to_numpy(zero_copy_only=False).tolist()

    return SegmentEncoder(encode), can_split


def _safe_split_table(definition: dict) -> np.ndarray:
    """Return a mask of byte pairs the standard byte-level pre-tokenizer always splits (all False for other tokenizers)."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_context_sensitive = any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        not is_standard
        or pre_tokenizer["add_prefix_space"]
        or definition.get("normalizer")
        or is_context_sensitive
    ):
        return can_split
    whitespace_last_bytes = {
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
    can_split[np.ix_(sorted(set(range(256)) - whitespace_last_bytes), list(b" \n"))] = (
        True
    )
    can_split[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    for token in added_tokens:
        content = list(token["content"].encode())
        can_split[content[:-1], content[1:]] = False
    return can_split
