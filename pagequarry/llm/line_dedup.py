"""Hash-based deduplication of lines or paragraphs across a corpus.

Line matching misses passages pasted into the middle of a line, so word shingles are also treated as units. Shingles
are selected by content alone (winnowing; Schleimer et al., 2003), so every copy of a passage yields the same ones.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pagequarry.llm.frames import (
    add_columns,
    map_blocks,
    materialize_to_storage,
    attach_spans,
)
from pagequarry.llm.parcels import splitmix64
from pagequarry.llm.texts import (
    to_utf8_bytes,
    to_code_points,
    changes,
    decode_utf8,
    from_bytes,
    sliding_minima,
)
from pagequarry.operators.joins import find_hot_keys
from pagequarry.runtime import ensure_parallelism

# Minimum number of line breaks between two words for them to belong to different units.
_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
# Shingle length as a fraction of the minimum passage length. Above 0.5, a passage's selected shingles leave no gaps.
_SHINGLE_LENGTH_RATIO = 0.7
# A duplicate can count as coincidental only if it is under this byte length and has at most this many occurrences.
_SHORT_BYTES = 16
_CHANCE_PLACES = 3


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 5,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate the corpus by ``unit`` ("line" or "paragraph"), keeping only the first occurrence of each.

    All non-blank units are compared, ignoring case, Unicode form and whitespace. A duplicate is treated as
    coincidental and kept only if it has fewer than ``min_words`` words, those words total fewer than 16 UTF-8 bytes,
    and it occurs at most three times in the corpus. Setting ``min_words`` to 1 removes all duplicates.
    Occurrences are ordered by ascending numeric ``rank`` (nulls last), then doc_id, then offset.
    Duplicate passages of at least ``passage_words`` words are removed regardless of unit boundaries, although up to
    30% of ``passage_words`` may remain at either end. Pass None to remove only whole units.

    Returns every row with all its columns, the deduplicated ``text``, and ``removed``: the (start, end) of each
    removed span, in code points of the original text. An existing ``removed`` column is replaced. Null and empty texts
    are unchanged, and rows with a null id pass through without being compared. Rows that share an id count as one
    document and have the same spans removed. Empty input gives empty output.
    """
    spans = materialize_to_storage(
        find_repeated_units(docs, unit, min_words, passage_words, rank).select(
            "doc_id", "start", "end"
        )
    )

    def remove_duplicates(block: pa.RecordBatch) -> list:
        merged_spans = list(map(_merge_spans, block["removed"].to_pylist()))
        texts = list(map(_remove_spans, decode_utf8(block["text"]), merged_spans))
        return [pa.array(texts, mask=np.asarray(block["text"].is_null())), merged_spans]

    schema = "text string, removed array<struct<start: bigint, end: bigint>>"
    return add_columns(attach_spans(docs, spans, "removed"), remove_duplicates, schema)


def find_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 5,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Return (doc_id, start, end, first_doc_id, first_start) for each unit that ``remove_repeated_units`` removes."""
    if unit not in _LINE_BREAKS_BY_UNIT:
        raise ValueError(
            f"unit must be one of {sorted(_LINE_BREAKS_BY_UNIT)}, not {unit!r}"
        )
    if passage_words is not None and passage_words < 5:
        raise ValueError("a passage has at least 5 words")
    sort_key = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    ranked = docs.select(
        sort_key.alias("rank"), F.col("doc_id").cast("bigint"), "text"
    ).filter("doc_id is not null")
    hash_block = partial(
        _hash_units,
        breaks=_LINE_BREAKS_BY_UNIT[unit],
        min_words=min_words,
        passage_words=passage_words,
    )
    schema = "rank double, doc_id bigint, start bigint, end bigint, short boolean, high bigint, low bigint"
    units = materialize_to_storage(
        map_blocks(ensure_parallelism(ranked), hash_block, schema)
    )

    # Hot keys would skew the window shuffle, so aggregate their first occurrences separately and broadcast them.
    hash_cols = ["high", "low"]
    earliest = F.min(F.struct("rank", "doc_id", "start", "end"))
    hot_keys = F.broadcast(find_hot_keys(units[hash_cols]))
    # Count distinct positions rather than rows, since rows that share an id are one document.
    hot_count = F.count_distinct(
        F.when(F.col("short"), F.struct("doc_id", "start"))
    ).alias("places")
    hot_stats = (
        units.join(hot_keys, hash_cols, "left_semi")
        .groupBy(hash_cols)
        .agg(earliest.alias("first"), hot_count)
    )
    window = Window.partitionBy(hash_cols)
    occurrence_rank = F.dense_rank().over(window.orderBy("doc_id", "start"))
    non_hot = units.join(hot_keys, hash_cols, "left_anti").withColumn(
        "place", occurrence_rank
    )
    non_hot = non_hot.withColumns(
        {"first": earliest.over(window), "places": F.max("place").over(window)}
    ).drop("place")
    occurrences = non_hot.unionByName(units.join(F.broadcast(hot_stats), hash_cols))
    is_coincidental = F.col("short") & (F.col("places") <= _CHANCE_PLACES)
    duplicates = occurrences.filter(~is_coincidental).filter(
        "doc_id != first.doc_id or start >= first.end"
    )
    return duplicates.selectExpr(
        "doc_id",
        "start",
        "end",
        "first.doc_id as first_doc_id",
        "first.start as first_start",
    )


@cache
def _whitespace_table() -> np.ndarray:
    return np.fromiter(map(str.isspace, map(chr, range(sys.maxunicode + 1))), bool)


def _hash_units(
    block: pa.RecordBatch, breaks: int, min_words: int, passage_words: int | None
) -> Iterator[list]:
    code_points, text_starts, text_ends = to_code_points(block["text"])
    boundaries = np.flatnonzero(np.diff(_whitespace_table().take(code_points))) + 1
    word_starts = boundaries[::2]
    word_ends = boundaries[1::2]
    if not len(word_starts):
        return
    (hashes, sizes), rows = (
        _hash_normalized_words(code_points, word_starts),
        np.searchsorted(text_starts, word_starts, "right") - 1,
    )

    # A unit begins at the start of its first line and includes its terminating line breaks.
    line_starts = np.flatnonzero(code_points == ord("\n")) + 1
    word_lines = np.searchsorted(line_starts, word_starts, "right") - 1
    first_word = np.flatnonzero(
        changes(rows) | (np.diff(word_lines, prepend=0) >= breaks)
    )
    end_word = np.r_[first_word[1:], len(word_starts)]
    span_starts = line_starts[word_lines[first_word]]
    span_ends = (
        line_starts[word_lines[first_word] + 1]
        if breaks == 1
        else np.r_[span_starts[1:], len(code_points)]
    )
    is_short = (end_word - first_word < min_words) & (
        np.add.reduceat(sizes, first_word) < _SHORT_BYTES
    )
    units = np.array(
        [
            first_word,
            end_word,
            span_starts,
            np.minimum(span_ends, text_ends[rows[first_word]]),
            is_short,
        ]
    )
    if passage_words:
        first_word, end_word = _select_minimizer_shingles(hashes, rows, passage_words)
        span_ends = word_ends[end_word - 1] + (
            code_points[word_ends[end_word - 1]] == ord(" ")
        )
        units = np.hstack(
            [
                units,
                [
                    first_word,
                    end_word,
                    word_starts[first_word],
                    span_ends,
                    np.zeros_like(first_word),
                ],
            ]
        )

    first_word, end_word, span_starts, span_ends, is_short = units
    hash_view = memoryview(hashes)
    rows = rows[first_word]
    digests = b"".join(
        map(
            xxh3_128_digest,
            map(
                hash_view.__getitem__,
                map(slice, first_word.tolist(), end_word.tolist()),
            ),
        )
    )
    spans = [
        span_starts - text_starts[rows],
        span_ends - text_starts[rows],
        is_short.astype(bool),
    ]
    yield [
        *block.select(["rank", "doc_id"]).take(rows).columns,
        *spans,
        *np.frombuffer(digests, ("<i8", 2)).T,
    ]


def _hash_normalized_words(
    code_points: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each normalised word's hash and byte length. Distinct words are newline-joined and normalised at once."""
    words = from_bytes(
        code_points, np.r_[word_starts, len(code_points)]
    ).dictionary_encode()
    vocabulary = (
        to_utf8_bytes(words.dictionary)[0].tobytes().decode("utf-32-le").split()
    )
    normalized = (
        unicodedata.normalize("NFKC", "\n".join(vocabulary))
        .casefold()
        .encode()
        .split(b"\n")
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, normalized), np.uint64).view(np.int64)
    indices = words.indices.to_numpy()
    return hashes[indices], np.fromiter(map(len, normalized), np.int64)[indices]


def _select_minimizer_shingles(
    hashes: np.ndarray, rows: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) word indices of the shingle with the lowest prefix hash in each passage-length window."""
    shingle_size = round(_SHINGLE_LENGTH_RATIO * passage_words)
    n_passages = max(len(hashes) - passage_words + 1, 0)
    keys = splitmix64(
        hashes + splitmix64(np.roll(hashes, -1) + splitmix64(np.roll(hashes, -2)))
    ) << 32 | np.arange(len(hashes))
    within_text = rows[:n_passages] == rows[passage_words - 1 :]
    starts = (
        sliding_minima(keys, passage_words - shingle_size + 1)[:n_passages][within_text]
        & 0xFFFFFFFF
    )
    return starts[changes(starts)], starts[changes(starts)] + shingle_size


def _merge_spans(spans: list[dict]) -> list[dict]:
    """Merge adjacent or overlapping spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(text: str, runs: list[dict]) -> str:
    starts = [0, *(span["end"] for span in runs)]
    ends = [*(span["start"] for span in runs), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))
