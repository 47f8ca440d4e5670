import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagequarry.llm import queries
from pagequarry.llm.suffix_dedup import (
    _SuffixSorter,
    _anchor_hashes,
    _find_anchors,
    remove_repeated_bytes,
)
from pagequarry.llm.suffix_runs import (
    Suffixes,
    compute_lcp_array,
    decode_runs,
    front_encode,
    merge_runs,
)
from pagequarry.llm.texts import to_utf8_bytes
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import data_folder


def repeated_byte_masks(texts: list[str | None], window_size: int) -> list[np.ndarray]:
    seen, masks = set(), []
    for data in ((text or "").encode() for text in texts):
        masks.append(np.zeros(len(data), bool))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                masks[-1][start : start + window_size] = True
            seen.add(data[start : start + window_size])
    return masks


def runs_of(mask: np.ndarray) -> list[dict]:
    boundaries = np.flatnonzero(np.diff(np.r_[False, mask, False])).tolist()
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def remove_masked_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def make_suffix_run(suffixes: list[bytes]) -> Suffixes:
    suffixes = sorted(suffixes)
    text = np.frombuffer(
        b"".join(suffix.ljust(24, b"\0") for suffix in suffixes), np.uint8
    ).reshape(-1, 24)
    lengths = np.array([len(suffix) for suffix in suffixes])
    zeros = np.zeros(len(suffixes), np.int64)
    return Suffixes(
        zeros,
        zeros,
        zeros,
        lengths,
        zeros,
        compute_lcp_array(text, lengths),
        text,
        text[:, :8] * 0,
    )


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 10**6), st.integers(1, 9))
def test_merging_front_coded_runs_returns_sorted_suffixes_and_lcp_array(seed, n_runs):
    rng = random.Random(seed)
    prefixes = [bytes(rng.choices(b"\0ab", k=23)) for _ in range(6)]

    def generate_suffix() -> bytes:
        return rng.choice(prefixes)[: rng.randint(0, 20)] + bytes(
            rng.choices(b"\0ab", k=rng.randint(0, 3))
        )

    runs = [
        [generate_suffix() for _ in range(size)]
        for size in rng.choices(range(1, 60), k=n_runs)
    ]
    merged = merge_runs(
        *decode_runs([front_encode(make_suffix_run(run)) for run in runs], 24, 8)
    )
    expected = sorted(suffix for run in runs for suffix in run)
    assert [
        row[:length].tobytes() for row, length in zip(merged.text, merged.length)
    ] == expected
    assert merged.lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.sampled_from([16, 17, 24, 40]), st.booleans())
def test_suffix_sort_finds_exactly_the_repeated_windows(
    seed, window_size, with_hot_anchors
):
    rng = random.Random(seed)
    fragments = [
        "".join(rng.choices("ab\0", k=rng.randint(1, 2 * window_size)))
        for _ in range(5)
    ] + ["a" * window_size, "x", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(12)]
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    sorter = _SuffixSorter(window_size, 3)
    data, offsets = to_utf8_bytes(batch["text"])
    anchors = _find_anchors(data, offsets, window_size)[2]
    hot_anchor_hashes = (
        _anchor_hashes(data, anchors[::3])
        if with_hot_anchors and len(anchors)
        else np.empty(0, np.int64)
    )
    blocks = [
        columns
        for start in (8, 0, 4)
        for columns in sorter.first_runs(batch.slice(start, 4), hot_anchor_hashes, 0, 1)
    ]
    actual_masks = [np.zeros(len(text.encode()), bool) for text in texts]
    for task in range(3 if blocks else 0):
        runs = pa.concat_tables(
            pa.table(columns, names=["task", "run", "spans"]) for columns in blocks
        )
        for span in sorter.merge(
            runs.filter(runs["task"].to_numpy() == task), 0
        ).to_pylist():
            actual_masks[span["doc_id"]][span["start"] : span["end"]] = True
    assert list(map(runs_of, actual_masks)) == list(
        map(runs_of, repeated_byte_masks(texts, window_size))
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 9000, "fan_in": 3, "crowd": 0}],
    ids=["one level", "several"],
)
def test_remove_repeated_bytes_matches_brute_force(spark, sizes):
    passage = generate_text(0, 40)
    body = generate_text(1, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        body,
        body,
        body[:99],
        body[5:105],
        "é" * 50 + "a",
        "é" * 50 + "è",
        body[300:] + body[:300],
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed - 500, 20)}"
        for seed in range(2, 150)
    ]
    texts += [generate_text(200, 3000) * 3]
    actual = collect_by_id(
        remove_repeated_bytes(make_documents_df(spark, texts), **sizes)
    )
    for doc_id, (text, mask) in enumerate(zip(texts, repeated_byte_masks(texts, 100))):
        assert (actual[doc_id]["removed"], actual[doc_id]["kept"]) == (
            runs_of(mask),
            remove_masked_bytes(text, mask),
        )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text = generate_text(3, 60)
    docs = spark.createDataFrame(
        [(None, text), (-5, text), (-5, text), (9, text), (9, text)], DOCS_SCHEMA
    )
    docs = docs.withColumns(
        {name: F.lit("x") for name in ("removed", "kept", "spans", "start", "a.b")}
    )
    actual = remove_repeated_bytes(docs).toArrow().sort_by("doc_id")
    assert actual.column_names == [
        "doc_id",
        "text",
        "spans",
        "start",
        "a.b",
        "removed",
        "kept",
    ]
    assert actual["kept"].to_pylist() == [text.encode()] * 2 + [b""] * 2 + [
        text.encode()
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_documents(spark):
    docs = (
        pq.read_table(f"{data_folder('sf0.001')}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    actual = collect_by_id(
        queries.without_repeated_bytes(spark, data_folder("sf0.001"))
    )
    for doc_id, text, mask in zip(
        docs["doc_id"], docs["text"], repeated_byte_masks(docs["text"], 100)
    ):
        digest = hashlib.sha256(remove_masked_bytes(text, mask)).hexdigest()
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(mask),
            mask.sum(),
            len(runs_of(mask)),
            digest,
        )
