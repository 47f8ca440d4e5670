import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagequarry.llm import queries
from pagequarry.llm.packing import (
    _load_tokenizer,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from pagequarry.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    solve_configuration_lp,
)
from pagequarry.llm.texts import to_utf8_bytes
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    tokenizer_path,
)
from tests.support import sorted_rows

TEXT_FRAGMENTS = [*" \n\t.,'s1aé\u00a0\u2003\x1c", "  ", "<|endoftext|>"]


@cache
def definition(name: str = "byte_bpe_50k.json") -> tuple[str, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return tokenizer_json, Tokenizer.from_str(tokenizer_json)


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return definition(name)[1].encode(text or "", add_special_tokens=False).ids


def sequence_sizes(pieces: list[dict]) -> list[int]:
    """Return the size of each sequence, asserting that its pieces are contiguous from offset zero."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    return list(sizes.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(max_size=3) | st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_segmented_tokenization_matches_full_text_tokenization(text):
    encoder, can_split = _load_tokenizer(definition()[0])
    assert encoder(*to_utf8_bytes(pa.array([text])), can_split)[
        0
    ].tolist() == token_ids(text)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
def test_packing_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for configuration, count in plan_packing(histogram, 40):
        assert 0 < sum(configuration) <= 40 and count > 0
        for length in configuration:
            packed_counts[length] += count
    assert packed_counts == histogram


def test_linear_program_outperforms_best_fit_decreasing():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(solve_configuration_lp(histogram, 100).values()) == pytest.approx(
        9000, rel=0.01
    )
    assert sum(count for _, count in plan_packing(histogram, 100)) <= 9090
    assert best_fit_decreasing({}, histogram, 100).total() == 11_000


def test_query_preserves_all_tokens_with_minimal_padding(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (2046, 2047, 2048, 4095)),
        generate_text(0, 30_000),
        *[generate_text(1, 90)] * 80,
    ]
    texts += [generate_text(seed, 5 * seed) for seed in range(150)]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    packed = queries.packed_pieces(spark, str(tmp_path)).toArrow()
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*token_ids(text), 0], "<u4")
        ends = sorted(range(len(ids), 0, -2048))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert packed.column_names[5:] == ["sequence_id", "offset"]
    assert (
        sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sizes = sequence_sizes(packed.to_pylist())
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


def test_assembles_sequences_with_null_ids_and_duplicate_rows(spark):
    docs = spark.createDataFrame(
        [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b")], DOCS_SCHEMA
    ).withColumn("ids", F.lit(1))
    pieces = tokenize_into_pieces(docs.coalesce(1), capacity=6)
    pieces = pieces.withColumns(
        {name: F.lit("x") for name in ("rank", "offset", "slice")}
    )
    actual = sorted_rows(
        assemble_sequences(pack_pieces(pieces, 6)), "n_tokens", "ids", "offsets"
    )
    assert (
        actual
        == [(6, np.array([*token_ids("a b"), 0] * 2, "<u4").tobytes(), [0, 3])] * 2
    )


def test_other_tokenizer_types_encode_unsegmented_text(spark):
    pieces = tokenize_into_pieces(
        make_documents_df(spark, EDGE_CASE_TEXTS, 1),
        tokenizer_path("word_bpe_49k.json"),
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids in sorted_rows(pieces, "doc_id", "ids")
    ]
    assert actual == [
        [*token_ids(text, "word_bpe_49k.json"), 0] for text in EDGE_CASE_TEXTS
    ]


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(tokenize_into_pieces(make_documents_df(spark, []))).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(None,), (0,), (7,), (6,)], "length int"), 6)
