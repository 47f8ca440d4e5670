import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pagequarry.llm import queries
from pagequarry.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    tokenizer_path,
)
from tests.support import data_folder, sorted_rows


@cache
def both() -> tuple[PieceCodec, SentencePieceProcessor]:
    model = Path(tokenizer_path("piece_bpe_32k.model")).read_bytes()
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aeinst .-=\n▁é", max_size=120), min_size=1, max_size=4
    )
)
def test_backtracking_encoder_matches_sentencepiece(texts):
    codec, reference = both()
    ids, offsets = codec.encode(pa.array(texts), with_ends=False)
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == reference.encode(texts, num_threads=1)


def test_encoding_shuffled_vocabulary_matches_sentencepiece():
    codec, reference = both()
    piece_ids = np.random.default_rng(0).permutation(
        np.arange(259, reference.get_piece_size())
    )
    text = reference.decode(piece_ids.tolist())
    assert codec.encode(pa.array([text]), with_ends=False)[
        0
    ].tolist() == reference.encode(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300)
        | st.sampled_from([0, 1, 2, 28705, 229, 153, 132])
        | st.integers(0, 31999)
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    codec, reference = both()
    assert codec.decode(np.array(ids, np.int32), np.array([0, len(ids)])) == [
        reference.decode(ids)
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    reference = both()[1]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        generate_text(1, 20_000).replace(" ", ""),
    ]
    docs = spark.createDataFrame(
        [*enumerate(texts), (3, "one"), (None, "x")], DOCS_SCHEMA
    ).withColumn("ids", F.lit("x"))
    rows = decode_ids(encode_texts(docs.coalesce(1))).toArrow().to_pylist()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["ids"] == reference.encode(
            row["text"] or "", add_bos=True, add_eos=True
        )
        assert row["decoded"] == reference.decode(row["ids"])


def test_handles_null_ids_out_of_vocabulary_ids_and_empty_input(spark):
    df = spark.createDataFrame(
        [(0, None), (1, [None]), (2, [-1, 10**6])], "doc_id int, ids array<int>"
    ).coalesce(1)
    assert sorted_rows(decode_ids(df, keep=["doc_id"])) == [
        (count, both()[1].decode([0] * count)) for count in range(3)
    ]
    assert encode_texts(make_documents_df(spark, [])).count() == 0


def test_query_matches_sentencepiece_on_sample_documents(spark):
    actual = collect_by_id(queries.piece_round_trips(spark, data_folder("sf0.001")))
    reference = both()[1]
    for doc in pq.read_table(f"{data_folder('sf0.001')}/documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_bos=True, add_eos=True)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), reference.decode(ids).encode())
        ]
        assert tuple(actual[doc["doc_id"]].values()) == (
            doc["doc_id"],
            len(ids),
            *digests,
        )
