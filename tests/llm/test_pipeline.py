import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pagequarry.runtime import materialize_table
from tests.llm.samples import generate_text, tokenizer_path
from tests.support import sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_transforms_previous_stage_output(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    passage = generate_text(3, 60)
    other_lang_text = generate_text(4, 200, "sch ein ver ung tz")
    original = f"{first}\n{passage}"
    texts = [
        original,
        original.upper(),
        f"{passage}\n{second}",
        passage,
        "1234 !!",
        None,
        other_lang_text,
    ]
    rows = [
        (doc_id, text, "bb" if text == other_lang_text else "aa", None, 0)
        for doc_id, text in enumerate(texts)
    ]
    docs = spark.createDataFrame([*rows, rows[0]], DOCS_SCHEMA)
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("row", "removed", "score", "fingerprint")}
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_table(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for doc_id, in sorted_rows(docs, "doc_id")])
    assert doc_ids_by_stage == [[0, 0, 1, 2, 3, 6], [0, 2, 3, 6], [0, 2, 6]]
    expected = [(0, texts[0]), (2, second), (6, other_lang_text)]
    assert sorted_rows(docs, "doc_id", "text", "n_chars", "removed") == [
        (*row, len(row[1]), "removed") for row in expected
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, ""), "doc_id", "ids"
    )
    assert [
        (doc_id, tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()))
        for doc_id, ids in pieces
    ] == expected


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
