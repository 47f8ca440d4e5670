"""Tests for pluggable extractors, embedders, generators and tokenizers, using mocked libraries and synthetic weights."""

import sys
import uuid
from pathlib import Path
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pagequarry.models.embedders import (
    hashing_embedder,
    onnx_embedder,
    sentence_embedder,
)
from pagequarry.models.extractors import pdf_or_text_pages, pdf_pages
from pagequarry.models.generators import language_model
from pagequarry.models.loading import ModelUnavailable, LazyWorkerModel
from pagequarry.models.naming import resolve_model
from pagequarry.models.tokenizers import four_letter_pieces
from pagequarry.operators.embedding import (
    Embedding,
    embed_corpus,
    truncation_report,
    with_embedding,
)
from pagequarry.operators.extraction import (
    select_extraction_errors,
    extract_documents,
    select_pages,
)
from pagequarry.operators.generation import Generation, with_answer
from pagequarry.queries import ingest, ingest_sql, serving, serving_sql
from tests.awkward_tables import INDEX_METADATA, QUESTIONS
from tests.support import (
    assert_same_table,
    physical_plan,
    sorted_rows,
    run_sql,
    settings,
)
from tests.tiny_model import write_tiny_model


@pytest.fixture(scope="module")
def tiny_model(tmp_path_factory) -> tuple[Path, dict[str, np.ndarray]]:
    folder = tmp_path_factory.mktemp("model")
    return folder, write_tiny_model(folder, ["the", "okapi", "rare", "zebra"])


def test_hashing_embedder_treats_text_as_a_set_of_words():
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    vectors = hashing_embedder(
        [
            "a b",
            *(f"{space}b{space}a a" for space in whitespace_chars),
            "A b",
            "a\u200bb",
            "",
            " ",
        ]
    )
    assert (vectors[:30] == vectors[0]).all() and np.linalg.norm(
        vectors[0]
    ) == pytest.approx(1)
    assert (vectors[30] != vectors[0]).any() and np.count_nonzero(vectors[31]) == 1
    assert not vectors[32:].any()


def test_embedding_error_policies():
    batch_sizes = []

    def fail_on_bad_text(texts):
        batch_sizes.append(len(texts))
        if "bad" in texts:
            raise ConnectionError
        return hashing_embedder(texts)

    texts = [f"text {i}" for i in range(64)]
    texts[41] = "bad"
    with pytest.raises(ConnectionError):
        Embedding(fail_on_bad_text).vectors(texts)
    assert (
        Embedding(fail_on_bad_text, on_error="empty").vectors(texts).to_pylist()
        == [[]] * 64
    )
    batch_sizes.clear()
    expected = [
        [] if text == "bad" else hashing_embedder([text])[0].tolist() for text in texts
    ]
    assert (
        Embedding(fail_on_bad_text, on_error="isolate").vectors(texts).to_pylist()
        == expected
    )
    assert len(batch_sizes) == 13


@pytest.mark.parametrize(
    "output", [np.zeros((1, 384)), np.zeros((2, 256)), np.full((2, 384), np.nan)]
)
def test_malformed_embedder_output_raises(output):
    with pytest.raises(ValueError, match="finite vectors"):
        Embedding(lambda texts: output).vectors(["a", "b"])


def test_model_load_failure_raises_even_with_isolate_policy():
    with pytest.raises(ModelUnavailable):
        Embedding(onnx_embedder("/no/such/model"), on_error="isolate").vectors(["a"])


def test_model_is_loaded_once_per_worker_and_run_once_per_text(spark, tmp_path):
    def load(folder):
        import os

        (Path(folder) / f"load-{os.getpid()}").touch(exist_ok=False)

        def embed(texts):
            (Path(folder) / f"call-{uuid.uuid4()}").write_text(str(len(texts)))
            return np.ones((len(texts), 2))

        return embed

    texts_df = spark.range(0, 400, 1, 40).selectExpr("string(id) as text")
    embedded_df = with_embedding(
        texts_df,
        "text",
        Embedding(LazyWorkerModel(load, str(tmp_path)), dimension=2, batch_size=4),
    )
    assert len(embedded_df.filter(F.array_size("embedding") > 0).collect()) == 400
    batch_sizes = [int(call_file.read_text()) for call_file in tmp_path.glob("call-*")]
    assert (sum(batch_sizes), max(batch_sizes)) == (400, 4)


def test_custom_extractor_keeps_pages_extracted_before_an_error(spark):
    def extract_lines(content):
        for line in content.decode().split("\n"):
            if line == "boom":
                raise RuntimeError("unreadable page")
            yield line.replace("?", "\ud800")

    documents_df = spark.createDataFrame(
        [("a", b"one\n?\nboom\nlost"), ("b", b"fine")], "source string, content binary"
    )
    extracted_df = extract_documents(documents_df, extract_lines)
    assert sorted_rows(select_pages(extracted_df)) == [
        ("a", 1, "one"),
        ("a", 2, "?"),
        ("b", 1, "fine"),
    ]
    assert sorted_rows(select_extraction_errors(extracted_df)) == [
        ("a", 2, "RuntimeError: unreadable page")
    ]


def test_missing_parser_raises_instead_of_marking_file_corrupt(spark):
    def raise_missing_module(content):
        raise ModuleNotFoundError("no parser on this worker")

    with pytest.raises(PythonException, match="no parser"):
        extract_documents(
            spark.createDataFrame([("a", b"x")], "source string, content binary"),
            raise_missing_module,
        ).collect()


def test_corrupt_files_are_reported(spark, awkward):
    errors = ingest.extraction_errors(spark, awkward).toArrow()
    assert_same_table(
        errors.drop_columns("error"), run_sql(awkward, ingest_sql.EXTRACTION_ERRORS)
    )
    assert errors.num_rows == 2 and all(errors["error"].to_pylist())


def test_ingest_reports_status_for_every_document(spark, awkward):
    assert sorted_rows(
        ingest.ingest_pdf_documents(spark, awkward), "source", "status", "n_chunks"
    ) == [
        ("Twin.pdf", "read_as_text", 1),
        ("a.pdf", "read_as_text", 4),
        ("b c%20+é.pdf", "read_as_text", 1),
        ("blank.pdf", "no_text", 0),
        ("cut.pdf", "damaged", 0),
        ("half.pdf", "damaged", 1),
        ("twin.pdf", "read_as_text", 1),
    ]


def test_pdf_files_are_parsed_and_encrypted_pdfs_are_rejected(monkeypatch):
    mock_pymupdf = MagicMock()
    monkeypatch.setitem(sys.modules, "pymupdf", mock_pymupdf)
    document = mock_pymupdf.open.return_value.__enter__.return_value
    document.needs_pass, document.__iter__.return_value = False, [
        MagicMock(get_text=lambda: "parsed")
    ]
    assert (
        list(pdf_or_text_pages(b"%PDF-1.7"))
        == list(pdf_or_text_pages(b"\n%PDF-1.7"))
        == ["parsed"]
    )
    assert list(pdf_or_text_pages(b"one\ftwo")) == ["one", "two"]
    document.needs_pass = True
    with pytest.raises(PermissionError, match="encrypted"):
        list(pdf_or_text_pages(b"%PDF-1.7"))


def test_pdf_parser_reports_non_pdf_content_as_extraction_error(spark):
    documents_df = spark.createDataFrame(
        [("a.pdf", b"<html>Not found</html>")], "source string, content binary"
    )
    assert sorted_rows(extract_documents(documents_df, pdf_pages)) == [
        ("a.pdf", 1, None, "ValueError: the file has no PDF header")
    ]


def test_pretrained_models_are_loaded_once_and_use_greedy_decoding(monkeypatch):
    mock_sentence_transformers = MagicMock()
    mock_transformers = MagicMock()
    monkeypatch.setitem(
        sys.modules, "sentence_transformers", mock_sentence_transformers
    )
    monkeypatch.setitem(sys.modules, "transformers", mock_transformers)
    for _ in range(2):
        sentence_embedder("made-up")(["text"])
        language_model("made-up")(["prompt"], 7)
    mock_sentence_transformers.SentenceTransformer.assert_called_once_with(
        "made-up", device="cpu"
    )
    mock_from_pretrained = mock_transformers.AutoModelForSeq2SeqLM.from_pretrained
    mock_from_pretrained.assert_called_once_with("made-up")
    mock_from_pretrained.return_value.to.return_value.generate.assert_called_with(
        max_new_tokens=7, do_sample=False
    )


def test_onnx_model_embeds_chunks_and_questions(spark, awkward, tiny_model):
    folder, hidden_states = tiny_model
    with settings(spark, {"spark.pagequarry.embedder": f"onnx:{folder}"}):
        rows = ingest.embed_with_sentence_model(spark, awkward).collect()
    assert len(rows) == len(INDEX_METADATA) + len(QUESTIONS) - 1
    assert {row.model for row in rows} == {f"onnx:{folder}"}
    vectors = {(row.kind, row.id): row.embedding for row in rows}
    for key, words in {
        ("chunk", 63): ["the", "okapi", "okapi"],
        ("question", 1): ["rare", "zebra", "[UNK]"],
    }.items():
        pooled = sum(hidden_states[token] for token in ["[CLS]", *words, "[SEP]"])
        assert vectors[key] == pytest.approx(pooled / np.linalg.norm(pooled), abs=1e-6)


def test_truncation_is_measured_with_the_given_tokenizer(spark, tiny_model):
    texts = [("a", "the okapi, é rare"), ("a", "the rare zebra"), ("b", "")]
    tokenizer = resolve_model("tokenizer", f"file:{tiny_model[0]}/tokenizer.json")
    report_df = truncation_report(
        spark.createDataFrame(texts, "source string, content string"),
        tokenizer,
        max_tokens=3,
    )
    assert sorted_rows(report_df) == [
        ("a", 2, 1, 8, 2, 31, len("é rare")),
        ("b", 1, 0, 0, 0, 0, 0),
    ]


def test_truncation_is_estimated_without_a_tokenizer(spark, awkward):
    assert four_letter_pieces(["abcdefghi, j"]) == [[0, 4, 8, 9, 11]]
    report = {
        row.source: row
        for row in ingest.model_truncation_report(spark, awkward).collect()
    }
    assert sum(row.n_chunks for row in report.values()) == len(INDEX_METADATA)
    assert (report["half.pdf"].n_tokens, report["half.pdf"].tokenizer) == (
        151,
        "stand-in",
    )


def test_answers_are_stripped_and_generated_once(spark):
    generation = Generation(
        lambda prompts, limit: [f"\n{prompt} {limit}\u3000" for prompt in prompts],
        max_new_tokens=9,
    )
    answers_df = with_answer(
        spark.range(40).selectExpr("string(id) as prompt"), generation
    ).filter("answer <> ''")
    assert physical_plan(answers_df).count("ArrowEvalPython") == 1
    assert sorted_rows(answers_df) == sorted((str(i), f"{i} 9") for i in range(40))


def test_prompts_are_partitioned_evenly_regardless_of_size(spark):
    parallelism = spark.sparkContext.defaultParallelism
    answers_df = with_answer(
        spark.range(0, 100 * parallelism, 1, 1).selectExpr("'same' as prompt")
    )
    assert (
        sorted_rows(answers_df.groupBy(F.spark_partition_id()).count(), "count")
        == [(100,)] * parallelism
    )


def test_chunks_are_partitioned_evenly_regardless_of_size(spark):
    parallelism = spark.sparkContext.defaultParallelism
    vectors_df = embed_corpus(
        spark.range(0, 300 * parallelism, 1, 1).selectExpr(
            "id as chunk_int_id", "'same' as content"
        )
    )
    assert (
        sorted_rows(vectors_df.groupBy(F.spark_partition_id()).count(), "count")
        == [(300,)] * parallelism
    )


def test_generator_must_return_one_answer_per_prompt():
    with pytest.raises(ValueError, match="each of 2 prompts"):
        Generation(lambda prompts, limit: ["only one"]).answers(["a", "b"])


def test_answers_include_model_name(spark, awkward):
    expected_sql = f"select query_id, n_contexts, 'stand-in' as model, answer from ({serving_sql.QUESTION_ANSWERS})"
    assert_same_table(
        serving.answer_with_language_model(spark, awkward),
        run_sql(awkward, expected_sql),
    )


def test_resolve_model_by_name():
    assert (
        resolve_model("embedder", "python:pagequarry.models.embedders:hashing_embedder")
        is hashing_embedder
    )
    with pytest.raises(ValueError, match="unknown generator"):
        resolve_model("generator", "no-such-kind")
