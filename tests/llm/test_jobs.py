import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagequarry.cli import build_parser, main
from pagequarry.llm import jobs
from pagequarry.runtime import get_scratch_root
from pagequarry.sources.publishing import TableError
from tests.llm.samples import collect_by_id, generate_text, tokenizer_path
from tests.llm.test_katz import ReferenceKatzModel
from tests.support import sorted_rows

ONE = generate_text(1, 120)
TWO = generate_text(2, 120)
FOREIGN = generate_text(3, 120, "sch ein ver ung tz")


def write_input_table(path: Path, **columns) -> str:
    pq.write_table(pa.table(columns), path)
    return str(path)


def list_scratch_files(spark) -> set[Path]:
    return set(Path(get_scratch_root(spark).removeprefix("file:")).rglob("*.parquet"))


def test_pipeline_runs_from_pages_to_sequences_and_cleans_up_scratch_files(
    spark, tmp_path
):
    html = [
        f"<nav>menu</nav><p>{text}" for text in (ONE, ONE.upper(), f"{TWO} {ONE[:150]}")
    ]
    location = write_input_table(
        tmp_path / "pages", page_id=[0, 1, 2], url=["a", "b", "c"], html=html
    )
    initial_scratch_files = list_scratch_files(spark)
    dedup_jobs = (
        jobs.drop_near_duplicates,
        jobs.remove_repeated_lines,
        jobs.remove_repeated_bytes,
    )
    for job in (jobs.extract_articles, *dedup_jobs, jobs.encode_documents):
        result = job(spark, location, str(tmp_path / job.__name__))
        location = result.location
    expected_texts = [ONE, f"{TWO} "]
    sp_processor = SentencePieceProcessor(tokenizer_path("piece_bpe_32k.model"))
    expected_ids = sp_processor.encode(expected_texts, add_bos=True, add_eos=True)
    assert sorted_rows(result.read("documents"), "url", "text", "ids") == list(
        zip("ac", expected_texts, expected_ids)
    )

    [(ids,)] = sorted_rows(
        jobs.pack_sequences(spark, location, str(tmp_path / "packed")).read(
            "sequences"
        ),
        "ids",
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    decoded_texts = tokenizer.decode(np.frombuffer(ids, "<u4").tolist()).split(
        tokenizer.decode([0])
    )
    assert sorted(decoded_texts) == sorted([*expected_texts, ""])
    assert list_scratch_files(spark) <= initial_scratch_files


def test_saved_language_model_filters_unlabelled_documents(spark, tmp_path):
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "output")
    jobs.train_language_model(
        spark,
        write_input_table(
            tmp_path / "labelled", text=[ONE, FOREIGN], lang=["aa", "bb"]
        ),
        model_path,
    )
    docs_path = write_input_table(
        tmp_path / "docs", doc_id=[0, 1, 2], text=[TWO, FOREIGN, None]
    )
    result = jobs.filter_languages(spark, docs_path, model_path, output_path, only="aa")
    assert sorted_rows(result.read("documents"), "doc_id", "lang_pred") == [(0, "aa")]
    assert sorted_rows(result.read("rejected"), "doc_id", "lang_pred") == [
        (1, "bb"),
        (2, "und"),
    ]
    with pytest.raises(ValueError, match="cc"):
        jobs.filter_languages(spark, docs_path, model_path, output_path, only="aa,cc")
    with pytest.raises(TableError, match="no KatzModel"):
        jobs.score_documents(spark, docs_path, model_path, output_path)


def test_saved_ngram_model_scores_new_documents(spark, tmp_path, capsys):
    model_path = str(tmp_path / "model")
    training_path = write_input_table(tmp_path / "training", text=[ONE, None])
    main(
        ["train-ngram-model", training_path, model_path, "--order", "3"],
        build_parser(jobs.JOBS),
    )
    assert set(json.loads(capsys.readouterr().out)["tables"]) == {
        "ngrams",
        "histories",
        "arrays",
    }
    docs_path = write_input_table(tmp_path / "docs", doc_id=[0, 1], text=[ONE, TWO])
    actual = collect_by_id(
        jobs.score_documents(
            spark, docs_path, model_path, str(tmp_path / "output")
        ).read("scores")
    )
    for doc_id, text in enumerate([ONE, TWO]):
        n_tokens, *_, score = ReferenceKatzModel([ONE, None], 3).row(text)
        assert actual[doc_id]["perplexity"] == pytest.approx(10 ** (-score / n_tokens))


@pytest.mark.parametrize(
    "exact, expected", [(True, (7, 1, 2, 30.0)), (False, (7, 1, 0, 1.0))]
)
def test_search_uses_similarity_metric_of_saved_index(spark, tmp_path, exact, expected):
    vectors_path = write_input_table(
        tmp_path / "vectors",
        vec_id=[0, 1, 2],
        embedding=[[2.0, 0.0], [0.0, 1.0], [30.0, 40.0]],
    )
    index_path = jobs.index_vectors(
        spark, vectors_path, str(tmp_path / "index"), exact=exact
    ).location
    queries_path = write_input_table(
        tmp_path / "queries", query_id=[7], embedding=[[1.0, 0.0]]
    )
    result = jobs.search_vectors(
        spark, queries_path, index_path, str(tmp_path / "output"), k=1
    )
    assert sorted_rows(result.read("neighbours")) == [expected]
