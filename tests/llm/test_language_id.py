import zlib
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagequarry.llm import queries
from pagequarry.llm.language_id import (
    fit_language_model,
    forward_backward,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import data_folder, sorted_rows

# Three synthetic languages that share one syllable.
SYLLABLES = {
    "aa": "ka to mi ra lu na",
    "bb": "sch ein ver ung tz na",
    "cc": "да ли же мо ту na",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*rows, *rows[:5], (None, "aa"), ("stray", None), ("1234", "digits")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    emissions = rng.random((lengths.sum(), 3))
    transitions = rng.random((3, 3))
    posterior = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for word_indices in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(word_indices))), int)
        weights = emissions[word_indices, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, weight in zip(paths, weights / weights.sum()):
            posterior[word_indices, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    for actual, expected in zip(
        forward_backward(emissions, lengths, transitions),
        (posterior, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_detects_code_switching_and_labels_shared_words_from_context(spark, model):
    first = "Kato mira na lumi kara toto miluka"
    second = "Schein na verung"
    [row] = collect_by_id(
        identify_languages(make_documents_df(spark, [f"🙂 {first}, {second}!"]), model)
    ).values()
    assert model.languages == ("aa", "bb", "cc")
    assert [
        (row["text"][span["start"] : span["end"]], span["lang"])
        for span in row["lang_spans"]
    ] == [
        (first, "aa"),
        (second, "bb"),
    ]
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(0.7, abs=0.03))


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['cc'])}"
    predictions_df = identify_languages(make_documents_df(spark, [text]), model)
    assert sorted_rows(predictions_df, "lang_pred", "score") == [
        ("cc", pytest.approx(0.6, abs=0.02))
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂", "ß"]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"score": F.lit("x"), "LANG_PRED": F.lit(1)}
    )
    for doc_id, row in collect_by_id(identify_languages(docs_df, model)).items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])


def test_filter_drops_non_alphabetic_and_evenly_mixed_texts(spark, model):
    monolingual = generate_text(99, 30, SYLLABLES["bb"])
    mixed = " ".join(
        generate_text(99, 30, syllables) for syllables in SYLLABLES.values()
    )
    docs_df = spark.createDataFrame(
        [
            (None, monolingual),
            (1, monolingual),
            (1, monolingual),
            (2, mixed),
            (3, "..."),
            (4, None),
        ],
        DOCS_SCHEMA,
    )
    filtered_df = filter_by_language_score(
        docs_df.withColumn("score", F.lit("x")), model
    )
    assert sorted_rows(filtered_df) == [
        (None, monolingual, "x"),
        (1, monolingual, "x"),
        (1, monolingual, "x"),
    ]


def test_bounded_sample_is_independent_of_row_order(labelled):
    original_model, repartitioned_model = (
        fit_language_model(df, sample_bytes=3000)
        for df in (labelled, labelled.repartition(5))
    )
    np.testing.assert_array_equal(original_model.weights, repartitioned_model.weights)


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert sorted_rows(
        identify_languages(make_documents_df(spark, ["kato"]), empty_model), "lang_pred"
    ) == [("und",)]


def test_held_out_accuracy_on_sample_documents(spark):
    actual = collect_by_id(queries.document_languages(spark, data_folder("sf0.01")))
    docs = pq.read_table(f"{data_folder('sf0.01')}/documents.parquet").to_pylist()
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert len(actual) == len(docs)
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    assert (
        np.mean([actual[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        > 0.97
    )
