import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagequarry.llm import queries
from pagequarry.llm.katz import fit_katz, score_texts
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import data_folder, sorted_rows

START = "<start>"
END = "<end>"
UNKNOWN = "<unknown>"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """Textbook implementation of Katz backoff, using dictionaries and recursion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        counts_of_counts = defaultdict(Counter)
        for text in texts:
            for history, word in self.steps(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][word] += 1
        for history, counts in self.followers.items():
            counts_of_counts[len(history)].update(counts.values())
        self.spectra, self.state = counts_of_counts, cache(self._state)

    def steps(self, text: str | None) -> list:
        tokens = [START, *tokenize(text)]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def discount(self, n: Counter, count: int) -> float:
        if count > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio <= 1 else 1

    def _state(self, history: tuple) -> tuple[dict, float]:
        counts = self.followers[history]
        discounted_counts = {
            word: count * self.discount(self.spectra[len(history)], count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        seen_probs = {word: count / total for word, count in discounted_counts.items()}
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in seen_probs)
            if history
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history: tuple, word) -> float:
        seen_probs, backoff_weight = self.state(history)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(history[1:], word) if history else 1
        )

    def row(self, text: str | None) -> tuple:
        unigrams = self.followers[()]
        counts = [unigrams[word] for word in tokenize(text)]
        total = unigrams.total() + len(unigrams) + 1
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.steps(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 1) / total) for count in counts),
            score,
        )


@pytest.mark.parametrize("order, frequent_words", [(2, 1 << 19), (3, 40), (4, 0)])
def test_scores_match_reference_model(spark, order, frequent_words):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 150) for seed in range(40)),
        "only ever this " * 9,
        generate_text(0, 150),
    ]
    texts = [
        *training_texts,
        *(generate_text(seed, 100) for seed in range(50, 60)),
        "only never seen",
        generate_text(70, 20_000),
    ]
    model = fit_katz(
        make_documents_df(spark, training_texts),
        order,
        frequent_words,
        shard_tokens=700,
    )
    actual = collect_by_id(score_texts(make_documents_df(spark, texts), model))
    reference = ReferenceKatzModel(training_texts, order)
    assert (model.discounts[1, 1:3] < 1).all()
    for doc_id, text in enumerate(texts):
        assert tuple(actual[doc_id].values()) == pytest.approx(
            (doc_id, *reference.row(text)), rel=1e-9
        )
    for history, _ in reference.steps("only ever this ka to")[:5]:
        assert sum(
            reference.probability(history, word)
            for word in [*reference.followers[()], UNKNOWN]
        ) == pytest.approx(1)


def test_multi_stage_fan_out_and_shard_replication_preserve_scores(spark, monkeypatch):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 150) for seed in range(40)),
    ]
    texts = [
        *training_texts,
        *[generate_text(0, 150)] * 30,
        *(generate_text(seed, 4000) for seed in range(50, 54)),
    ]
    model = fit_katz(
        make_documents_df(spark, training_texts),
        3,
        frequent_words=40,
        shard_tokens=600,
        fan_out=3,
    )
    # A tiny block size makes the input large relative to the model, so every shard is replicated.
    monkeypatch.setattr("pagequarry.llm.katz.BLOCK_BYTES", 1)
    actual = collect_by_id(score_texts(make_documents_df(spark, texts, 7), model))
    reference = ReferenceKatzModel(training_texts, 3)
    assert model.layout.value.shards > 3 * 3 and len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        assert tuple(actual[doc_id].values()) == pytest.approx(
            (doc_id, *reference.row(text)), rel=1e-9
        )


def test_stored_histories_are_smaller_than_64_bit_hashes(spark):
    words = np.random.default_rng(0).integers(0, 2000, (300, 1000))
    model = fit_katz(
        make_documents_df(spark, [" ".join(map(str, line)) for line in words]), 3
    )
    stored_bytes = sum(
        Path(urlparse(file).path).stat().st_size
        for file in model.histories.inputFiles()
    )
    assert stored_bytes < 8 * len(np.unique(words[:, :-1] * 2000 + words[:, 1:]))


def test_words_differing_by_one_byte_are_distinct_at_any_length(spark):
    # Synthetic words: runs of one letter with a NUL or a different letter inserted at each position.
    words = [
        f"{'a' * pos}{char}{'a' * (size - pos)}"
        for size in range(20)
        for pos in range(size + 1)
        for char in "\0b"
    ]
    model = fit_katz(
        make_documents_df(spark, ["\t".join(words), " \r\n".join(words).upper()])
    )
    assert (model.n_tokens, model.n_distinct) == (2 * len(words) + 2, len(words) + 1)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    docs_df = spark.createDataFrame(
        [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], DOCS_SCHEMA
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("score", "block", "shard", "count")}
    )
    model = fit_katz(docs_df)
    actual = sorted_rows(score_texts(docs_df, model))
    assert [row[:3] for row in actual] == [
        (None, 3, 3),
        (1, 3, 3),
        (1, 3, 3),
        (2, 1, 1),
    ]
    assert actual[0][1:] == actual[1][1:] == actual[2][1:]
    assert score_texts(make_documents_df(spark, []), model).count() == 0
    empty_model = fit_katz(make_documents_df(spark, []))
    assert set(
        sorted_rows(
            score_texts(docs_df, empty_model), "n_known", "unigram_score", "score"
        )
    ) == {(0, 0, 0)}


def test_query_excludes_held_out_documents_from_trigram_training(spark):
    docs = pq.read_table(f"{data_folder('sf0.001')}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in docs
    }
    reference = ReferenceKatzModel(
        [doc["text"] for doc in docs if not held_out[doc["doc_id"]]], 3
    )
    actual = collect_by_id(queries.language_model_scores(spark, data_folder("sf0.001")))
    for doc in docs:
        n_tokens, n_known, *scores = reference.row(doc["text"])
        expected = (
            doc["doc_id"],
            held_out[doc["doc_id"]],
            n_tokens,
            n_known,
            reference.followers[()].total(),
            *scores,
        )
        assert tuple(actual[doc["doc_id"]].values()) == pytest.approx(
            expected, rel=1e-9
        )
