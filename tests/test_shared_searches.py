"""Check that requests with the same query text share a search and each still gets its own top-k results."""

import json

import numpy as np
import pytest

from pagequarry.models.embedders import hashing_embedder
from pagequarry.operators import search, serving
from pagequarry.operators.knn import nearest
from pagequarry.operators.requests import parse_requests
from pagequarry.schemas import API_REQUESTS
from tests.support import timestamp_at, frame, numbered_words, sorted_rows
from tests.test_knn import brute_force_search, tables

# Synthetic passages and requests.
PASSAGES = [numbered_words(4, start) for start in range(30)]
SEARCH_REQUESTS = [
    ("w3 w4", 1),
    ("w3 w4", 3),
    ("w3 w4", 3),
    ("w3 w4", 10),
    ("w3 w4", 1000),
    ("w20", 2),
]


@pytest.fixture
def searched_depths(monkeypatch) -> list[int]:
    top_ks = []

    def nearest_spy(queries, corpus, **options):
        top_ks.extend(top_k for (top_k,) in sorted_rows(queries, "top_k"))
        return nearest(queries, corpus, **options)

    monkeypatch.setattr(search, "nearest", nearest_spy)
    return top_ks


@pytest.fixture
def requests(spark):
    bodies = [
        json.dumps({"query": query, "top_k": top_k}) for query, top_k in SEARCH_REQUESTS
    ]
    rows = [
        (request_id, timestamp_at(), 1, "/search", body)
        for request_id, body in enumerate(bodies)
    ]
    return parse_requests(frame(spark, API_REQUESTS, rows))


@pytest.fixture
def index(spark):
    rows = [(chunk_id, text, "a.pdf") for chunk_id, text in enumerate(PASSAGES)]
    return search.build_text_index(
        spark.createDataFrame(rows, "chunk_int_id long, content string, source string")
    )


def expected_results() -> list[tuple]:
    texts, top_ks = map(list, zip(*SEARCH_REQUESTS))
    queries, corpus = tables(
        hashing_embedder(texts),
        top_ks,
        hashing_embedder(PASSAGES),
        np.arange(len(PASSAGES)),
    )
    return [
        (request_id, rank, PASSAGES[chunk_id], score)
        for request_id, rank, chunk_id, score in brute_force_search(queries, corpus, 6)
    ]


def test_serve_deduplicates_searches_across_top_k_values(
    requests, index, searched_depths
):
    replies = serving.serve(requests, index).replies
    assert (
        sorted_rows(replies, "request_id", "item", "content", "score")
        == expected_results()
    )
    assert searched_depths == [2, 10, 1000]


def test_retrieve_passages_deduplicates_searches_across_top_k_values(
    requests, index, searched_depths
):
    results = serving.retrieve_passages(requests, "request_id", index)
    assert (
        sorted_rows(results, "request_id", "rank", "content", "score")
        == expected_results()
    )
    assert searched_depths == [2, 10, 1000]
