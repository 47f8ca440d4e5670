"""Exact nearest-neighbor search over an index. Questions must already be validated by ``operators.requests``."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.lists import collect_ordered_list
from pagequarry.functions.paths import store_path
from pagequarry.functions.times import to_microseconds, time_bucket_index
from pagequarry.operators.arrays import to_list_array, to_matrix
from pagequarry.operators.distances import row_distances
from pagequarry.operators.embedding import (
    Embedding,
    embed_corpus,
    repartition_and_embed,
)
from pagequarry.operators.joins import lookup_join, union_by_name
from pagequarry.operators.knn import nearest
from pagequarry.operators.means import vector_means
from pagequarry.operators.ranking import top_k
from pagequarry.operators.requests import to_search_queries
from pagequarry.operators.results import attach_metadata
from pagequarry.runtime import materialize, materialize_table
from pagequarry.sources.index import SearchIndex, validate_embedder

# Round distances between newly embedded texts to this precision before ranking, so that floating-point noise in the
# model output, which varies with hardware and batch size, rarely affects the order.
TEXT_SCORE_DECIMALS = 6


def build_text_index(
    metadata: DataFrame, embedding: Embedding = Embedding()
) -> SearchIndex:
    """Build an index whose vectors are computed lazily from the chunk text at search time."""
    vectors = embed_corpus(metadata, embedding.strict())
    return SearchIndex(
        vectors, metadata, embedding.dimension, sound=True, embedder=embedding.name
    )


def embed_questions(
    questions: DataFrame, embedding: Embedding = Embedding()
) -> DataFrame:
    """Set each question's ``embedding`` from its raw text."""
    return repartition_and_embed(
        questions.drop("embedding"), "query", embedding.strict()
    )


def find_nearest_to_texts(
    questions: DataFrame, vectors: DataFrame, embedding: Embedding = Embedding()
) -> DataFrame:
    """Return the hits for each (query_id, query, top_k) among ``vectors``, which must come from the same embedder."""
    queries = materialize(to_search_queries(embed_questions(questions, embedding)))
    return nearest(queries, vectors, decimals=TEXT_SCORE_DECIMALS)


def require_same_model(index: SearchIndex, embedding: Embedding) -> None:
    """Raise if the embedder's dimension or name does not match the index."""
    if embedding.dimension != index.dimension:
        raise ValueError(
            f"the embedder has dimension {embedding.dimension}, but the index has {index.dimension}"
        )
    validate_embedder(index.embedder, embedding.name)


def search_vectors(
    questions: DataFrame, index: SearchIndex, embedder: str
) -> DataFrame:
    """Return the hits for questions already embedded by ``embedder``, which must match the index's embedder."""
    validate_embedder(index.embedder, embedder)
    return nearest(
        to_search_queries(questions),
        index.stored_vectors(),
        decimals=TEXT_SCORE_DECIMALS,
    )


def search_texts(
    questions: DataFrame, index: SearchIndex, embedding: Embedding = Embedding()
) -> DataFrame:
    """Return ranked passages for each (query_id, query, top_k). Text is fetched only for the hits."""
    require_same_model(index, embedding)
    return attach_metadata(
        find_nearest_to_texts(questions, index.stored_vectors(), embedding),
        index.metadata,
    )


def search_sources(questions: DataFrame, index: SearchIndex) -> DataFrame:
    """Rank documents by their nearest chunk, so that one long document cannot dominate the results."""
    hits = nearest(
        to_search_queries(questions), index.live_chunks("source"), one_per="source"
    )
    return hits.select("query_id", "rank", "source", "chunk_int_id", "score")


def search_recent(
    questions: DataFrame,
    index: SearchIndex,
    files: DataFrame,
    lookback: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return the nearest chunks of documents modified within ``lookback`` before each question, bounds inclusive.

    Chunks are grouped into time buckets of that length, so a question scans only the two that overlap its window.
    """
    time_columns = {
        "written": F.unix_micros("modified_at"),
        "cell": time_bucket_index("modified_at", lookback),
    }
    chunk_paths = index.metadata.select(
        "chunk_int_id", "source", store_path("source").alias("path")
    )
    chunk_times = lookup_join(
        chunk_paths,
        files.withColumns(time_columns).select("path", *time_columns),
        "path",
    )
    corpus = index.each_vector_once().join(chunk_times.drop("path"), "chunk_int_id")
    asked_at = F.unix_micros("asked_at")
    bucket = time_bucket_index("asked_at", lookback)
    window = {
        "since": asked_at - to_microseconds(lookback),
        "until": asked_at,
        "cells": F.array(bucket - 1, bucket),
    }
    queries = questions.withColumns(window).select(
        "query_id", "top_k", "embedding", *window
    )
    hits = nearest(queries, corpus, eligible=_time_window_mask)
    return hits.select("query_id", "rank", "chunk_int_id", "score", "source")


def _time_window_mask(queries: pa.Table, chunks: pa.Table) -> np.ndarray:
    modified_at = chunks["written"].to_numpy()
    return (queries["since"].to_numpy()[:, None] <= modified_at) & (
        modified_at <= queries["until"].to_numpy()[:, None]
    )


def feedback_search(
    questions: DataFrame, index: SearchIndex, iterations: int = 2, feedback_k: int = 4
) -> DataFrame:
    """Search with pseudo-relevance feedback (Rocchio, 1971), moving each query halfway to the centroid of its hits.

    A query that retrieves the same chunks in two consecutive iterations has converged: further iterations would give
    the same vector and the same hits. Its results are final, and only the remaining queries are searched again.
    """
    live_chunks = index.reusable_live_chunks()
    original_queries = current_queries = to_search_queries(questions)
    feedback, converged_hits = None, []
    for _ in range(iterations):
        previous = feedback
        search_k = (
            feedback_k if feedback is None else F.greatest("top_k", F.lit(feedback_k))
        )
        hits = materialize_table(
            nearest(to_search_queries(current_queries, search_k), live_chunks)
        )
        feedback = hits.filter(F.col("rank") <= feedback_k).select(
            "query_id", "chunk_int_id"
        )
        if previous is not None:
            active_ids = materialize_table(
                feedback.join(previous, feedback.columns, "left_anti")
                .select("query_id")
                .distinct()
            )
            converged = (
                current_queries.select("query_id", "top_k")
                .join(active_ids, "query_id", "left_anti")
                .distinct()
            )
            converged_hits.append(top_k(hits.join(converged, "query_id")).drop("top_k"))
            feedback = feedback.join(active_ids, "query_id", "left_semi")
        centroids = vector_means(
            lookup_join(feedback, live_chunks, "chunk_int_id"), "query_id"
        ).select("query_id", "mean")
        midpoint = F.zip_with("embedding", "mean", lambda x, y: 0.5 * x + 0.5 * y)
        current_queries = materialize(
            to_search_queries(
                original_queries.join(centroids, "query_id").withColumn(
                    "embedding", midpoint
                )
            )
        )
    return union_by_name(nearest(current_queries, live_chunks), *converged_hits)


def diverse_search(
    questions: DataFrame, index: SearchIndex, pool_size: int = 20
) -> DataFrame:
    """Rerank each question's ``pool_size`` nearest chunks by maximal marginal relevance (Carbonell and Goldstein, 1998).

    The nearest chunk is selected first. Each later step selects the chunk that maximizes its distance to the closest
    selected chunk minus its distance to the question.
    """
    live_chunks = index.reusable_live_chunks()
    hits = lookup_join(
        nearest(to_search_queries(questions, pool_size), live_chunks),
        live_chunks,
        "chunk_int_id",
    )
    candidates = collect_ordered_list(
        F.struct("chunk_int_id", "score", "embedding"), "chunk_int_id"
    )
    pools = (
        hits.groupBy("query_id")
        .agg(candidates.alias("pool"))
        .join(questions.select("query_id", "top_k"), "query_id")
    )
    indices = _select_mmr_indices(
        F.col("pool.score"), F.col("pool.embedding"), F.col("top_k")
    )
    selected = pools.select(
        "query_id",
        "pool.chunk_int_id",
        "pool.score",
        F.posexplode(indices).alias("place", "pick"),
    )
    hit_columns = [
        F.col(name)[F.col("pick")].alias(name) for name in ("chunk_int_id", "score")
    ]
    return selected.select("query_id", (F.col("place") + 1).alias("rank"), *hit_columns)


def _select_mmr_indices(scores: Column, vectors: Column, top_k: Column) -> Column:
    """Return candidate pool indices in selection order. Pools are sorted by id, so ties go to the smallest id."""

    @F.arrow_udf("array<int>")
    def select_indices(
        batch_scores: pa.Array, batch_vectors: pa.Array, batch_top_k: pa.Array
    ) -> pa.Array:
        sizes = pc.list_value_length(batch_scores).to_numpy()
        counts = np.minimum(sizes, batch_top_k.to_numpy())
        offsets = np.cumsum(sizes)[:-1]
        selected = []
        pools = np.split(to_matrix(batch_vectors.flatten()), offsets)
        for query_distances, pool, count in zip(
            np.split(batch_scores.flatten().to_numpy(), offsets), pools, counts
        ):
            selected.append(query_distances.argmin())
            distances_to_selected = np.full(len(pool), np.inf)
            for _ in range(count - 1):
                distances_to_selected = np.minimum(
                    distances_to_selected, row_distances(pool, pool[selected[-1]])
                )
                distances_to_selected[selected[-1]] = -np.inf
                selected.append((distances_to_selected - query_distances).argmax())
        return to_list_array(np.array(selected, np.int32), counts)

    return select_indices(scores, vectors, top_k)
