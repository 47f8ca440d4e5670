"""Structured Streaming jobs for search and question answering over incoming questions, requests and chunks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagequarry.functions.vectors import is_valid_vector
from pagequarry.operators.embedding import Embedding
from pagequarry.operators.generation import Generation
from pagequarry.operators.knn import nearest
from pagequarry.operators.ranking import get_max_top_k, rank_hits, top_k
from pagequarry.operators.requests import (
    ANSWER,
    filter_accepted,
    to_search_queries,
    decode_requests,
    rejected_requests,
    valid_questions,
)
from pagequarry.operators.serving import (
    retrieve_and_answer,
    filter_answered,
    serve,
    select_unanswered,
)
from pagequarry.plans.serving import build_search_tables, load_text_index
from pagequarry.runtime import materialize
from pagequarry.schemas import API_REQUESTS, DIMENSION, EMBEDDED_CHUNKS, QUESTIONS
from pagequarry.sources.index import SearchIndex, open_index
from pagequarry.sources.publishing import Published, Replace
from pagequarry.sources.tables import Input, load
from pagequarry.streaming.running import Pace, process_once_per_key


def stream_search(
    spark: SparkSession,
    questions: Input,
    index: str,
    output: str,
    *,
    follow: bool = False,
    embedder: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Search the index for a stream of embedded questions and append to the tables that ``search_questions`` writes.

    The index is opened at startup. With ``follow``, each micro-batch uses the latest complete version, so a new index
    is picked up without a restart. Every row records the ``index_version`` that was searched. The stream stops if a
    new index version uses a different ``embedder``.
    """
    initial_index = open_index(spark, index, embedder)

    def search_batch(new_questions_df: DataFrame) -> dict[str, DataFrame]:
        current_index = (
            open_index(spark, index, initial_index.embedder)
            if follow
            else initial_index
        )
        tables = build_search_tables(new_questions_df, current_index)
        return {
            name: df.withColumn("index_version", F.lit(current_index.version))
            for name, df in tables.items()
        }

    stream_df = pace.read(spark, questions, QUESTIONS)
    return pace.start(
        stream_df,
        output,
        "search",
        lambda batch_df: process_once_per_key(
            batch_df, "query_id", output, search_batch
        ),
    )


def stream_answers(
    spark: SparkSession,
    requests: Input,
    index: str,
    output: str,
    *,
    reembed: bool = False,
    embedding: Embedding = Embedding(),
    generation: Generation = Generation(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Process each /answer request exactly once, writing ``answers``, ``rejected_requests`` and ``failed_requests``."""
    search_index = _prepare_search_index(spark, index, reembed, embedding)

    def answer_batch(new_requests_df: DataFrame) -> dict[str, DataFrame]:
        answers_df = retrieve_and_answer(
            filter_accepted(new_requests_df),
            "request_id",
            search_index,
            embedding,
            generation,
        )
        failed_df = select_unanswered(answers_df, "request_id")
        return {
            "answers": filter_answered(answers_df),
            "rejected_requests": rejected_requests(new_requests_df),
            "failed_requests": failed_df,
        }

    stream_df = decode_requests(
        pace.read(spark, requests, API_REQUESTS).filter(F.col("endpoint") == ANSWER)
    )
    return pace.start(
        stream_df,
        output,
        "answers",
        lambda batch_df: process_once_per_key(
            batch_df, "request_id", output, answer_batch
        ),
    )


def stream_serve_requests(
    spark: SparkSession,
    requests: Input,
    index: str,
    output: str,
    *,
    reembed: bool = False,
    embedding: Embedding = Embedding(),
    generation: Generation = Generation(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Serve all four endpoints from one stream of raw requests, processing each request exactly once.

    Each micro-batch appends to ``replies`` (one row per reply item) and ``responses`` (each reply as a JSON string).
    Malformed requests go to ``rejected_requests``, and requests that could not be served go to ``failed_requests``.
    """
    search_index = _prepare_search_index(spark, index, reembed, embedding)

    def serve_batch(new_requests_df: DataFrame) -> dict[str, DataFrame]:
        result = serve(new_requests_df, search_index, embedding, generation)
        dead_letter_tables = {
            "rejected_requests": rejected_requests(new_requests_df),
            "failed_requests": result.failed,
        }
        return {
            "replies": result.replies,
            "responses": result.responses,
            **dead_letter_tables,
        }

    stream_df = decode_requests(pace.read(spark, requests, API_REQUESTS))
    return pace.start(
        stream_df,
        output,
        "serve",
        lambda batch_df: process_once_per_key(
            batch_df, "request_id", output, serve_batch
        ),
    )


def stream_standing_questions(
    spark: SparkSession,
    chunks: Input,
    questions: Input,
    output: str,
    *,
    dimension: int = DIMENSION,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Incrementally update ``best_passages`` for a table of saved questions as chunks arrive.

    Only the new micro-batch is searched, and its hits are merged into the existing top-k results. A redelivered chunk
    is either still in the top k or permanently outranked, so there is no need to track previously seen chunks.
    """
    queries_df = materialize(
        to_search_queries(valid_questions(load(spark, questions, QUESTIONS), dimension))
    )
    max_top_k = get_max_top_k(queries_df)
    chunk_columns = ["chunk_int_id", "chunk_id", "source"]

    def update_best_passages(batch_df: DataFrame) -> None:
        target = Published.open(batch_df.sparkSession, output)
        candidates_df = nearest(queries_df, batch_df.dropDuplicates(["chunk_id"])).drop(
            "rank"
        )
        if (existing_df := target.find("best_passages")) is not None:
            candidates_df = candidates_df.unionByName(
                existing_df.drop("rank")
            ).dropDuplicates(["query_id", "chunk_id"])
        top_hits_df = top_k(
            rank_hits(
                candidates_df.join(queries_df.drop("embedding"), "query_id"),
                chunk_columns,
                2 * max_top_k,
            )
        )
        target.publish(
            best_passages=Replace(
                top_hits_df.select("query_id", "rank", *chunk_columns, "score")
            )
        )

    stream_df = pace.read(spark, chunks, EMBEDDED_CHUNKS).filter(
        is_valid_vector("embedding", dimension)
    )
    return pace.start(
        stream_df.select(*chunk_columns, "embedding"),
        output,
        "standing",
        update_best_passages,
    )


def _prepare_search_index(
    spark: SparkSession, index: str, reembed: bool, embedding: Embedding
) -> SearchIndex:
    search_index = load_text_index(spark, index, reembed, embedding)
    return (
        replace(search_index, vectors=materialize(search_index.vectors))
        if reembed
        else search_index
    )
