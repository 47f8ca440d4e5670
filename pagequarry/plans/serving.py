"""Batch versions of the API services. Each job processes a whole request log or question table.

Jobs that read raw requests publish ``rejected_requests``, and ``responses`` as JSON Lines of request_id and response.
Requests and questions whose passages exceed the response size limit go to ``failed_requests`` or ``failed_questions``.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.operators import requests as asked
from pagequarry.operators import serving
from pagequarry.operators.embedding import Embedding
from pagequarry.operators.generation import Generation, with_answer, with_prompt
from pagequarry.operators.hit_log import logged_results
from pagequarry.operators.knn import nearest
from pagequarry.operators.results import (
    attach_metadata,
    find_oversized_results,
    build_search_responses,
    with_contexts,
)
from pagequarry.operators.search import build_text_index
from pagequarry.operators.slices import with_row_number
from pagequarry.runtime import job, materialize, materialize_table
from pagequarry.schemas import API_REQUESTS, HIT_LOG, QUESTION_TEXTS, QUESTIONS
from pagequarry.sources.index import SearchIndex, open_index, open_metadata
from pagequarry.sources.publishing import Append, Published, Replace
from pagequarry.sources.tables import Input, load

CHECKPOINT_INTERVAL = 1_000_000


@job
def parse_requests(spark: SparkSession, requests: Input, output: str) -> Published:
    """Parse a raw request log into ``parsed_requests``, applying defaults and flagging rejected requests."""
    parsed_df = _load_parsed_requests(spark, requests)
    flagged_df = parsed_df.selectExpr(
        "request_id",
        "endpoint",
        "reason is null as accepted",
        "query",
        "top_k",
        "texts",
    )
    return Published.open(spark, output).publish(
        parsed_requests=Replace(flagged_df),
        rejected_requests=Replace(asked.rejected_requests(parsed_df)),
    )


@job
def embed_requests(
    spark: SparkSession,
    requests: Input,
    output: str,
    *,
    embedding: Embedding = Embedding(),
) -> Published:
    """Process /embed requests. ``embeddings`` has one vector per text, keyed by its position in the request."""
    parsed_df = _load_parsed_requests(spark, requests, asked.EMBED)
    vectors_df = materialize(
        serving.embed_request_texts(asked.filter_accepted(parsed_df), embedding)
    )
    responses_df = serving.build_embedding_responses(
        asked.filter_accepted(parsed_df), vectors_df
    )
    return _publish_responses(
        output, parsed_df, responses_df, embeddings=Replace(vectors_df)
    )


@job
def search_requests(
    spark: SparkSession,
    requests: Input,
    index: str,
    output: str,
    *,
    reembed: bool = False,
    embedding: Embedding = Embedding(),
) -> Published:
    """Process /search requests. ``results`` has the ranked passages for each request.

    Set ``reembed`` if the index was built with a different embedder; its chunks are then re-embedded for this run.
    """
    search_index = load_text_index(spark, index, reembed, embedding)
    parsed_df = _load_parsed_requests(spark, requests, asked.SEARCH)
    results_df = serving.retrieve_passages(
        asked.filter_accepted(parsed_df), "request_id", search_index, embedding
    )
    failed_df = serving.to_failure_rows(
        find_oversized_results(results_df, "request_id"), serving.REPLY_TOO_LARGE
    )
    requests = asked.filter_accepted(parsed_df).join(
        failed_df, "request_id", "left_anti"
    )
    responses_df = build_search_responses(
        requests, results_df.join(failed_df, "request_id", "left_anti")
    )
    return _publish_responses(
        output,
        parsed_df,
        responses_df,
        results=Replace(results_df),
        failed_requests=Replace(failed_df),
    )


@job
def generate_requests(
    spark: SparkSession,
    requests: Input,
    output: str,
    *,
    generation: Generation = Generation(),
) -> Published:
    """Process /generate requests. ``answers`` has a prompt and an answer based on the contexts in each request."""
    parsed_df = _load_parsed_requests(spark, requests, asked.GENERATE)
    answers_df = materialize(
        serving.generate_for_requests(asked.filter_accepted(parsed_df), generation)
    )
    return _publish_responses(
        output,
        parsed_df,
        serving.build_answer_responses(answers_df),
        answers=Replace(answers_df),
    )


@job
def answer_requests(
    spark: SparkSession,
    requests: Input,
    index: str,
    output: str,
    *,
    reembed: bool = False,
    embedding: Embedding = Embedding(),
    generation: Generation = Generation(),
) -> Published:
    """Process /answer requests. ``answers`` has one row per request, generated from its retrieved passages."""
    search_index = load_text_index(spark, index, reembed, embedding)
    parsed_df = _load_parsed_requests(spark, requests, asked.ANSWER)
    answers_df = serving.retrieve_and_answer(
        asked.filter_accepted(parsed_df),
        "request_id",
        search_index,
        embedding,
        generation,
    )
    answers_df, failed_write = serving.filter_answered(answers_df), Replace(
        serving.select_unanswered(answers_df, "request_id")
    )
    return _publish_responses(
        output,
        parsed_df,
        serving.build_answer_responses(answers_df),
        answers=Replace(answers_df),
        failed_requests=failed_write,
    )


@job
def render_search_responses(
    spark: SparkSession, hit_log: Input, index: str, output: str
) -> Published:
    """Export each logged search as the JSON response that was returned to the caller."""
    log_df = load(spark, hit_log, HIT_LOG)
    responses_df = build_search_responses(
        log_df.select("request_id").distinct(),
        logged_results(log_df, open_metadata(spark, index)),
    )
    return Published.open(spark, output).publish(
        responses=Replace(responses_df, "json")
    )


@job
def search_questions(
    spark: SparkSession,
    questions: Input,
    index: str,
    output: str,
    *,
    embedder: str | None = None,
) -> Published:
    """Search the index's stored vectors for each row of a table of embedded questions.

    Publishes ``results``, ``invalid_questions`` and ``orphan_hits`` (hits that occupy a rank but have no metadata).
    If given, ``embedder`` names the model that embedded the questions and must match the index's embedder.
    """
    tables = build_search_tables(
        load(spark, questions, QUESTIONS), open_index(spark, index, embedder)
    )
    return Published.open(spark, output).publish(
        **{name: Replace(df) for name, df in tables.items()}
    )


def build_search_tables(
    questions: DataFrame, index: SearchIndex
) -> dict[str, DataFrame]:
    """Return the three output tables of ``search_questions``, keyed by name."""
    validated_df = asked.validate_questions(
        questions, asked.DEFAULT_SEARCH_TOP_K, index.dimension
    )
    hits_df = nearest(
        asked.to_search_queries(asked.filter_accepted(validated_df)),
        index.stored_vectors(),
    )
    enriched_df = materialize(
        attach_metadata(hits_df, index.metadata, keep_orphans=True)
    )
    is_orphan = F.col("source").isNull()
    return {
        "results": enriched_df.filter(~is_orphan),
        "orphan_hits": enriched_df.filter(is_orphan).drop("content", "source"),
        "invalid_questions": asked.invalid_questions(validated_df),
    }


@job
def answer_questions(
    spark: SparkSession,
    questions: Input,
    index: str,
    output: str,
    *,
    save_every: int = CHECKPOINT_INTERVAL,
    generation: Generation = Generation(),
    embedder: str | None = None,
    run_id: str | None = None,
) -> Published:
    """Answer a table of embedded questions from the index, including questions with no search hits.

    Generation is expensive, so ``answers`` is checkpointed every ``save_every`` questions. An interrupted run resumes
    when restarted with the same ``run_id``, reusing saved answers whose prompt is unchanged. Any other run starts from
    scratch.
    """
    target = Published.open(spark, output)
    should_resume = target.notes.get("run_id") == run_id and (
        run_id is not None or target.notes.get("unfinished")
    )
    prompts_df, error_writes = _prepare_prompts(
        load(spark, questions, QUESTIONS),
        open_index(spark, index, embedder),
        generation,
    )
    return _save_answers(
        target if should_resume else target.cleared(),
        prompts_df,
        error_writes,
        generation,
        save_every,
        run_id,
    )


@job
def refresh_answers(
    spark: SparkSession,
    questions: Input,
    index: str,
    answers: str,
    *,
    save_every: int = CHECKPOINT_INTERVAL,
    generation: Generation = Generation(),
    embedder: str | None = None,
) -> Published:
    """Incrementally update saved ``answers`` after the index, the questions or the instruction have changed.

    Answers are generated only for new or changed prompts, and answers to removed questions are deleted.
    ``replaced_answers`` holds the answers this refresh overwrote. If interrupted, repeat the same call to resume.
    """
    prompts_df, error_writes = _prepare_prompts(
        load(spark, questions, QUESTIONS),
        open_index(spark, index, embedder),
        generation,
    )
    return _save_answers(
        Published.open(spark, answers),
        prompts_df,
        error_writes,
        generation,
        save_every,
        None,
    )


@job
def answer_texts(
    spark: SparkSession,
    questions: Input,
    index: str,
    output: str,
    *,
    embedding: Embedding = Embedding(),
    generation: Generation = Generation(),
    run_id: str | None = None,
) -> Published:
    """Answer a table of plain-text questions (query_id, query, top_k), embedding them with the index's embedder."""
    validated_df = asked.validate_questions(
        load(spark, questions, QUESTION_TEXTS), asked.DEFAULT_ANSWER_TOP_K, None
    )
    answers_df = serving.retrieve_and_answer(
        asked.filter_accepted(validated_df),
        "query_id",
        open_index(spark, index),
        embedding,
        generation,
    )
    return Published.open(spark, output).publish(
        {"run_id": run_id},
        answers=Replace(serving.filter_answered(answers_df)),
        failed_questions=Replace(serving.select_unanswered(answers_df, "query_id")),
        invalid_questions=Replace(asked.invalid_questions(validated_df)),
    )


def load_text_index(
    spark: SparkSession, index: str, reembed: bool, embedding: Embedding
) -> SearchIndex:
    """Load an index for searching with the given embedder, re-embedding its chunks if ``reembed`` is set."""
    if reembed:
        return build_text_index(open_metadata(spark, index), embedding)
    return open_index(spark, index, embedding.name)


def _prepare_prompts(
    questions: DataFrame, index: SearchIndex, generation: Generation
) -> tuple[DataFrame, dict[str, Replace]]:
    """Return (query_id, n_contexts, prompt) for answerable questions, and the writes for invalid and failed ones."""
    validated_df = asked.validate_questions(
        questions, asked.DEFAULT_ANSWER_TOP_K, index.dimension
    )
    valid_df = asked.filter_accepted(validated_df)
    results_df = materialize(
        attach_metadata(
            nearest(asked.to_search_queries(valid_df), index.stored_vectors()),
            index.metadata,
        )
    )
    failed_df = serving.to_failure_rows(
        find_oversized_results(results_df, "query_id"),
        serving.REPLY_TOO_LARGE,
        "query_id",
    )
    contexts_df = with_contexts(
        *(df.join(failed_df, "query_id", "left_anti") for df in (valid_df, results_df))
    )
    error_writes = {
        "invalid_questions": Replace(asked.invalid_questions(validated_df)),
        "failed_questions": Replace(failed_df),
    }
    return (
        materialize(
            with_prompt(contexts_df, generation.instruction).select(
                "query_id", "n_contexts", "prompt"
            )
        ),
        error_writes,
    )


def _save_answers(
    target: Published,
    prompts_df: DataFrame,
    first_batch_writes: dict,
    generation: Generation,
    save_every: int,
    run_id: str | None,
) -> Published:
    """Sync ``answers`` to exactly these prompts, generating and publishing the missing answers in batches."""
    saved_df = target.find("answers")
    pending_df = prompts_df
    removed_ids = None
    if saved_df is not None:
        hashed_saved_df, hashed_prompts_df = (
            df.withColumn("digest", F.sha2("prompt", 256))
            for df in (saved_df, prompts_df)
        )
        pending_df = materialize(
            hashed_prompts_df.join(
                hashed_saved_df, ["query_id", "digest"], "left_anti"
            ).drop("digest")
        )
        removed_ids = saved_df.select("query_id").join(
            prompts_df, "query_id", "left_anti"
        )
    batches = _split_into_batches(pending_df, save_every)
    for batch_number, batch_df in enumerate(batches, 1):
        ids_to_delete = None
        if saved_df is not None:
            ids_to_delete = batch_df.select("query_id").union(
                removed_ids if batch_number == 1 else removed_ids.limit(0)
            )
            replaced_df = saved_df.select("query_id", "answer").join(
                batch_df, "query_id", "left_semi"
            )
            first_batch_writes["replaced_answers"] = (
                Append(replaced_df)
                if target.notes.get("unfinished")
                else Replace(replaced_df)
            )
        version_metadata = {"run_id": run_id, "unfinished": batch_number < len(batches)}
        target = target.publish(
            version_metadata,
            answers=Append(with_answer(batch_df, generation), ids_to_delete),
            **first_batch_writes,
        )
        first_batch_writes = {}
    return target


def _split_into_batches(df: DataFrame, batch_size: int) -> list[DataFrame]:
    """Split rows into batches of at most ``batch_size``, materialized in order so each batch scans few extra rows."""
    n_batches = math.ceil(df.count() / batch_size)
    if n_batches <= 1:
        return [df]
    numbered_df = materialize_table(
        with_row_number(df.withColumn("all", F.lit(0)), "all", ["query_id"], "number")
    )
    predicates = (
        F.col("number").between(i * batch_size + 1, (i + 1) * batch_size)
        for i in range(n_batches)
    )
    return [
        numbered_df.filter(predicate).select(*df.columns) for predicate in predicates
    ]


def _load_parsed_requests(
    spark: SparkSession, requests: Input, *endpoints: str
) -> DataFrame:
    parsed_df = asked.parse_requests(load(spark, requests, API_REQUESTS), *endpoints)
    return materialize(
        parsed_df.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    )


def _publish_responses(
    output: str, parsed_df: DataFrame, responses_df: DataFrame, **writes: Replace
) -> Published:
    return Published.open(parsed_df.sparkSession, output).publish(
        responses=Replace(responses_df, "json"),
        rejected_requests=Replace(asked.rejected_requests(parsed_df)),
        **writes,
    )
