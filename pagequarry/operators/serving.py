"""DataFrame transformations for the four service endpoints and for answering standalone questions.

Duplicate requests are embedded, searched and answered once, and the result is joined back to each request.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.ids import question_key
from pagequarry.functions.lists import collect_ordered_list
from pagequarry.functions.messages import build_response, serialize_response
from pagequarry.operators.embedding import Embedding, repartition_and_embed
from pagequarry.operators.generation import Generation, with_answer, with_prompt
from pagequarry.operators.joins import lookup_join, union_by_name
from pagequarry.operators.ranking import top_k
from pagequarry.operators.requests import (
    ANSWER,
    EMBED,
    GENERATE,
    SEARCH,
    filter_accepted,
)
from pagequarry.operators.results import (
    RESULT_COLUMNS,
    attach_metadata,
    find_oversized_results,
    build_search_responses,
    with_contexts,
    with_collected_list,
)
from pagequarry.operators.search import require_same_model, search_texts, search_vectors
from pagequarry.runtime import materialize, materialize_table, run_concurrently
from pagequarry.sources.index import SearchIndex

REPLY_TOO_LARGE = "reply_too_large"
# Searches for the same text share one result list up to this top_k. A larger top_k gets its own list, so that
# smaller searches are not joined to it.
_MAX_SHARED_TOP_K = 20


def embed_request_texts(
    requests: DataFrame, embedding: Embedding = Embedding()
) -> DataFrame:
    """Return (request_id, text_index, embedding) for each request text. Long lists are distributed across tasks."""
    texts = requests.select(
        "request_id", F.posexplode("texts").alias("text_index", "text")
    )
    return repartition_and_embed(texts, "text", embedding).drop("text")


def build_embedding_responses(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build one ``response`` per request, with its vectors in the order of its texts."""
    ordered_embeddings = collect_ordered_list("embedding", "text_index")
    nested = with_collected_list(
        requests.select("request_id"),
        vectors,
        "request_id",
        "embeddings",
        ordered_embeddings,
    )
    return nested.select("request_id", build_response("embeddings"))


def build_answer_responses(answers: DataFrame) -> DataFrame:
    """Build one ``response`` per request, containing only its answer."""
    return answers.select("request_id", build_response("answer"))


def generate_for_requests(
    requests: DataFrame, generation: Generation = Generation()
) -> DataFrame:
    """Return (request_id, prompt, answer), generated from the contexts supplied in each request."""
    prompts = with_prompt(
        requests.withColumnRenamed("texts", "contexts"), generation.instruction
    )
    return with_answer(prompts.select("request_id", "prompt"), generation)


def retrieve_passages(
    requests: DataFrame,
    key: str,
    index: SearchIndex,
    embedding: Embedding = Embedding(),
) -> DataFrame:
    """Return the ranked passages for each (``key``, query, top_k)."""
    request_mapping, questions = _deduplicate_questions(
        requests, key, _MAX_SHARED_TOP_K
    )
    return _fan_out_results(
        request_mapping, search_texts(questions, index, embedding), key
    )


def retrieve_and_answer(
    requests: DataFrame,
    key: str,
    index: SearchIndex,
    embedding: Embedding = Embedding(),
    generation: Generation = Generation(),
) -> DataFrame:
    """Return (``key``, n_contexts, sources, prompt, answer) for each (``key``, query, top_k), even with no hits.

    If the passages are too large for one prompt, all columns except ``key`` are null; see ``filter_answered`` and
    ``select_unanswered``.
    """
    request_mapping, questions = _deduplicate_questions(requests, key)
    results = materialize(search_texts(questions, index, embedding))
    oversized = find_oversized_results(results, "query_id")
    questions, results = (
        df.join(oversized, "query_id", "left_anti") for df in (questions, results)
    )
    retrieved = with_collected_list(
        questions,
        results,
        "query_id",
        "passages",
        collect_ordered_list(F.struct("content", "source"), "rank"),
    )
    prompts = with_prompt(
        retrieved.withColumn("contexts", F.col("passages.content")),
        generation.instruction,
    )
    prompts = prompts.select(
        "query_id", "n_contexts", F.col("passages.source").alias("sources"), "prompt"
    )
    columns = ["n_contexts", "sources", "prompt", "answer"]
    return _fan_out(
        request_mapping, with_answer(prompts, generation), key, columns, "left"
    )


def filter_answered(answers: DataFrame) -> DataFrame:
    """Return the rows from ``retrieve_and_answer`` that have an answer."""
    return answers.dropna(subset="answer")


def select_unanswered(answers: DataFrame, key: str) -> DataFrame:
    """Return (``key``, reason) for the rows from ``retrieve_and_answer`` that have no answer."""
    return to_failure_rows(
        answers.filter(F.col("answer").isNull()), REPLY_TOO_LARGE, key
    )


def to_failure_rows(df: DataFrame, reason: str, key: str = "request_id") -> DataFrame:
    """Return (``key``, reason) for rows that were accepted but could not be served."""
    return df.select(key, F.lit(reason).alias("reason"))


@dataclass(frozen=True)
class ServingResult:
    """Output of ``serve``: one row per item in ``replies``, JSON in ``responses`` and failure reasons in ``failed``."""

    replies: DataFrame
    responses: DataFrame
    failed: DataFrame


def serve(
    requests: DataFrame,
    index: SearchIndex,
    embedding: Embedding = Embedding(),
    generation: Generation = Generation(),
) -> ServingResult:
    """Serve distinct, decoded requests for all four endpoints with one index scan and one generator pass.

    A model error or an oversized reply fails only the affected request. Failed requests, rejected requests and
    requests whose reply is an empty list each have a single row in ``replies``, with item 0.
    """
    require_same_model(index, embedding)
    tolerant_embedding = replace(embedding, on_error="isolate")
    has_vector = F.array_size("embedding") > 0

    def filter_by_endpoint(*endpoints: str) -> DataFrame:
        return filter_accepted(requests).filter(F.col("endpoint").isin(*endpoints))

    def exclude_failed(failed: DataFrame, df: DataFrame) -> DataFrame:
        return df.join(failed.select("request_id"), "request_id", "left_anti")

    request_mapping, questions = _deduplicate_questions(
        filter_by_endpoint(SEARCH, ANSWER), "request_id", _MAX_SHARED_TOP_K
    )
    vectors, questions = run_concurrently(
        requests.sparkSession,
        lambda: materialize(
            embed_request_texts(filter_by_endpoint(EMBED), tolerant_embedding)
        ),
        lambda: materialize(
            repartition_and_embed(questions, "query", tolerant_embedding)
        ),
    )
    passages = attach_metadata(
        search_vectors(questions.filter(has_vector), index, embedding.name),
        index.metadata,
    )
    results = materialize(_fan_out_results(request_mapping, passages, "request_id"))
    oversized = find_oversized_results(results, "request_id")
    embed_failures = request_mapping.join(
        questions.filter(~has_vector), "query_id", "left_semi"
    ).selectExpr("asker as request_id")

    answer_requests = exclude_failed(
        union_by_name(oversized, embed_failures), filter_by_endpoint(ANSWER)
    )
    retrieved_contexts = with_contexts(
        answer_requests, exclude_failed(oversized, results), "request_id"
    )
    supplied_contexts = filter_by_endpoint(GENERATE).withColumnRenamed(
        "texts", "contexts"
    )
    prompts = with_prompt(
        union_by_name(retrieved_contexts, supplied_contexts), generation.instruction
    )
    answers = materialize(
        with_answer(
            prompts.select("request_id", "prompt"), generation, tolerant=True
        ).drop("prompt")
    )
    failed = union_by_name(
        to_failure_rows(
            union_by_name(vectors.filter(~has_vector), embed_failures),
            "embedder_failed",
        ),
        to_failure_rows(oversized, REPLY_TOO_LARGE),
        to_failure_rows(answers.filter(F.col("answer").isNull()), "generator_failed"),
    )
    failed = materialize_table(failed.distinct())

    embed_requests, search_requests = (
        exclude_failed(failed, filter_by_endpoint(endpoint))
        for endpoint in (EMBED, SEARCH)
    )
    vectors = exclude_failed(failed, vectors)
    answers = exclude_failed(failed, answers)
    results = results.join(search_requests, "request_id", "left_semi")
    items = union_by_name(
        vectors.selectExpr("request_id", "text_index + 1 as item", "embedding"),
        results.selectExpr("request_id", "rank as item", "score", "content", "source"),
        answers.withColumn("item", F.lit(1)),
    )
    request_status = requests.selectExpr(
        "request_id", "endpoint", "reason is null as accepted"
    )
    replies = request_status.join(items, "request_id", "left").fillna({"item": 0})
    responses = [
        build_embedding_responses(embed_requests, vectors),
        build_search_responses(search_requests, results),
        build_answer_responses(answers),
    ]
    return ServingResult(
        replies.select(
            "request_id", "item", *replies.drop("request_id", "item").columns
        ),
        union_by_name(
            *(
                df.withColumn("response", serialize_response("response"))
                for df in responses
            )
        ),
        failed,
    )


def _deduplicate_questions(
    requests: DataFrame, key: str, max_shared_top_k: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the request-to-question mapping and the distinct questions.

    Requests with the same text and a top_k up to ``max_shared_top_k`` share one question, with their largest top_k.
    """
    query_id = question_key(
        "query", F.greatest("top_k", F.lit(max_shared_top_k))
    ).alias("query_id")
    keyed = requests.select(F.col(key).alias("asker"), query_id, "query", "top_k")
    return keyed.drop("query"), keyed.groupBy("query_id", "query").agg(
        F.max("top_k").alias("top_k")
    )


def _fan_out_results(
    request_mapping: DataFrame, results: DataFrame, key: str
) -> DataFrame:
    return top_k(
        _fan_out(request_mapping, results, key, [*RESULT_COLUMNS, "top_k"])
    ).drop("top_k")


def _fan_out(
    request_mapping: DataFrame,
    replies: DataFrame,
    key: str,
    columns: list[str],
    how: str = "inner",
) -> DataFrame:
    return lookup_join(
        request_mapping, materialize_table(replies), "query_id", how
    ).select(F.col("asker").alias(key), *columns)
