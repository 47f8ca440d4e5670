"""Queries over the API request log and the search hit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.functions.messages import serialize_response
from pagequarry.operators import hit_log, traffic
from pagequarry.operators.chunking import PAGE_KEY, expand_chunk_context
from pagequarry.operators.generation import (
    fit_prompts_to_budget,
    with_answer,
    with_prompt,
)
from pagequarry.operators.joins import lookup_join, semi_join
from pagequarry.operators.requests import ANSWER, SEARCH
from pagequarry.operators.results import with_contexts
from pagequarry.plans import serving as jobs
from pagequarry.queries.folder import Folder
from pagequarry.runtime import materialize_table
from pagequarry.schemas import HIT_LOG, INDEX_METADATA


def attach_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Join logged hits to their text and source, dropping padding and unknown IDs."""
    return hit_log.logged_results(*_read_log_and_metadata(spark, folder))


def orphan_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs in search results that have no metadata, with the number of result slots they waste."""
    return hit_log.orphan_hits(*_read_log_and_metadata(spark, folder))


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prompt and the logged passages, in rank order, for each /answer request."""
    return with_prompt(_with_logged_contexts(spark, folder)).select(
        "request_id", "contexts", "prompt"
    )


def fit_prompt_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompt for each /answer request with as many passages as fit the generator's input limit."""
    prompts = fit_prompts_to_budget(
        Folder(spark, folder).requests(ANSWER),
        attach_metadata(spark, folder),
        "request_id",
    )
    return prompts.select(
        "request_id", "n_contexts", "n_kept", "prompt_words", "prompt"
    )


def answer_logged_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Regenerate the answer to each /answer request from its logged passages."""
    return with_answer(with_prompt(_with_logged_contexts(spark, folder))).select(
        "request_id", "answer"
    )


def render_search_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Render each logged search as a JSON response, with the results nested in rank order."""
    data = Folder(spark, folder)
    responses = jobs.render_search_responses(
        spark, data.path(HIT_LOG), folder, data.output()
    ).read("responses")
    n_results = F.array_size("response.results").alias("n_results")
    return responses.select(
        "request_id", n_results, serialize_response("response").alias("response")
    )


def expand_hit_context(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each logged hit with the adjacent chunks on its page. Each distinct chunk is expanded only once."""
    log, metadata = _read_log_and_metadata(spark, folder)
    expanded = expand_chunk_context(
        semi_join(metadata, log.select("chunk_int_id")), metadata
    )
    passages = materialize_table(expanded.select("chunk_int_id", *PAGE_KEY, "passage"))
    return lookup_join(hit_log.logged_hits(log), passages, "chunk_int_id").select(
        "request_id", "rank", *PAGE_KEY, "passage"
    )


def lost_hit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily result slots lost to padding, stale vectors and duplicates, to show when the index needs compaction."""
    return hit_log.daily_hit_breakdown(*_read_log_and_metadata(spark, folder))


def source_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report retrieval counts and the best score for each indexed document, including those never retrieved."""
    return hit_log.source_usage(*_read_log_and_metadata(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the questions with no close match, which suggest documents missing from the corpus."""
    return hit_log.find_coverage_gaps(
        Folder(spark, folder).requests(SEARCH, ANSWER),
        *_read_log_and_metadata(spark, folder)
    )


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of each search's best distance, which rise when questions drift away from the corpus."""
    return hit_log.score_quantiles(Folder(spark, folder).read(HIT_LOG))


def distinct_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct questions and clients per day and endpoint, for cache sizing."""
    return traffic.distinct_traffic(Folder(spark, folder).requests(SEARCH, ANSWER))


def frequent_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the questions asked often enough to justify precomputing their answers."""
    return traffic.frequent_questions(Folder(spark, folder).requests(SEARCH, ANSWER))


def _read_log_and_metadata(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    data = Folder(spark, folder)
    return data.read(HIT_LOG), data.read(INDEX_METADATA)


def _with_logged_contexts(spark: SparkSession, folder: str) -> DataFrame:
    return with_contexts(
        Folder(spark, folder).requests(ANSWER),
        attach_metadata(spark, folder),
        "request_id",
    )
