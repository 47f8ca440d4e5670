"""Enrich search hits (ids and scores) with text, and build context lists and responses from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry import limits
from pagequarry.functions.lists import collect_ordered_list, coalesce_to_empty_array
from pagequarry.functions.messages import build_response, build_search_result
from pagequarry.operators.joins import lookup_join
from pagequarry.runtime import materialize_table

RESULT_COLUMNS = ["rank", "chunk_int_id", "score", "content", "source"]
_RESULT_OVERHEAD_BYTES = 64


def valid_hits(hits: DataFrame) -> DataFrame:
    """Drop padding rows, which have a null id. Negative ids are valid."""
    return hits.filter(F.col("chunk_int_id").isNotNull())


def attach_metadata(
    hits: DataFrame, metadata: DataFrame, keep_orphans: bool = False
) -> DataFrame:
    """Add each hit's ``content`` and ``source``.

    A hit without metadata is dropped, leaving a gap in the ranks. With ``keep_orphans``, it is kept with nulls instead.
    """
    chunk_texts = metadata.select("chunk_int_id", "content", "source")
    joined = lookup_join(
        hits, chunk_texts, "chunk_int_id", "left" if keep_orphans else "inner"
    )
    return joined.select(*hits.columns, "content", "source")


def find_oversized_results(results: DataFrame, key: str) -> DataFrame:
    """Return the keys whose results are too large to collect into one response or prompt. Usually there are none."""
    total_bytes = F.sum(
        F.octet_length("content") + F.octet_length("source") + _RESULT_OVERHEAD_BYTES
    ).alias("size")
    oversized = (
        results.groupBy(key)
        .agg(total_bytes)
        .filter(F.col("size") > limits.REPLY_BYTES.of(results))
        .select(key)
    )
    # limit(0) tells Spark that the table is empty, so it can optimize away joins with it.
    return materialize_table(oversized) if oversized.count() else oversized.limit(0)


def with_collected_list(
    parent_df: DataFrame,
    items_df: DataFrame,
    key: str,
    column_name: str,
    agg_expr: Column,
) -> DataFrame:
    """Add an array column that aggregates each parent's items with ``agg_expr``; it is empty if there are no items."""
    collected = items_df.groupBy(key).agg(agg_expr.alias(column_name))
    return parent_df.join(collected, key, "left").withColumn(
        column_name, coalesce_to_empty_array(column_name)
    )


def with_contexts(
    questions: DataFrame, results: DataFrame, key: str = "query_id"
) -> DataFrame:
    """Add ``contexts``: the texts of each question's results in rank order, including duplicates."""
    return with_collected_list(
        questions, results, key, "contexts", collect_ordered_list("content", "rank")
    )


def build_search_responses(
    requests: DataFrame, results: DataFrame, key: str = "request_id"
) -> DataFrame:
    """Build one ``response`` per request, with its results nested in rank order."""
    nested = with_collected_list(
        requests.select(key),
        results,
        key,
        "results",
        collect_ordered_list(build_search_result(), "rank"),
    )
    return nested.select(key, build_response("results"))
