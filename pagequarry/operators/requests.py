"""Parsing and validation of raw JSON requests and question tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.messages import (
    as_positive_int,
    as_string,
    as_string_list,
    parse_body_fields,
    is_field_missing,
)
from pagequarry.functions.vectors import vector_rejection_reason
from pagequarry.schemas import DIMENSION

# The service's four endpoints, and the default number of hits for the two that run a search.
EMBED = "/embed"
SEARCH = "/search"
GENERATE = "/generate"
ANSWER = "/answer"
DEFAULT_SEARCH_TOP_K = 5
DEFAULT_ANSWER_TOP_K = 3


def decode_requests(requests: DataFrame) -> DataFrame:
    """Add ``query``, ``top_k`` and ``texts`` from each body, or a rejection ``reason``. Supports streaming input."""
    endpoint = F.col("endpoint")
    fields = F.col("fields")
    runs_search = endpoint.isin(SEARCH, ANSWER)
    requires_query = endpoint.isin(SEARCH, GENERATE, ANSWER)
    default_top_k = F.when(endpoint == SEARCH, DEFAULT_SEARCH_TOP_K).otherwise(
        DEFAULT_ANSWER_TOP_K
    )
    top_k = F.when(is_field_missing("top_k", fields, "body"), default_top_k).otherwise(
        as_positive_int(fields["top_k"])
    )
    texts = F.when(endpoint == EMBED, fields["texts"]).when(
        endpoint == GENERATE, fields["retrieved_contexts"]
    )
    parsed_columns = {
        "query": F.when(requires_query, as_string(fields["query"])),
        "top_k": F.when(runs_search, top_k),
        "texts": as_string_list(texts),
    }
    reason = (
        F.when(~endpoint.isin(EMBED, SEARCH, GENERATE, ANSWER), "unknown_endpoint")
        .when(F.col("malformed"), "not_a_json_object")
        .when(requires_query & F.col("query").isNull(), "bad_query")
        .when(runs_search & F.col("top_k").isNull(), "bad_top_k")
        .when(~runs_search & F.col("texts").isNull(), "bad_text_list")
    )
    decoded = _with_columns_evaluated_once(
        _with_columns_evaluated_once(requests, fields=parse_body_fields("body")),
        malformed=fields.isNull(),
        **parsed_columns
    )
    output_columns = [
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in parsed_columns
    ]
    return decoded.withColumn("reason", reason).select(
        *requests.columns, "reason", *output_columns
    )


def parse_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Filter requests to ``endpoints`` if any are given, deduplicate them by ``request_id`` and decode them."""
    filtered = (
        requests.filter(F.col("endpoint").isin(*endpoints)) if endpoints else requests
    )
    return decode_requests(filtered.dropDuplicates(["request_id"]))


def validate_questions(
    questions: DataFrame, default_top_k: int, dimension: int | None
) -> DataFrame:
    """Fill in missing ``top_k`` values and add a rejection ``reason`` to invalid questions. Empty query text is valid.

    ``dimension`` is None for jobs that do not use the stored embedding.
    """
    reason = F.when(F.col("query").isNull(), "null_query").when(
        F.col("top_k") < 1, "bad_top_k"
    )
    if dimension is not None:
        reason = reason.otherwise(vector_rejection_reason("embedding", dimension))
    return questions.withColumns(
        {"top_k": F.coalesce("top_k", F.lit(default_top_k)), "reason": reason}
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the parsed requests or validated questions that have no rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw bodies, for inspection and replay."""
    return parsed_df.dropna(subset="reason").select(
        "request_id", "received_at", "endpoint", "body", "reason"
    )


def invalid_questions(validated_df: DataFrame) -> DataFrame:
    """Return the questions that failed validation, each with its first rejection reason."""
    return validated_df.dropna(subset="reason").select(
        "query_id", "query", "top_k", "reason"
    )


def valid_questions(
    questions: DataFrame, dimension: int | None = DIMENSION
) -> DataFrame:
    """Return the questions that pass validation, with a missing ``top_k`` set to the search default."""
    return filter_accepted(
        validate_questions(questions, DEFAULT_SEARCH_TOP_K, dimension)
    )


def to_search_queries(
    questions: DataFrame, top_k: Column | int | None = None
) -> DataFrame:
    """Select the columns needed for vector search, optionally overriding each question's ``top_k``."""
    return questions.select(
        "query_id",
        "top_k" if top_k is None else F.lit(top_k).alias("top_k"),
        "embedding",
    )


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator, since Spark inlines a plain projection into every filter on it."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
