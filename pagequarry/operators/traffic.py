"""Request log aggregations for measuring load and finding cache candidates. All functions take parsed requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.text import normalize_question
from pagequarry.functions.times import utc_day, utc_hour
from pagequarry.runtime import materialize

MIN_FREQUENT_SHARE = 0.002
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def _approx_count_distinct(column: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _HLL_PRECISION))


def distinct_traffic(searches: DataFrame) -> DataFrame:
    """Count requests and estimate distinct questions and clients per UTC day and endpoint."""
    # The HLL sketch ignores empty strings, so hash the text to ensure blank questions are counted.
    question_hash = F.xxhash64(normalize_question("query"))
    return searches.groupBy(utc_day("received_at").alias("day"), "endpoint").agg(
        F.count("*").alias("n_requests"),
        _approx_count_distinct(question_hash).alias("n_questions"),
        _approx_count_distinct("client_id").alias("n_clients"),
    )


def frequent_questions(
    searches: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the questions that account for at least ``min_share`` of the requests, with exact counts."""
    by_question = searches.groupBy(normalize_question("query").alias("question"))
    counts = materialize(by_question.agg(F.count("*").alias("n_requests")))
    total = counts.agg(F.sum("n_requests")).collect()[0][0] or 1
    return counts.filter(F.col("n_requests") / total >= min_share)


def hourly_load(requests: DataFrame) -> DataFrame:
    """Count requests, rejections and requested hits per UTC hour and endpoint. Also supports streaming DataFrames."""
    return requests.groupBy(
        utc_hour("received_at").alias("hour_start"), "endpoint"
    ).agg(
        F.count("*").alias("n_requests"),
        F.count("reason").alias("n_rejected"),
        F.sum(F.coalesce("top_k", F.lit(0))).alias("hits_asked"),
    )
