"""Streaming jobs that monitor the service through its request and hit logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagequarry.operators.hit_log import request_outcomes
from pagequarry.operators.joins import filter_by_key_range, semi_join, union_by_name
from pagequarry.operators.requests import (
    ANSWER,
    SEARCH,
    filter_accepted,
    decode_requests,
)
from pagequarry.operators.traffic import hourly_load
from pagequarry.runtime import materialize
from pagequarry.schemas import API_REQUESTS, HIT_LOG
from pagequarry.sources.publishing import Append, Published
from pagequarry.sources.tables import Input
from pagequarry.streaming.running import Pace


def stream_request_counts(
    spark: SparkSession, requests: Input, output: str, *, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the per-endpoint ``hourly_load`` table. A late request updates its event-time hour.

    Deduplication has no watermark, so the state store keeps every request id. Large logs need the RocksDB provider,
    which keeps state on disk and is enabled by ``build_session``.
    """

    def upsert_counts(batch_df: DataFrame) -> None:
        totals_df = materialize(batch_df)
        keys_df = totals_df.select("hour_start", "endpoint")
        Published.open(batch_df.sparkSession, output).publish(
            hourly_load=Append(totals_df, removing=keys_df)
        )

    decoded_df = decode_requests(pace.read(spark, requests, API_REQUESTS))
    deduplicated_df = decoded_df.select(
        "request_id", "received_at", "endpoint", "reason", "top_k"
    ).dropDuplicates(["request_id"])
    return pace.start(
        hourly_load(deduplicated_df), output, "counts", upsert_counts, mode="update"
    )


def stream_request_outcomes(
    spark: SparkSession,
    requests: Input,
    hit_log: Input,
    output: str,
    *,
    pace: Pace = Pace()
) -> StreamingQuery:
    """Match search requests to the hit log and upsert each request's row in ``outcomes``.

    A watermarked join would drop late rows and delay the newest requests. Instead, both streams feed one narrow
    ``events`` table, and each micro-batch recomputes the outcomes of the requests it affects. A timeout is therefore
    corrected if a response logged within the deadline arrives later.
    """

    def upsert_outcomes(batch_df: DataFrame) -> None:
        target = Published.open(batch_df.sparkSession, output)
        events_df = materialize(batch_df.distinct())
        affected_ids_df = events_df.select("request_id")
        new_events_df = events_df
        if target.version:
            existing_events_df = materialize(
                semi_join(
                    filter_by_key_range(target.read("events"), affected_ids_df),
                    affected_ids_df,
                )
            )
            new_events_df = events_df.subtract(existing_events_df)
            events_df = existing_events_df.unionByName(new_events_df)
        searches_df = events_df.dropna(subset="received_at").select(
            "request_id", "received_at"
        )
        outcomes_df = request_outcomes(
            searches_df, events_df.dropna(subset="logged_at").drop("received_at")
        )
        target.publish(
            events=Append(new_events_df),
            outcomes=Append(outcomes_df, removing=affected_ids_df),
        )

    requests_df = pace.read(spark, requests, API_REQUESTS).filter(
        F.col("endpoint").isin(SEARCH, ANSWER)
    )
    requests_df = filter_accepted(decode_requests(requests_df)).select(
        "request_id", "received_at"
    )
    hits_df = pace.read(spark, hit_log, HIT_LOG).drop("score")
    return pace.start(
        union_by_name(requests_df, hits_df), output, "outcomes", upsert_outcomes
    )
