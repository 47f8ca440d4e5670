"""Index metrics computed from the log of raw search replies. Duplicate log rows are counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.text import normalize_question
from pagequarry.functions.times import to_microseconds, utc_day
from pagequarry.functions.vectors import is_finite
from pagequarry.operators.joins import lookup_join, anti_join
from pagequarry.operators.results import attach_metadata, valid_hits

# A hit with a distance above this threshold is unlikely to answer the question.
WEAK_SCORE_THRESHOLD = 1.1
REPLY_TIMEOUT = timedelta(seconds=60)


def logged_hits(log: DataFrame) -> DataFrame:
    """Return (request_id, rank, chunk_int_id, score) for each logged slot that is not padding."""
    hits = valid_hits(log).select(
        "request_id", F.col("slot").alias("rank"), "chunk_int_id", "score"
    )
    return hits.dropDuplicates(["request_id", "rank"])


def logged_results(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the logged hits that have metadata, joined with their text and source."""
    return attach_metadata(logged_hits(log), metadata)


def _with_metadata_flag(hits: DataFrame, metadata: DataFrame) -> DataFrame:
    known_ids = metadata.select("chunk_int_id", F.lit(True).alias("known"))
    return lookup_join(hits, known_ids, "chunk_int_id", "left").fillna({"known": False})


def orphan_hits(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find ids that appear in search results but have no metadata, and count the slots they occupy."""
    orphans = anti_join(valid_hits(log).drop("score"), metadata.select("chunk_int_id"))
    per_request = orphans.groupBy("chunk_int_id", "request_id").agg(
        F.count_distinct("slot").alias("n_hits"),
        F.min("slot").alias("slot"),
        F.max("logged_at").alias("logged_at"),
    )
    return per_request.groupBy("chunk_int_id").agg(
        F.sum("n_hits").alias("n_hits"),
        F.count("*").alias("n_requests"),
        F.min("slot").alias("best_slot"),
        F.max("logged_at").alias("last_seen"),
    )


def daily_hit_breakdown(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count padding, orphan, duplicate and useful slots by the UTC day of each request's first log row."""
    per_id = log.groupBy("request_id", "chunk_int_id").agg(
        F.count_distinct("slot").alias("slots"), F.min("logged_at").alias("logged_at")
    )
    slots = F.col("slots")
    has_metadata = F.col("known")
    is_padding = F.col("chunk_int_id").isNull()
    # If an id with metadata fills several slots in one reply, the first is useful and the rest are duplicates.
    categories = {
        "n_padding": F.when(is_padding, slots),
        "n_orphan": F.when(~is_padding & ~has_metadata, slots),
        "n_repeat": F.when(has_metadata, slots - 1),
        "n_useful": F.when(has_metadata, 1),
    }
    counts = [
        F.sum(count.otherwise(0)).alias(name) for name, count in categories.items()
    ]
    day = utc_day(F.min("logged_at")).alias("day")
    per_request = (
        _with_metadata_flag(per_id, metadata).groupBy("request_id").agg(day, *counts)
    )
    return per_request.groupBy("day").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("n_useful") == 0).alias("n_empty"),
        *(F.sum(name).alias(name) for name in categories),
    )


def source_usage(log: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return retrieval statistics per indexed document: chunks hit, requests, top-ranked hits and best score."""
    sources = metadata.select("chunk_int_id", "source")
    hits_by_source = lookup_join(
        valid_hits(log).drop("logged_at"), sources, "chunk_int_id"
    ).groupBy("source")
    counts = {
        "n_chunks_hit": F.count_distinct("chunk_int_id"),
        "n_requests": F.count_distinct("request_id"),
        "n_first": F.count_distinct(F.when(F.col("slot") == 1, F.col("request_id"))),
    }
    best_score = F.min(F.when(is_finite("score"), F.col("score"))).alias("best_score")
    usage = hits_by_source.agg(
        *(count.alias(name) for name, count in counts.items()), best_score
    )
    chunk_counts = sources.groupBy("source").agg(F.count("*").alias("n_chunks"))
    return chunk_counts.join(usage, "source", "left").fillna(0, list(counts))


def find_coverage_gaps(
    requests: DataFrame,
    log: DataFrame,
    metadata: DataFrame,
    score_threshold: float = WEAK_SCORE_THRESHOLD,
) -> DataFrame:
    """Find questions in accepted ``requests`` for which a logged search had no indexed chunk within the threshold."""
    replies = _with_metadata_flag(
        log.select("request_id", "chunk_int_id", "score"), metadata
    ).groupBy("request_id")
    weak_flags = replies.agg(
        (F.count_if(F.col("known") & (F.col("score") <= score_threshold)) == 0).alias(
            "weak"
        )
    )
    normalized = requests.select(
        "request_id", "received_at", normalize_question("query").alias("question")
    )
    by_question = normalized.join(weak_flags, "request_id").groupBy("question")
    return by_question.agg(
        F.count("*").alias("n_requests"),
        F.count_if("weak").alias("n_weak"),
        F.max(F.when(F.col("weak"), F.col("received_at"))).alias("last_asked"),
    ).filter("n_weak > 0")


def score_quantiles(log: DataFrame) -> DataFrame:
    """Return approximate quantiles of each search's best distance per UTC day, with at most 0.01% rank error."""
    by_request = valid_hits(log).filter(is_finite("score")).groupBy("request_id")
    best_scores = by_request.agg(
        utc_day(F.min("logged_at")).alias("day"), F.min("score").alias("score")
    )
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx("score", list(levels.values()), 10_000)
    columns = [quantiles[i].alias(name) for i, name in enumerate(levels)]
    return best_scores.groupBy("day").agg(F.count("*").alias("n_requests"), *columns)


def request_outcomes(
    searches: DataFrame, replies: DataFrame, timeout: timedelta = REPLY_TIMEOUT
) -> DataFrame:
    """Classify each search as served, empty (only padding) or timed out. Both inputs must be deduplicated."""
    latency = F.unix_micros("logged_at") - F.unix_micros("received_at")
    on_time = lookup_join(replies, searches, "request_id").filter(
        latency.between(0, to_microseconds(timeout))
    )
    stats = on_time.groupBy("request_id").agg(
        F.count("chunk_int_id").alias("n_hits"), F.min(latency).alias("latency_us")
    )
    outcome = (
        F.when(F.col("n_hits") > 0, "served")
        .when(F.col("n_hits") == 0, "empty")
        .otherwise("timeout")
    )
    joined = searches.join(stats, "request_id", "left")
    return joined.select(
        "request_id", outcome.alias("outcome"), "n_hits", "latency_us"
    ).fillna({"n_hits": 0})
