"""Streaming jobs, each run until it has processed its entire input table."""

from pyspark.sql import DataFrame, SparkSession

from pagequarry.operators.indexing import diff_inventory, join_index_tables
from pagequarry.queries.folder import Folder
from pagequarry.queries.store import store_listing
from pagequarry.schemas import (
    API_REQUESTS,
    EMBEDDED_CHUNKS,
    HIT_LOG,
    QUESTIONS,
    STORED_FILES,
    UPLOADS,
)
from pagequarry.sources.index import open_index
from pagequarry.sources.publishing import Published
from pagequarry.streaming import indexing, monitoring, serving


def stream_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the uploads into the store and return its file listing."""
    tables = Folder(spark, folder)
    store_path = tables.writable_store()
    indexing.stream_uploads(spark, tables.path(UPLOADS), store_path).awaitTermination()
    return store_listing(Published.open(spark, store_path))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Build an index from the stream of stored files and return its chunks."""
    tables = Folder(spark, folder)
    index_path = tables.output()
    indexing.stream_ingest(
        spark, tables.path(STORED_FILES), index_path
    ).awaitTermination()
    return join_index_tables(open_index(spark, index_path))


def stream_reindex_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Reindex files from the upload stream and return the chunks of each file's latest version."""
    tables = Folder(spark, folder)
    index_path = tables.output()
    indexing.stream_reindex_uploads(
        spark, tables.path(UPLOADS), index_path
    ).awaitTermination()
    return join_index_tables(open_index(spark, index_path))


def stream_index_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged batch into the index and return every ID, flagging the tables it was added to."""
    tables = Folder(spark, folder)
    index_path = tables.writable_index()
    previous_index = open_index(spark, index_path)
    indexing.stream_index_append(
        spark, tables.path(EMBEDDED_CHUNKS), index_path
    ).awaitTermination()
    return diff_inventory(previous_index, open_index(spark, index_path)).drop(
        "chunk_id", "source"
    )


def stream_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked passages for the stream of embedded questions."""
    tables = Folder(spark, folder)
    output = tables.output()
    serving.stream_search(
        spark, tables.path(QUESTIONS), folder, output
    ).awaitTermination()
    return Published.open(spark, output).read("results").drop("index_version")


def stream_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one answer per /answer request in the raw request stream."""
    tables = Folder(spark, folder)
    output = tables.output()
    serving.stream_answers(
        spark, tables.path(API_REQUESTS), folder, output, reembed=True
    ).awaitTermination()
    return Published.open(spark, output).read("answers").drop("sources")


def stream_serve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the raw request stream across all endpoints and return one row per response item."""
    tables = Folder(spark, folder)
    output = tables.output()
    serving.stream_serve_requests(
        spark, tables.path(API_REQUESTS), folder, output, reembed=True
    ).awaitTermination()
    return Published.open(spark, output).read("replies")


def stream_standing_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top passages for each saved question across all streamed chunks."""
    tables = Folder(spark, folder)
    output = tables.output()
    chunks_path = tables.path(EMBEDDED_CHUNKS)
    questions_path = tables.path(QUESTIONS)
    serving.stream_standing_questions(
        spark, chunks_path, questions_path, output
    ).awaitTermination()
    return Published.open(spark, output).read("best_passages").drop("chunk_int_id")


def stream_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, rejections and requested hits per endpoint and hour in the raw request stream."""
    tables = Folder(spark, folder)
    output = tables.output()
    monitoring.stream_request_counts(
        spark, tables.path(API_REQUESTS), output
    ).awaitTermination()
    return Published.open(spark, output).read("hourly_load")


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Match the request stream to the hit log stream and report whether each search was served before the timeout."""
    tables = Folder(spark, folder)
    output = tables.output()
    monitoring.stream_request_outcomes(
        spark, tables.path(API_REQUESTS), tables.path(HIT_LOG), output
    ).awaitTermination()
    return Published.open(spark, output).read("outcomes")
