"""Streaming updates to the store and the index. Each query runs an idempotent batch job on every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagequarry.operators.ingestion import Ingestion
from pagequarry.operators.store import to_store_paths
from pagequarry.plans.index import append_index, index_documents, index_uploads
from pagequarry.plans.store import apply_uploads
from pagequarry.schemas import DIMENSION, EMBEDDED_CHUNKS, STORED_FILES, UPLOADS
from pagequarry.sources.folders import stream_documents
from pagequarry.sources.tables import Input
from pagequarry.streaming.running import Pace


def stream_uploads(
    spark: SparkSession, uploads: Input, store: str, *, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert incoming uploads into the store. A late upload never overwrites a newer one."""

    def upsert_batch(batch_df: DataFrame) -> None:
        apply_uploads(batch_df.sparkSession, batch_df, store)

    return pace.start(
        pace.read(spark, uploads, UPLOADS), store, "uploads", upsert_batch
    )


def stream_ingest(
    spark: SparkSession,
    files: Input,
    index: str,
    *,
    raw_folder: bool = False,
    ingestion: Ingestion = Ingestion(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Ingest and index incoming documents from a table of files or a folder of raw files."""

    def index_batch(batch_df: DataFrame) -> None:
        index_documents(batch_df.sparkSession, batch_df, index, ingestion=ingestion)

    if raw_folder:
        files = to_store_paths(stream_documents(spark, files, pace.files_per_batch))
    return pace.start(
        pace.read(spark, files, STORED_FILES), index, "ingest", index_batch
    )


def stream_reindex_uploads(
    spark: SparkSession,
    uploads: Input,
    index: str,
    *,
    ingestion: Ingestion = Ingestion(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Keep an index in sync with uploads: each new version of a file replaces the previous version's chunks."""

    def reindex_batch(batch_df: DataFrame) -> None:
        index_uploads(batch_df.sparkSession, batch_df, index, ingestion=ingestion)

    return pace.start(
        pace.read(spark, uploads, UPLOADS), index, "reindex", reindex_batch
    )


def stream_index_append(
    spark: SparkSession,
    chunks: Input,
    index: str,
    *,
    dimension: int = DIMENSION,
    embedder: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Append incoming embedded chunks to the index, deduplicating by id."""

    def append_batch(batch_df: DataFrame) -> None:
        append_index(
            batch_df.sparkSession,
            batch_df,
            index,
            dimension=dimension,
            embedder=embedder,
        )

    return pace.start(
        pace.read(spark, chunks, EMBEDDED_CHUNKS), index, "append", append_batch
    )
