"""Jobs that convert documents into pages, chunks and vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.functions.paths import path_rejection_reason, source_name
from pagequarry.functions.vectors import is_valid_vector
from pagequarry.operators.chunking import chunk_pages, deduplicate_pages
from pagequarry.operators.embedding import Embedding, embed_corpus
from pagequarry.operators.extraction import (
    select_extraction_errors,
    extract_documents,
    select_pages,
)
from pagequarry.operators.indexing import find_reusable_vectors
from pagequarry.operators.ingestion import (
    Ingestion,
    ChunkChanges,
    compute_chunk_changes,
)
from pagequarry.operators.store import (
    to_store_paths,
    select_documents,
    get_latest_uploads,
    filter_unapplied_uploads,
)
from pagequarry.runtime import job, materialize
from pagequarry.schemas import (
    DOC_PAGES,
    EMBEDDED_CHUNKS,
    INDEX_METADATA,
    STORE,
    STORED_FILES,
    UPLOADS,
)
from pagequarry.sources.folders import scan_documents
from pagequarry.sources.index import open_index, validate_embedder
from pagequarry.sources.publishing import Append, Published, Replace
from pagequarry.sources.tables import Input, get_embedder_name, load


@job
def extract_pages(
    spark: SparkSession,
    store: Input,
    output: str,
    *,
    raw_folder: bool = False,
    ingestion: Ingestion = Ingestion(),
) -> Published:
    """Write each document's numbered pages to ``doc_pages``, so that chunking can be rerun without reparsing."""
    extracted_df = materialize(
        extract_documents(
            select_documents(load_files(spark, store, raw_folder)), ingestion.extractor
        )
    )
    return Published.open(spark, output).publish(
        doc_pages=Replace(select_pages(extracted_df)),
        damaged_files=Replace(select_extraction_errors(extracted_df)),
    )


@job
def ingest_documents(
    spark: SparkSession,
    store: Input,
    output: str,
    *,
    raw_folder: bool = False,
    ingestion: Ingestion = Ingestion(),
    run_id: str | None = None,
) -> Published:
    """Parse, chunk and embed every document in the store, or in a folder of raw files, into ``embedded_chunks``.

    Files that cannot be fully parsed are listed in ``damaged_files``. If the store tracks uploads, ``editions``
    records which ones were processed, so that ``ingest_uploads`` can continue incrementally.
    """
    files_df = load_files(spark, store, raw_folder)
    chunks_df, errors_df = ingestion.parse(files_df)
    embedded_df, version_metadata = _embed_and_count_failures(chunks_df, ingestion)
    writes = {
        "embedded_chunks": Replace(embedded_df),
        "damaged_files": Replace(errors_df),
    }
    if "upload_seq" in files_df.columns:
        writes["editions"] = Replace(files_df.select("path", "upload_seq").dropna())
    return (
        Published.open(spark, output)
        .cleared()
        .publish(version_metadata | {"run_id": run_id}, **writes)
    )


@job
def ingest_pages(
    spark: SparkSession,
    pages: Input,
    output: str,
    *,
    ingestion: Ingestion = Ingestion(),
) -> Published:
    """Chunk and embed previously extracted pages into ``embedded_chunks``."""
    chunks_df = chunk_pages(
        deduplicate_pages(load(spark, pages, DOC_PAGES)), ingestion.chunking
    )
    embedded_df, version_metadata = _embed_and_count_failures(chunks_df, ingestion)
    return Published.open(spark, output).publish(
        version_metadata, embedded_chunks=Replace(embedded_df)
    )


@job
def ingest_uploads(
    spark: SparkSession,
    uploads: Input,
    output: str,
    *,
    ingestion: Ingestion = Ingestion(),
) -> Published:
    """Incrementally update ``embedded_chunks`` from an upload log, embedding only the chunks that changed.

    ``chunk_changes`` lists the chunks this run added and removed.
    """
    target = Published.open(spark, output)
    changes, tracking_writes = plan_chunk_changes(
        target, load(spark, uploads, UPLOADS), EMBEDDED_CHUNKS.name, ingestion
    )
    return target.publish(
        build_model_metadata(ingestion.embedding),
        embedded_chunks=Append(
            changes.added, removing=changes.removed.select("chunk_id")
        ),
        chunk_changes=Replace(changes.changes()),
        **tracking_writes,
    )


def plan_chunk_changes(
    target: Published, uploads: DataFrame, table_name: str, ingestion: Ingestion
) -> tuple[ChunkChanges, dict[str, Append]]:
    """Return the changes that uploads make to a published chunk table, and the tracking writes to publish with them."""
    if target.version:
        validate_embedder(target.notes.get("embedder"), ingestion.embedding.name)
    latest_df = get_latest_uploads(uploads).filter(
        path_rejection_reason(F.col("path")).isNull()
    )
    applied_df = target.find("editions")
    latest_df = materialize(
        latest_df
        if applied_df is None
        else filter_unapplied_uploads(latest_df, applied_df)
    )
    changes = compute_chunk_changes(
        latest_df,
        latest_df.select(source_name("path").alias("source")),
        target.find(table_name),
        ingestion,
    )
    return changes, {
        "editions": Append(
            latest_df.select("path", "upload_seq"), removing=latest_df.select("path")
        ),
        "damaged_files": Append(changes.damaged, removing=changes.sources),
    }


@job
def embed_texts(
    spark: SparkSession,
    chunks: Input,
    output: str,
    *,
    embedding: Embedding = Embedding(),
) -> Published:
    """Re-embed chunks into a standalone ``index_vectors`` table, with one row per chunk and both id columns.

    To migrate a whole index to another model, use ``switch_embedder``.
    """
    target = Published.open(spark, output)
    if INDEX_METADATA.name in target.tables:
        raise FileExistsError(f"an index is published at {output}")
    vectors_df = embed_corpus(
        load(spark, chunks, INDEX_METADATA), embedding, "chunk_id"
    )
    return target.publish(
        build_model_metadata(embedding), index_vectors=Replace(vectors_df)
    )


@job
def reuse_embeddings(
    spark: SparkSession, chunks: Input, index: str, output: str
) -> Published:
    """Backfill failed embeddings with the vectors of indexed chunks that have the same text.

    Publishes the repaired ``embedded_chunks``, the attempted ``repairs`` and the remaining ``texts_to_embed``.
    """
    batch_df = load(spark, chunks, EMBEDDED_CHUNKS)
    lookup_index = open_index(spark, index, get_embedder_name(spark, chunks))
    is_valid = is_valid_vector("embedding", lookup_index.dimension)
    has_match = F.col("donor_id").isNotNull()
    repairs_df = materialize(
        find_reusable_vectors(
            materialize(batch_df.filter(~is_valid).dropDuplicates(["chunk_id"])),
            lookup_index,
        )
    )
    return Published.open(spark, output).publish(
        {"dimension": lookup_index.dimension, "embedder": lookup_index.embedder},
        embedded_chunks=Replace(
            batch_df.filter(is_valid).unionByName(repairs_df.drop("donor_id"))
        ),
        repairs=Replace(
            repairs_df.select("chunk_id", "source", "donor_id", "embedding")
        ),
        texts_to_embed=Replace(
            repairs_df.filter(~has_match).select("content").distinct()
        ),
    )


def build_model_metadata(embedding: Embedding) -> dict:
    """Return the embedding model metadata that is stored with a vector table."""
    return {"dimension": embedding.dimension, "embedder": embedding.name}


def load_files(spark: SparkSession, store: Input, raw_folder: bool) -> DataFrame:
    """Load the files in a store, or the documents in a raw folder with their paths converted to store paths."""
    if raw_folder:
        return to_store_paths(scan_documents(spark, store)).drop("upload_seq")
    is_published = isinstance(store, str) and Published.open(spark, store).version
    return load(spark, store, STORE if is_published else STORED_FILES)


def _embed_and_count_failures(
    chunks: DataFrame, ingestion: Ingestion
) -> tuple[DataFrame, dict]:
    """Return the embedded chunks, and version metadata with the model and the number of failed embeddings."""
    embedded_df, n_failed = ingestion.embed(chunks), 0
    if ingestion.embedding.on_error != "fail":
        embedded_df = materialize(embedded_df)
        n_failed = embedded_df.filter(F.array_size("embedding") == 0).count()
    return embedded_df, build_model_metadata(ingestion.embedding) | {
        "failed_chunks": n_failed
    }
