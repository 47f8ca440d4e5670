"""Ingestion queries: page extraction, chunking and embedding."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.models.embedders import hashing_embedder
from pagequarry.models.extractors import PDF_HEADER, PDF_HEADER_SEARCH_BYTES
from pagequarry.models.naming import resolve_session_model
from pagequarry.operators import chunking, extraction
from pagequarry.operators.embedding import (
    Embedding,
    repartition_and_embed,
    truncation_report,
)
from pagequarry.operators.ingestion import Ingestion
from pagequarry.operators.store import select_documents
from pagequarry.plans import ingest as jobs
from pagequarry.queries.folder import Folder
from pagequarry.runtime import ensure_parallelism
from pagequarry.schemas import (
    DOC_PAGES,
    EMBEDDED_CHUNKS,
    INDEX_METADATA,
    INDEX_VECTORS,
    QUESTION_TEXTS,
    STORED_FILES,
    UPLOADS,
)

SERVICE_MAX_TEXT_LENGTH = 4000


def length_limited_service(texts: list[str]) -> np.ndarray:
    """Simulate a remote embedding service that rejects the whole batch if any text is too long."""
    if max(map(len, texts)) > SERVICE_MAX_TEXT_LENGTH:
        raise ValueError("the request is too large")
    return hashing_embedder(texts)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the numbered pages of each stored document, up to its first extraction error."""
    data = Folder(spark, folder)
    return jobs.extract_pages(spark, data.path(STORED_FILES), data.output()).read(
        DOC_PAGES.name
    )


def extraction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that could not be fully extracted, with the number of pages read and the error."""
    return extraction.select_extraction_errors(
        extraction.extract_documents(
            select_documents(Folder(spark, folder).read(STORED_FILES))
        )
    )


def chunk_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Split the extracted pages into overlapping word windows with deterministic IDs."""
    return chunking.chunk_pages(
        chunking.deduplicate_pages(Folder(spark, folder).read(DOC_PAGES))
    )


def ingest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all stored documents and return their embedded chunks."""
    data = Folder(spark, folder)
    return jobs.ingest_documents(spark, data.path(STORED_FILES), data.output()).read(
        EMBEDDED_CHUNKS.name
    )


def ingest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest previously extracted pages and return their embedded chunks."""
    data = Folder(spark, folder)
    return jobs.ingest_pages(spark, data.path(DOC_PAGES), data.output()).read(
        EMBEDDED_CHUNKS.name
    )


def ingest_pdf_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the store with a PDF parser and report each document's status, chunk count and error, if any.

    The parser is set by ``spark.pagequarry.extractor`` and reported in the ``extractor`` column. With "pdf", a file
    without a PDF header is marked as damaged. With "pdf-or-text", intended for mixed stores, it is read as text and
    gets the status ``read_as_text``. Parsing real PDF files requires PyMuPDF on the workers.
    """
    data, (extractor_name, extractor) = Folder(spark, folder), resolve_session_model(
        spark, "extractor", "pdf-or-text"
    )
    files = data.read(STORED_FILES)
    published = jobs.ingest_documents(
        spark, files, data.output(), ingestion=Ingestion(extractor)
    )
    chunk_counts = (
        published.read(EMBEDDED_CHUNKS.name)
        .groupBy("source")
        .agg(F.count("*").alias("n_chunks"))
    )
    report = (
        select_documents(files)
        .join(chunk_counts, "source", "left")
        .join(published.read("damaged_files"), "source", "left")
    )
    status = (
        F.when(F.col("error").startswith(PermissionError.__name__), "encrypted")
        .when(F.col("error").isNotNull(), "damaged")
        .when(F.col("n_chunks").isNull(), "no_text")
        .when(
            F.contains(
                F.substring("content", 1, PDF_HEADER_SEARCH_BYTES), F.lit(PDF_HEADER)
            ),
            "ingested",
        )
        .otherwise("read_as_text")
    )
    columns = [
        "source",
        F.lit(extractor_name).alias("extractor"),
        status.alias("status"),
        "n_chunks",
        "error",
    ]
    return report.select(*columns).fillna({"n_chunks": 0})


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the upload log to the ingested store and return the added and removed chunks."""
    data = Folder(spark, folder)
    initial_version = jobs.ingest_documents(
        spark, data.path(STORED_FILES), data.output()
    )
    return jobs.ingest_uploads(
        spark, data.path(UPLOADS), initial_version.location
    ).read("chunk_changes")


def embed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Re-embed all indexed chunks and return the new vector table."""
    data = Folder(spark, folder)
    return jobs.embed_texts(spark, data.path(INDEX_METADATA), data.output()).read(
        INDEX_VECTORS.name
    )


def embed_despite_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Chunk and embed the extracted pages with a service that can reject whole batches, flagging the failed chunks."""
    data = Folder(spark, folder)
    embedding_config = Embedding(
        length_limited_service, batch_size=256, on_error="isolate"
    )
    published = jobs.ingest_pages(
        spark,
        data.path(DOC_PAGES),
        data.output(),
        ingestion=Ingestion(embedding=embedding_config),
    )
    failed = (F.array_size("embedding") == 0).alias("failed")
    return published.read(EMBEDDED_CHUNKS.name).select(
        "chunk_id", "source", failed, "embedding"
    )


def embed_with_sentence_model(spark: SparkSession, folder: str) -> DataFrame:
    """All chunks and questions, embedded in one pass with the model named by ``spark.pagequarry.embedder``.

    No weights come with this package. The column ``model`` says what was used: without the setting, the stand-in.
    """
    data, (model_name, model) = Folder(spark, folder), resolve_session_model(
        spark, "embedder"
    )
    chunks = data.read(INDEX_METADATA).selectExpr(
        "'chunk' as kind", "chunk_int_id as id", "content as text"
    )
    questions = (
        data.read(QUESTION_TEXTS)
        .dropna(subset="query")
        .selectExpr("'question'", "query_id", "query")
    )
    embedded = repartition_and_embed(chunks.union(questions), "text", Embedding(model))
    return embedded.select("kind", "id", F.lit(model_name).alias("model"), "embedding")


def model_truncation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document the embedding model truncates, using ``spark.pagequarry.tokenizer``.

    If no tokenizer is configured, the counts are heuristic estimates, as indicated in the ``tokenizer`` column.
    """
    tokenizer_name, tokenizer = resolve_session_model(spark, "tokenizer")
    return truncation_report(
        Folder(spark, folder).read(INDEX_METADATA), tokenizer
    ).withColumn("tokenizer", F.lit(tokenizer_name))


def reuse_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batch's chunks that lack a valid vector, backfilled from indexed chunks with the same text, if any."""
    data = Folder(spark, folder)
    return jobs.reuse_embeddings(
        spark, data.path(EMBEDDED_CHUNKS), folder, data.output()
    ).read("repairs")


def rebuild_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct page text from the indexed chunks so a corpus can be re-chunked without its source files."""
    return chunking.rebuild_pages(Folder(spark, folder).read(INDEX_METADATA))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count pages, words and chunks per document to detect scans without text, missing pages and redundant chunks."""
    return chunking.build_ingest_report(
        ensure_parallelism(Folder(spark, folder).read(DOC_PAGES))
    )
