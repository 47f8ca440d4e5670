"""Full and incremental ingestion of documents into embedded chunks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.models.extractors import Extractor, form_feed_pages
from pagequarry.operators.chunking import PAGE_KEY, CHUNK_KEY, Chunking, chunk_pages
from pagequarry.operators.embedding import Embedding, with_embedding
from pagequarry.operators.extraction import (
    select_extraction_errors,
    extract_documents,
    select_pages,
)
from pagequarry.operators.joins import semi_join, union_by_name
from pagequarry.operators.store import select_documents
from pagequarry.runtime import materialize, run_concurrently, ensure_parallelism


@dataclass(frozen=True)
class Ingestion:
    """Settings for parsing, chunking and embedding documents."""

    extractor: Extractor = form_feed_pages
    chunking: Chunking = Chunking()
    embedding: Embedding = Embedding()

    def parse(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse and chunk the store's documents, returning the unembedded chunks and the extraction errors.

        Each file is parsed once. Its pages are then repartitioned, so a large document is embedded by many tasks.
        """
        extracted = materialize(
            extract_documents(select_documents(files), self.extractor)
        )
        return chunk_pages(
            ensure_parallelism(select_pages(extracted), *PAGE_KEY), self.chunking
        ), select_extraction_errors(extracted)

    def embed(self, chunks: DataFrame) -> DataFrame:
        return with_embedding(chunks, "content", self.embedding)


@dataclass(frozen=True)
class ChunkChanges:
    """Changes to a chunk table caused by new versions of its source documents."""

    sources: DataFrame
    added: DataFrame
    removed: DataFrame
    damaged: DataFrame

    def changes(self) -> DataFrame:
        """Return one row per added or removed chunk. Only added chunks have an embedding."""
        added = self.added.select(
            "chunk_id", F.lit("added").alias("change"), *CHUNK_KEY, "embedding"
        )
        return union_by_name(
            added,
            self.removed.select(
                "chunk_id", F.lit("removed").alias("change"), *CHUNK_KEY
            ),
        )


def compute_chunk_changes(
    files: DataFrame,
    sources: DataFrame,
    chunks: DataFrame | None,
    config: Ingestion = Ingestion(),
) -> ChunkChanges:
    """Diff the existing ``chunks`` of the given ``sources`` against their new ``files``.

    A source with no file has all its chunks removed. Only ``files`` are parsed, and only new chunk ids are embedded.
    """
    after, extraction_errors = config.parse(files)
    after = materialize(after)
    before = after.limit(0) if chunks is None else semi_join(chunks, sources)
    before = before.select("chunk_id", "chunk_int_id", *CHUNK_KEY)
    added, removed = run_concurrently(
        files.sparkSession,
        lambda: materialize(config.embed(after.join(before, "chunk_id", "left_anti"))),
        lambda: materialize(before.join(after, "chunk_id", "left_anti")),
    )
    return ChunkChanges(sources, added, removed, extraction_errors)
