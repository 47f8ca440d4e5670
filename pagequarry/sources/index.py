"""Load a search index: a vector table and a chunk metadata table with ``chunk_int_id`` as the join key."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagequarry.functions.vectors import is_valid_vector
from pagequarry.runtime import materialize, run_concurrently, ensure_parallelism
from pagequarry.schemas import DIMENSION, INDEX_METADATA, INDEX_VECTORS
from pagequarry.sources.publishing import Published
from pagequarry.sources.tables import conform_to_schema, read_table, table_path

_INDEX_TABLES = (INDEX_VECTORS, INDEX_METADATA)


class EmbedderMismatch(ValueError):
    """Raised when vectors from different embedders would be used together."""


def validate_embedder(
    stored_embedder: str | None, requested_embedder: str | None
) -> None:
    """Raise if the requested embedder differs from the stored one. Precomputed vectors that name none are accepted."""
    if requested_embedder is not None and requested_embedder != stored_embedder:
        stored_label = (
            repr(stored_embedder)
            if stored_embedder
            else "an embedder that was not named when it was built or adopted"
        )
        raise EmbedderMismatch(
            f"the stored vectors are from {stored_label}, and cannot be used with {requested_embedder!r}"
        )


def filter_valid_vectors(
    vectors_df: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Keep rows whose vector has the expected dimension and only finite values."""
    return vectors_df.filter(is_valid_vector("embedding", dimension))


def deduplicate_vectors(vectors_df: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Drop invalid vectors and deduplicate the rest by ``chunk_int_id``."""
    return filter_valid_vectors(vectors_df, dimension).dropDuplicates(["chunk_int_id"])


@dataclass(frozen=True)
class SearchIndex:
    """The vector and metadata tables of one index version.

    ``sound`` means the publishing job guarantees that both tables contain the same unique ids and that all vectors are
    valid. Searches can then scan the vectors directly, without a shuffle to clean them first.
    """

    vectors: DataFrame
    metadata: DataFrame
    dimension: int = DIMENSION
    sound: bool = False
    version: int = 0
    embedder: str | None = None

    def stored_vectors(self) -> DataFrame:
        """Return all valid vector rows, including duplicates and rows without metadata."""
        return (
            self.vectors
            if self.sound
            else ensure_parallelism(filter_valid_vectors(self.vectors, self.dimension))
        )

    def each_vector_once(self) -> DataFrame:
        """Return the deduplicated valid vectors, including those without metadata."""
        return (
            self.vectors
            if self.sound
            else deduplicate_vectors(self.vectors, self.dimension)
        )

    def live_chunks(self, *columns: str) -> DataFrame:
        """Return (chunk_int_id, embedding, metadata ``columns``) for each chunk with metadata and a valid vector."""
        vectors_df = self.each_vector_once()
        if columns:
            return vectors_df.join(
                self.metadata.select("chunk_int_id", *columns), "chunk_int_id"
            )
        return (
            vectors_df
            if self.sound
            else vectors_df.join(self.metadata, "chunk_int_id", "left_semi")
        )

    def reusable_live_chunks(self) -> DataFrame:
        """Return ``live_chunks``, materialized if needed, for jobs that read them more than once."""
        return self.vectors if self.sound else materialize(self.live_chunks())


def load_published_index(published: Published) -> SearchIndex:
    """Load the index from a published version."""
    vectors_df, metadata_df = (
        conform_to_schema(published.read(table.name), table) for table in _INDEX_TABLES
    )
    notes = published.notes
    dimension = notes.get("dimension", DIMENSION)
    is_consistent = notes.get("sound", False)
    return SearchIndex(
        vectors_df,
        metadata_df,
        dimension,
        is_consistent,
        published.version,
        notes.get("embedder"),
    )


def open_index(
    spark: SparkSession, location: str, embedder: str | None = None
) -> SearchIndex:
    """Open the latest index published at a location, falling back to the two plain Parquet tables in that folder.

    Raises ``TableError`` if either table is missing, unreadable or has an unexpected schema, and
    ``EmbedderMismatch`` if ``embedder`` differs from the one recorded for the index.
    """
    published = Published.open(spark, location)
    validate_embedder(published.notes.get("embedder"), embedder)
    if published.version:
        return load_published_index(published)
    return SearchIndex(
        *run_concurrently(
            spark,
            *(partial(read_table, spark, location, table) for table in _INDEX_TABLES),
        )
    )


def open_metadata(spark: SparkSession, location: str) -> DataFrame:
    """Read only the chunk metadata of the index at a location, for jobs that do not need its vectors."""
    published = Published.open(spark, location)
    return (
        load_published_index(published).metadata
        if published.version
        else read_table(spark, location, INDEX_METADATA)
    )


def adopt_index(
    spark: SparkSession, folder: str, index: str, *, embedder: str | None = None
) -> Published:
    """Register the two plain Parquet tables in ``folder`` as a versioned index at ``index``, without copying them.

    Pass the ``embedder`` that produced the vectors if the index will be searched by text or extended from documents.
    """
    open_index(spark, folder)
    paths = {table: table_path(folder, table) for table in _INDEX_TABLES}
    return Published.open(spark, index).adopt(paths, {"embedder": embedder})
