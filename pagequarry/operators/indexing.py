"""Chunk validation before indexing, and integrity checks for existing indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.vectors import (
    all_finite,
    is_valid_vector,
    squared_norm,
    vector_rejection_reason,
)
from pagequarry.operators.chunking import with_chunk_ids
from pagequarry.operators.joins import lookup_join, semi_join, union_by_name, anti_join
from pagequarry.operators.store import select_documents
from pagequarry.runtime import (
    is_estimated_broadcastable,
    materialize,
    materialize_table,
)
from pagequarry.schemas import DIMENSION, EMBEDDED_CHUNKS, INDEX_METADATA
from pagequarry.sources.index import SearchIndex, deduplicate_vectors


def select_vectors(chunks: DataFrame) -> DataFrame:
    """Project embedded chunks to the vector table schema: a 64-bit id and a single-precision vector."""
    return chunks.select(
        F.col("chunk_int_id").cast("bigint"), F.col("embedding").cast("array<float>")
    )


def select_metadata(chunks: DataFrame) -> DataFrame:
    """Project embedded chunks to the metadata table schema: every column except the vector."""
    return chunks.select(*INDEX_METADATA.columns)


def deduplicate_by_int_id(metadata: DataFrame) -> DataFrame:
    """Keep the chunk with the smallest ``chunk_id`` for each 64-bit id."""
    first_chunk = F.min_by(F.struct(*metadata.columns), "chunk_id").alias("chunk")
    return metadata.groupBy("chunk_int_id").agg(first_chunk).select("chunk.*")


def join_index_tables(index: SearchIndex) -> DataFrame:
    """Full outer join the metadata and vector tables. No rows are cleaned up, so integrity errors stay visible."""
    return index.metadata.join(index.vectors, "chunk_int_id", "full").select(
        *EMBEDDED_CHUNKS.columns
    )


def validate_chunks(
    batch: DataFrame, dimension: int = DIMENSION
) -> tuple[DataFrame, DataFrame]:
    """Split embedded chunks into valid rows and rejected rows with a ``reason``, deduplicating both.

    A chunk must have a valid vector. If several such chunks share a 64-bit id, the smallest ``chunk_id`` is kept.
    In a large batch where few ids are duplicated or lack a valid vector, only the rows for those ids are shuffled.
    """
    if not is_estimated_broadcastable(batch):
        is_unique_and_valid = (F.count("*") == 1) & F.bool_and(
            is_valid_vector("embedding", dimension)
        )
        id_checks = batch.groupBy("chunk_int_id").agg(
            is_unique_and_valid.alias("in_order")
        )
        flagged_ids = materialize_table(
            id_checks.filter("not in_order").select("chunk_int_id")
        )
        if is_estimated_broadcastable(flagged_ids):
            valid, rejected = _validate_chunks_by_id(
                materialize_table(semi_join(batch, flagged_ids)), dimension
            )
            return anti_join(batch, flagged_ids).unionByName(valid), rejected
    return _validate_chunks_by_id(batch, dimension)


def _validate_chunks_by_id(
    batch: DataFrame, dimension: int
) -> tuple[DataFrame, DataFrame]:
    checked = batch.withColumn(
        "reason", vector_rejection_reason("embedding", dimension)
    )
    by_id = batch.filter(is_valid_vector("embedding", dimension)).groupBy(
        "chunk_int_id"
    )
    first_chunk = F.min_by(F.struct(*batch.columns), "chunk_id").alias("chunk")
    deduplicated = by_id.agg(
        first_chunk, (F.min("chunk_id") != F.max("chunk_id")).alias("contested")
    )
    deduplicated = materialize(deduplicated.select("chunk.*", "contested"))
    # Id collisions are rare, so looking up the dropped rows by colliding id avoids a second shuffle of the whole batch.
    collisions = deduplicated.filter("contested")
    colliding_rows = semi_join(
        checked.filter(F.col("reason").isNull()), collisions.select("chunk_int_id")
    )
    dropped = colliding_rows.join(collisions, "chunk_id", "left_anti").withColumn(
        "reason", F.lit("id_collision")
    )
    rejected = (
        checked.filter(F.col("reason").isNotNull())
        .unionByName(dropped)
        .dropDuplicates(["chunk_id"])
    )
    return deduplicated.drop("contested"), rejected


def count_by_reason(df: DataFrame) -> dict[str, int]:
    """Collect row counts per ``reason``, which takes a small, fixed set of values."""
    return dict(sorted(df.groupBy("reason").count().collect()))


def dimension_range(vectors: DataFrame) -> DataFrame:
    """Return one row of (n_rows, min_dim, max_dim). The vectors can share an index only if min_dim equals max_dim."""
    size = F.array_size("embedding")
    return vectors.agg(
        F.count("*").alias("n_rows"),
        F.min(size).alias("min_dim"),
        F.max(size).alias("max_dim"),
    )


def profile_vectors(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, non-finite vector count and norm range per table and dimension (-1 for null vectors)."""
    dim = F.coalesce(F.array_size("embedding"), F.lit(-1)).alias("dim")
    norm = F.when(all_finite("embedding"), F.sqrt(squared_norm("embedding"))).alias(
        "norm"
    )
    vector_stats = [
        df.select(F.lit(name).alias("table_name"), dim, norm)
        for name, df in tables.items()
    ]
    by_dimension = union_by_name(*vector_stats).groupBy("table_name", "dim")
    return by_dimension.agg(
        F.count("*").alias("n_rows"),
        F.count_if((F.col("dim") > 0) & F.col("norm").isNull()).alias("n_bad"),
        F.min("norm").alias("min_norm"),
        F.max("norm").alias("max_norm"),
    )


def build_inventory(index: SearchIndex) -> DataFrame:
    """Return one row per id in either table, with nullable chunk_id and source, n_vectors and a ``usable`` flag.

    Vectors are reduced to a flag map-side, so the embeddings are never shuffled.
    """
    usable = F.bool_and(is_valid_vector("embedding", index.dimension)).alias("usable")
    vector_stats = index.vectors.groupBy("chunk_int_id").agg(
        F.count("*").alias("n_vectors"), usable
    )
    joined = index.metadata.select("chunk_int_id", "chunk_id", "source").join(
        vector_stats, "chunk_int_id", "full"
    )
    return joined.fillna({"n_vectors": 0, "usable": False})


def live_ids(index: SearchIndex) -> DataFrame:
    """Return the ids that have metadata and a valid vector."""
    return index.live_chunks().select("chunk_int_id")


def diff_inventory(before: SearchIndex, after: SearchIndex) -> DataFrame:
    """Return the inventory of ``after``, flagging the ids added to the vector and metadata tables since ``before``."""

    def select_with_indicator(df: DataFrame, name: str, *columns: str) -> DataFrame:
        return df.select("chunk_int_id", *columns, F.lit(1).alias(name))

    combined = union_by_name(
        select_with_indicator(after.metadata, "described", "chunk_id", "source"),
        select_with_indicator(before.metadata, "was_described"),
        select_with_indicator(after.vectors, "embedded"),
        select_with_indicator(before.vectors, "was_embedded"),
    )
    return combined.groupBy("chunk_int_id").agg(
        F.max("chunk_id").alias("chunk_id"),
        F.max("source").alias("source"),
        F.count("embedded").alias("n_vectors"),
        (F.count("embedded") > F.count("was_embedded")).alias("vector_added"),
        (F.count("described") > F.count("was_described")).alias("metadata_added"),
    )


def index_faults(index: SearchIndex) -> DataFrame:
    """Find ids that lack metadata or do not have exactly one valid vector, and report the first failed check."""
    error_type = (
        F.when(F.col("chunk_id").isNull(), "no_metadata")
        .when(F.col("n_vectors") == 0, "no_vector")
        .when(~F.col("usable"), "bad_vector")
        .when(F.col("n_vectors") > 1, "repeated")
    )
    return (
        build_inventory(index)
        .select("chunk_int_id", "n_vectors", "source", error_type.alias("fault"))
        .dropna(subset="fault")
    )


def store_coverage(files: DataFrame, index: SearchIndex) -> DataFrame:
    """Report the searchable chunk count and indexing status of each document in the store or the index."""
    chunks = build_inventory(index).filter(F.col("source").isNotNull())
    indexed = chunks.groupBy("source").agg(
        F.count("*").alias("n_chunks"), F.count_if("usable").alias("n_searchable")
    )
    stored = select_documents(files).select("source", F.lit(True).alias("stored"))
    status = (
        F.when(F.col("stored").isNull(), "not_stored")
        .when(F.col("n_searchable") == 0, "not_indexed")
        .when(F.col("n_searchable") < F.col("n_chunks"), "partial")
        .otherwise("searchable")
    )
    return (
        indexed.join(stored, "source", "full")
        .fillna(0)
        .withColumn("status", status)
        .drop("stored")
    )


def build_id_mapping(index: SearchIndex) -> DataFrame:
    """Map each chunk's ``old_int_id`` to the deterministic ids derived from its position and text.

    Duplicate chunks get the same new ids. One of them is marked ``kept``: the smallest old id that has a vector, or
    the smallest overall if none does.
    """
    rekeyed = with_chunk_ids(
        index.metadata.withColumnRenamed("chunk_int_id", "old_int_id")
    )
    embedded = index.vectors.select(
        F.col("chunk_int_id").alias("old_int_id"), F.lit(True).alias("embedded")
    ).distinct()
    mapping = materialize(
        rekeyed.select("old_int_id", "chunk_id", "chunk_int_id").join(
            embedded, "old_int_id", "left"
        )
    )
    kept_id = F.coalesce(
        F.min(F.when(F.col("embedded"), F.col("old_int_id"))), F.min("old_int_id")
    )
    kept_ids = (
        mapping.groupBy("chunk_id")
        .agg(kept_id.alias("old_int_id"))
        .select("old_int_id", F.lit(True).alias("kept"))
    )
    # Use the old id as the join key, since it is unique even when many chunks share a new id.
    return (
        mapping.drop("embedded")
        .join(kept_ids, "old_int_id", "left")
        .fillna({"kept": False})
    )


def find_reusable_vectors(chunks: DataFrame, index: SearchIndex) -> DataFrame:
    """Set each chunk's ``embedding`` and ``donor_id`` from the live chunk with the same text and the smallest id.

    Both are null if there is no match. Texts are matched by hash, and only the matching vectors are shuffled.
    """
    text_hash = F.sha2("content", 256).alias("text")
    hashed_chunks = chunks.drop("embedding").withColumn("text", text_hash)
    matches = materialize_table(
        semi_join(
            index.metadata.select("chunk_int_id", text_hash),
            hashed_chunks.select("text"),
        )
    )
    matched_vectors = deduplicate_vectors(
        semi_join(index.vectors, matches.select("chunk_int_id")), index.dimension
    )
    vectors_by_hash = (
        matched_vectors.join(matches, "chunk_int_id")
        .groupBy("text")
        .agg(
            F.min("chunk_int_id").alias("donor_id"),
            F.min_by("embedding", "chunk_int_id").alias("embedding"),
        )
    )
    return lookup_join(
        hashed_chunks, materialize_table(vectors_by_hash), "text", "left"
    ).drop("text")
