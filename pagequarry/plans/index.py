"""Jobs that build and maintain an index. The vector and metadata tables are always updated atomically.

An index records which embedder produced its vectors and rejects vectors from any other. A batch published by an
ingest job records its own embedder; for a plain table, pass the name as ``embedder``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.functions.paths import path_rejection_reason, source_name, store_path
from pagequarry.functions.vectors import is_valid_vector
from pagequarry.operators.embedding import Embedding, embed_corpus
from pagequarry.operators.indexing import (
    count_by_reason,
    build_id_mapping,
    index_faults,
    select_metadata,
    deduplicate_by_int_id,
    validate_chunks,
    select_vectors,
)
from pagequarry.operators.ingestion import (
    Ingestion,
    ChunkChanges,
    compute_chunk_changes,
)
from pagequarry.operators.joins import semi_join, union_by_name, anti_join
from pagequarry.plans.ingest import load_files, build_model_metadata, plan_chunk_changes
from pagequarry.runtime import job, materialize, materialize_table
from pagequarry.schemas import (
    DIMENSION,
    EMBEDDED_CHUNKS,
    INDEX_METADATA,
    INDEX_VECTORS,
    STORED_FILES,
    UPLOADS,
)
from pagequarry.sources.index import (
    open_metadata,
    load_published_index,
    validate_embedder,
)
from pagequarry.sources.publishing import Append, Published, Remove, Replace
from pagequarry.sources.tables import (
    Input,
    get_vector_dimension,
    get_embedder_name,
    load,
)

_SOURCE_KEYED_TABLES = (INDEX_METADATA.name, "file_digests", "damaged_files")


@job
def build_index(
    spark: SparkSession,
    chunks: Input,
    index: str,
    *,
    dimension: int | None = None,
    embedder: str | None = None,
    run_id: str | None = None,
) -> Published:
    """Validate a batch of embedded chunks and publish it as a new index, replacing any existing one.

    Invalid chunks are written to ``quarantine`` with a reason and counted under ``set_aside`` in the version metadata.
    """
    model_metadata = _resolve_model_metadata(spark, chunks, dimension, embedder)
    valid_df, quarantined_df, metrics = _checked(
        spark, chunks, model_metadata["dimension"]
    )
    return (
        Published.open(spark, index)
        .cleared()
        .publish(
            metrics | model_metadata | {"sound": True, "run_id": run_id},
            index_vectors=Replace(select_vectors(valid_df)),
            index_metadata=Replace(select_metadata(valid_df)),
            quarantine=Replace(quarantined_df),
        )
    )


@job
def append_index(
    spark: SparkSession,
    chunks: Input,
    index: str,
    *,
    dimension: int | None = None,
    embedder: str | None = None,
) -> Published:
    """Append a batch to the index, creating it if needed. Each table gets only new ids, and no file is rewritten."""
    target = Published.open(spark, index)
    version_metadata = _carry_over_metadata(
        target, _resolve_model_metadata(spark, chunks, dimension, embedder)
    )
    valid_df, quarantined_df, metrics = _checked(
        spark, chunks, version_metadata["dimension"]
    )
    return target.publish(
        metrics | version_metadata,
        quarantine=Append(target.unknown("quarantine", quarantined_df, "chunk_id")),
        **_build_appends(target, valid_df),
    )


@job
def append_vectors(
    spark: SparkSession,
    chunks: Input,
    index: str,
    *,
    skip_known: bool = False,
    dimension: int | None = None,
    embedder: str | None = None,
) -> Published:
    """Append a batch's valid vectors to the vector table only.

    Invalid vectors are counted under ``left_out`` in the version metadata. Ids already in the table are appended
    again unless ``skip_known`` is set.
    """
    target = Published.open(spark, index)
    model_metadata = _resolve_model_metadata(spark, chunks, dimension, embedder)
    batch_df = select_vectors(load(spark, chunks, EMBEDDED_CHUNKS))
    is_valid = is_valid_vector("embedding", model_metadata["dimension"])
    version_metadata = _carry_over_metadata(target, model_metadata) | {
        "sound": False,
        "left_out": batch_df.filter(~is_valid).count(),
    }
    candidates_df = (
        target.unknown(INDEX_VECTORS.name, batch_df, "chunk_int_id")
        if skip_known
        else batch_df
    )
    return target.publish(
        version_metadata, index_vectors=Append(candidates_df.filter(is_valid))
    )


@job
def replace_documents(
    spark: SparkSession, chunks: Input, index: str, *, embedder: str | None = None
) -> Published:
    """Upsert whole documents, replacing all indexed chunks of each source with that source's chunks in the batch.

    ``batch_ids`` lists the ids written by this run.
    """
    target = Published.open(spark, index)
    current_index = load_published_index(target)
    version_metadata = _carry_over_metadata(
        target,
        _resolve_model_metadata(spark, chunks, current_index.dimension, embedder),
    )
    valid_df, quarantined_df, metrics = _checked(spark, chunks, current_index.dimension)
    new_ids = valid_df.select("chunk_int_id")
    old_ids = semi_join(
        current_index.metadata.select("chunk_int_id", "source"),
        valid_df.select("source"),
    ).drop("source")
    ids_to_delete = materialize(old_ids.union(new_ids))
    return target.publish(
        metrics | version_metadata,
        index_vectors=Append(select_vectors(valid_df), removing=ids_to_delete),
        index_metadata=Append(select_metadata(valid_df), removing=ids_to_delete),
        quarantine=Append(target.unknown("quarantine", quarantined_df, "chunk_id")),
        batch_ids=Replace(new_ids),
    )


@job
def prune_index(spark: SparkSession, store: Input, index: str) -> Published:
    """Delete the chunks of documents that are no longer in the store, and list them in ``pruned_chunks``."""
    target = Published.open(spark, index)
    current_index = load_published_index(target)
    chunk_paths_df = current_index.metadata.select(
        "chunk_int_id", "source", store_path("source").alias("path")
    )
    stale_df = materialize(
        anti_join(chunk_paths_df, load(spark, store, STORED_FILES).select("path")).drop(
            "path"
        )
    )
    ids_to_delete = stale_df.select("chunk_int_id")
    vectors_by_id = semi_join(
        current_index.vectors.select("chunk_int_id"), ids_to_delete
    ).groupBy("chunk_int_id")
    report_df = stale_df.join(
        vectors_by_id.agg(F.count("*").alias("vectors_removed")), "chunk_int_id", "left"
    ).fillna(0)
    return target.publish(
        _carry_over_metadata(target),
        index_vectors=Remove(ids_to_delete),
        index_metadata=Remove(ids_to_delete),
        pruned_chunks=Replace(report_df),
    )


@job
def compact_index(spark: SparkSession, index: str) -> Published:
    """Rewrite an index, dropping duplicate, stale and invalid vectors as well as metadata rows that have no vector.

    The joins use only the ids with integrity errors, so as long as those are few, the remaining rows are copied
    without a shuffle. ``repaired_faults`` lists those ids, and ``dropped`` in the version metadata counts the deleted
    rows by table and reason.
    """
    target = Published.open(spark, index)
    current_index = load_published_index(target)
    errors_df = materialize_table(index_faults(current_index))
    is_duplicate = F.col("fault") == "repeated"
    deduplicated_df = semi_join(
        current_index.vectors, errors_df.filter(is_duplicate).select("chunk_int_id")
    ).dropDuplicates(["chunk_int_id"])
    dropped_counts_df = errors_df.groupBy("fault").agg(
        F.sum(F.col("n_vectors") - is_duplicate.cast("int")).alias("vectors"),
        F.count_if(F.col("source").isNotNull() & ~is_duplicate).alias("metadata"),
    )
    dropped_counts = {
        row.fault: {"vectors": row.vectors, "metadata": row.metadata}
        for row in dropped_counts_df.collect()
    }
    return target.publish(
        _carry_over_metadata(target) | {"sound": True, "dropped": dropped_counts},
        index_vectors=Replace(
            anti_join(
                current_index.vectors, errors_df.select("chunk_int_id")
            ).unionByName(deduplicated_df)
        ),
        index_metadata=Replace(
            anti_join(
                current_index.metadata,
                errors_df.filter(~is_duplicate).select("chunk_int_id"),
            )
        ),
        repaired_faults=Replace(errors_df),
    )


@job
def migrate_chunk_ids(spark: SparkSession, index: str) -> Published:
    """Migrate an index from random ids to deterministic ids derived from each chunk's position and text.

    Vectors are preserved, and ``id_map`` maps old ids to new ones. Fails without modifying the index if two different
    chunks collide on a 64-bit id.
    """
    target = Published.open(spark, index)
    current_index = load_published_index(target)
    id_map_df = materialize_table(build_id_mapping(current_index))
    retained_df = id_map_df.filter("kept")
    if (
        n_collisions := retained_df.groupBy("chunk_int_id")
        .count()
        .filter("count > 1")
        .count()
    ):
        raise ValueError(
            f"{n_collisions} new 64-bit ids would each be shared by different chunks"
        )

    def remap_ids(df: DataFrame) -> DataFrame:
        return (
            df.drop("chunk_id")
            .withColumnRenamed("chunk_int_id", "old_int_id")
            .join(retained_df, "old_int_id")
        )

    return target.publish(
        _carry_over_metadata(target),
        index_vectors=Replace(
            select_vectors(
                remap_ids(current_index.vectors.dropDuplicates(["chunk_int_id"]))
            )
        ),
        index_metadata=Replace(select_metadata(remap_ids(current_index.metadata))),
        id_map=Replace(id_map_df),
    )


@job
def index_documents(
    spark: SparkSession, files: Input, index: str, *, ingestion: Ingestion = Ingestion()
) -> Published:
    """Ingest files directly into the index. Each file replaces any earlier version with the same name.

    Chunks that are already indexed are not re-embedded.
    """
    latest_content = F.max(F.struct("modified_at", "content"))["content"].alias(
        "content"
    )
    latest_files_df = materialize(
        load(spark, files, STORED_FILES).groupBy("path").agg(latest_content)
    )
    return _sync_files(
        Published.open(spark, index), latest_files_df, ingestion, complete=False
    )


@job
def sync_folder_index(
    spark: SparkSession,
    store: Input,
    index: str,
    *,
    raw_folder: bool = False,
    ingestion: Ingestion = Ingestion(),
) -> Published:
    """Sync the index to contain exactly the documents currently in the store, or in a folder of raw files.

    Changes are detected by comparing content hashes with the previous run's ``file_digests``. Only new and changed
    files are parsed, and only new chunks are embedded. ``chunk_changes`` lists the chunks this run added and removed.
    """
    return _sync_files(
        Published.open(spark, index),
        load_files(spark, store, raw_folder),
        ingestion,
        complete=True,
    )


@job
def index_uploads(
    spark: SparkSession,
    uploads: Input,
    index: str,
    *,
    ingestion: Ingestion = Ingestion(),
) -> Published:
    """Upsert the latest version of each uploaded document into the index, replacing the chunks of earlier versions."""
    target = Published.open(spark, index)
    changes, tracking_writes = plan_chunk_changes(
        target, load(spark, uploads, UPLOADS), INDEX_METADATA.name, ingestion
    )
    return target.publish(
        _carry_over_metadata_for_embedding(target, ingestion.embedding),
        **_changes_to_appends(changes),
        **tracking_writes,
    )


@job
def switch_embedder(
    spark: SparkSession,
    index: str,
    new_index: str,
    *,
    embedding: Embedding = Embedding(),
) -> Published:
    """Re-embed all indexed chunks with another model and atomically publish a new index that records that model.

    The old index stays searchable throughout, even if the new one is published to the same location.
    """
    chunks = open_metadata(spark, index)
    if not Published.open(spark, index).notes.get("sound"):
        chunks = materialize_table(deduplicate_by_int_id(chunks))
    return (
        Published.open(spark, new_index)
        .cleared()
        .publish(
            build_model_metadata(embedding) | {"sound": True},
            index_vectors=Replace(embed_corpus(chunks, embedding.strict())),
            index_metadata=Replace(chunks),
        )
    )


def _sync_files(
    target: Published, files: DataFrame, ingestion: Ingestion, complete: bool
) -> Published:
    """Reindex files whose content changed. If ``complete``, also delete every source that is missing from ``files``."""
    version_metadata = _carry_over_metadata_for_embedding(
        target, ingestion.embedding
    ) | {"digests_for": repr(ingestion.chunking)}
    valid_files_df = files.filter(
        path_rejection_reason(F.col("path")).isNull()
    ).withColumn("source", source_name("path"))
    digests_df = changed_df = materialize_table(
        valid_files_df.select("source", F.sha2("content", 256).alias("sha256"))
    )
    # All other jobs drop the "digests_for" key, because the digests no longer reflect the index after they run.
    digests_valid = target.notes.get("digests_for") == version_metadata["digests_for"]
    if digests_valid:
        previous_digests_df = semi_join(
            target.read("file_digests"), digests_df.select("source")
        )
        changed_df = materialize_table(
            digests_df.join(previous_digests_df, digests_df.columns, "left_anti")
        )
    affected_sources = changed_df.select("source")
    indexed_df = target.find(INDEX_METADATA.name)
    if complete and indexed_df is not None:
        existing_source_dfs = [
            target.read(name).select("source")
            for name in _SOURCE_KEYED_TABLES
            if name in target.tables
        ]
        affected_sources = materialize_table(
            affected_sources.union(
                union_by_name(*existing_source_dfs)
                .distinct()
                .join(digests_df, "source", "left_anti")
            )
        )
    changes = compute_chunk_changes(
        (
            semi_join(valid_files_df, changed_df.select("source"))
            if digests_valid
            else valid_files_df
        ),
        affected_sources,
        indexed_df,
        ingestion,
    )
    return target.publish(
        version_metadata,
        file_digests=(
            Append(changed_df, removing=affected_sources)
            if digests_valid
            else Replace(digests_df)
        ),
        damaged_files=Append(changes.damaged, removing=affected_sources),
        chunk_changes=Replace(changes.changes().drop("embedding")),
        **_changes_to_appends(changes),
    )


def _changes_to_appends(changes: ChunkChanges) -> dict[str, Append]:
    ids_to_delete = (
        None if changes.removed.isEmpty() else changes.removed.select("chunk_int_id")
    )
    return {
        INDEX_VECTORS.name: Append(
            select_vectors(changes.added), removing=ids_to_delete
        ),
        INDEX_METADATA.name: Append(
            select_metadata(changes.added), removing=ids_to_delete
        ),
    }


def _checked(
    spark: SparkSession, chunks: Input, dimension: int
) -> tuple[DataFrame, DataFrame, dict]:
    valid_df, quarantined_df = validate_chunks(
        load(spark, chunks, EMBEDDED_CHUNKS), dimension
    )
    quarantined_df = materialize(quarantined_df)
    return valid_df, quarantined_df, {"set_aside": count_by_reason(quarantined_df)}


def _build_appends(target: Published, chunks: DataFrame) -> dict[str, Append]:
    tables = {
        INDEX_VECTORS.name: select_vectors(chunks),
        INDEX_METADATA.name: select_metadata(chunks),
    }
    return {
        name: Append(target.unknown(name, df, "chunk_int_id"))
        for name, df in tables.items()
    }


def _resolve_model_metadata(
    spark: SparkSession, chunks: Input, dimension: int | None, embedder: str | None
) -> dict:
    """Return a batch's dimension and embedder, defaulting to the values recorded by the job that published it."""
    if recorded_embedder := get_embedder_name(spark, chunks):
        validate_embedder(recorded_embedder, embedder)
    return {
        "dimension": dimension or get_vector_dimension(spark, chunks),
        "embedder": embedder or recorded_embedder,
    }


def _carry_over_metadata(target: Published, model_metadata: dict | None = None) -> dict:
    """Return the version metadata for an update that preserves index integrity (the ``sound`` flag).

    ``model_metadata`` describes any new vectors and must match the index's dimension and embedder.
    """
    if not target.version:
        return model_metadata | {"sound": True}
    dimension = target.notes.get(
        "dimension", model_metadata["dimension"] if model_metadata else DIMENSION
    )
    if model_metadata and model_metadata["dimension"] != dimension:
        raise ValueError(
            f"the index has dimension {dimension}, not {model_metadata['dimension']}"
        )
    validate_embedder(
        target.notes.get("embedder"), model_metadata and model_metadata["embedder"]
    )
    return {
        "dimension": dimension,
        "embedder": target.notes.get("embedder"),
        "sound": target.notes.get("sound", False),
    }


def _carry_over_metadata_for_embedding(target: Published, embedding: Embedding) -> dict:
    version_metadata = _carry_over_metadata(target, build_model_metadata(embedding))
    return version_metadata | {
        "sound": version_metadata["sound"] and embedding.on_error == "fail"
    }
