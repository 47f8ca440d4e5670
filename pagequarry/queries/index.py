"""Queries that build, update, repair and validate the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.functions.lists import collect_ordered_list
from pagequarry.models.embedders import STUB_EMBEDDER
from pagequarry.operators import indexing
from pagequarry.operators.joins import union_by_name
from pagequarry.operators.results import with_collected_list
from pagequarry.operators.search import embed_questions, search_vectors
from pagequarry.plans import index as jobs
from pagequarry.plans.store import bulk_load_folder
from pagequarry.queries.folder import Folder
from pagequarry.queries.store import DROP_FOLDER
from pagequarry.runtime import materialize, run_concurrently
from pagequarry.schemas import (
    DROP_FILES,
    EMBEDDED_CHUNKS,
    INDEX_METADATA,
    INDEX_VECTORS,
    QUESTIONS,
    STORED_FILES,
)
from pagequarry.sources.index import (
    EmbedderMismatch,
    SearchIndex,
    open_index,
    load_published_index,
)
from pagequarry.sources.publishing import Published

# Name of the model that produced the embeddings in the input tables.
STORED_EMBEDDER = "stored"


def build_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new index from the batch and return its joined vector and metadata tables."""
    return indexing.join_index_tables(
        load_published_index(_build_test_index(spark, folder))
    )


def write_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new index from the batch and return its vector table."""
    return _build_test_index(spark, folder).read(INDEX_VECTORS.name)


def write_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new index from the batch and return its metadata table."""
    return _build_test_index(spark, folder).read(INDEX_METADATA.name)


def append_index(spark: SparkSession, folder: str) -> DataFrame:
    """Append the batch to the index and return every ID, with flags for the tables it was added to."""
    data = Folder(spark, folder)
    index_location = data.writable_index()
    previous_index = open_index(spark, index_location)
    return indexing.diff_inventory(
        previous_index,
        load_published_index(
            jobs.append_index(spark, data.path(EMBEDDED_CHUNKS), index_location)
        ),
    )


def append_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Append the batch's valid vectors without deduplication and return the vector table."""
    data = Folder(spark, folder)
    return jobs.append_vectors(
        spark, data.path(EMBEDDED_CHUNKS), data.writable_index()
    ).read(INDEX_VECTORS.name)


def replace_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batch's documents, replacing their previous versions, and return every ID in the index."""
    data = Folder(spark, folder)
    published = jobs.replace_documents(
        spark, data.path(EMBEDDED_CHUNKS), data.writable_index()
    )
    batch_ids = published.read("batch_ids").withColumn("from_batch", F.lit(True))
    inventory = indexing.build_inventory(load_published_index(published)).drop("usable")
    return inventory.join(batch_ids, "chunk_int_id", "left").fillna(
        {"from_batch": False}
    )


def prune_index(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks whose documents are no longer stored from the index and return the removed chunks."""
    data = Folder(spark, folder)
    return jobs.prune_index(spark, data.path(STORED_FILES), data.writable_index()).read(
        "pruned_chunks"
    )


def compact_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the index and return its chunks with the number of duplicate vectors dropped per ID."""
    published = jobs.compact_index(spark, Folder(spark, folder).writable_index())
    duplicate_counts = published.read("repaired_faults").select(
        "chunk_int_id", (F.col("n_vectors") - 1).alias("copies_dropped")
    )
    compacted = indexing.join_index_tables(load_published_index(published)).select(
        "chunk_int_id", "source", "embedding"
    )
    return compacted.join(duplicate_counts, "chunk_int_id", "left").fillna(
        {"copies_dropped": 0}
    )


def migrate_chunk_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the index from random IDs to IDs derived from chunk position and text, and return the ID mapping."""
    return jobs.migrate_chunk_ids(spark, Folder(spark, folder).writable_index()).read(
        "id_map"
    )


def sync_folder_index(spark: SparkSession, folder: str) -> DataFrame:
    """Sync an index with the store after a bulk load and return its chunks, flagging new ones as ``added``."""
    data = Folder(spark, folder)
    initial_index, store = run_concurrently(
        spark,
        lambda: jobs.sync_folder_index(spark, data.path(STORED_FILES), data.output()),
        lambda: bulk_load_folder(
            spark, DROP_FOLDER, data.writable_store(), files=data.path(DROP_FILES)
        ),
    )
    published = jobs.sync_folder_index(spark, store.location, initial_index.location)
    added = (
        published.read("chunk_changes")
        .filter("change = 'added'")
        .select("chunk_id", F.lit(True).alias("added"))
    )
    return (
        indexing.join_index_tables(load_published_index(published))
        .join(added, "chunk_id", "left")
        .fillna({"added": False})
    )


def switch_embedder(spark: SparkSession, folder: str) -> DataFrame:
    """Search with each pair of question and index embedders, returning the nearest chunks or ``refused`` on a mismatch."""
    data = Folder(spark, folder)
    source_index = data.index()
    questions = data.questions()
    embedded_chunks = indexing.deduplicate_by_int_id(source_index.metadata).join(
        source_index.each_vector_once(), "chunk_int_id"
    )
    old_version, new_version, reembedded_questions = run_concurrently(
        spark,
        lambda: jobs.build_index(
            spark, materialize(embedded_chunks), data.output(), embedder=STORED_EMBEDDER
        ),
        lambda: jobs.switch_embedder(spark, folder, data.output()),
        lambda: materialize(embed_questions(questions)),
    )

    def try_search(index: SearchIndex, embedder: str, queries: DataFrame) -> DataFrame:
        base_df = queries.select(
            "query_id", F.lit(index.embedder).alias("index_embedder")
        )
        base_df = base_df.withColumn("question_embedder", F.lit(embedder))
        try:
            hits = search_vectors(queries, index, embedder)
        except EmbedderMismatch:
            return base_df.withColumn("refused", F.lit(True))
        ranked_ids = collect_ordered_list("chunk_int_id", "rank")
        return with_collected_list(
            base_df.withColumn("refused", F.lit(False)),
            hits,
            "query_id",
            "chunk_int_ids",
            ranked_ids,
        )

    questions_by_embedder = {
        STORED_EMBEDDER: questions,
        STUB_EMBEDDER: reembedded_questions,
    }
    return union_by_name(
        *(
            try_search(open_index(spark, version.location), *item)
            for version in (old_version, new_version)
            for item in questions_by_embedder.items()
        )
    )


def index_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return every ID that is missing from one of the two index tables or has an invalid or duplicate vector."""
    return indexing.index_faults(open_index(spark, folder))


def vector_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the dimensions, invalid values and norms of the batch, index and question vectors."""
    data = Folder(spark, folder)
    tables = (EMBEDDED_CHUNKS, INDEX_VECTORS, QUESTIONS)
    return indexing.profile_vectors({table.name: data.read(table) for table in tables})


def store_index_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document as searchable, partially indexed, not indexed or no longer stored."""
    data = Folder(spark, folder)
    return indexing.store_coverage(data.read(STORED_FILES), data.index())


def _build_test_index(spark: SparkSession, folder: str) -> Published:
    data = Folder(spark, folder)
    return jobs.build_index(spark, data.path(EMBEDDED_CHUNKS), data.output())
