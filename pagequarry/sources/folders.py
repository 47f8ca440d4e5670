"""Read folders of raw files as (path, modified_at, content). The folders must be accessible from the executors."""

import os
import re
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pagequarry.functions.paths import DOCUMENT_SUFFIX, source_name
from pagequarry.runtime import materialize_table, ship_package, new_table_location
from pagequarry.sources.filesystem import Location, resolve_arrow_filesystem

_TASK_BYTES = 128 << 20
_MAX_LISTING_TASKS = 32
_LISTING_BATCH_SIZE = 4096
_LISTING_PAGE = 50_000
_LISTING_DDL = "name string, length bigint, modified_at timestamp"
_LISTING_ARROW_SCHEMA = pa.schema(
    [
        ("name", pa.string()),
        ("length", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the top-level documents in a folder. Spark's file source skips empty and hidden files."""
    return _load_documents(spark, spark.read, folder)


def stream_documents(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the top-level documents in a folder. New files are detected, but overwritten files are not."""
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_documents(spark, reader, folder)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List (name, length, modified_at) for every top-level file in a folder, without opening the files.

    A mounted folder needs one stat call per file, so its listing is sharded across tasks. A remote listing has a single
    cursor, so it is written page by page to a table that tasks can read in parallel.
    """
    ship_package(spark)
    location = Location(spark, folder).qualified()
    if not location.startswith("file:"):
        return _list_folder_paginated(spark, location)
    num_shards = min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            files = (
                entry
                for entry in _iter_shard_entries(location, shard_id, num_shards)
                if entry.is_file
            )
            for rows in batched(
                ((file.base_name, file.size, file.mtime) for file in files),
                _LISTING_BATCH_SIZE,
            ):
                yield pa.record_batch(list(zip(*rows)), _LISTING_ARROW_SCHEMA)

    return spark.range(0, num_shards, 1, num_shards).mapInArrow(
        list_shards, _LISTING_DDL
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every top-level file in a folder.

    A bulk load must include empty files and names that start with an underscore, which Spark's file source skips.
    The listing is therefore partitioned by name, and each task opens its files only if the content column is used.
    """
    listing_df = materialize_table(list_folder(spark, folder))
    total_bytes = listing_df.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES
    )
    path = F.concat(F.lit(folder.rstrip("/") + "/"), "name").alias("path")
    content = _content_column(Location(spark, folder).qualified(), F.col("name"))
    return listing_df.repartition(num_partitions, "name").select(
        path, "modified_at", content
    )


def _list_folder_paginated(spark: SparkSession, location: str) -> DataFrame:
    listing_path = new_table_location(spark)
    spark.createDataFrame(
        _LISTING_ARROW_SCHEMA.empty_table(), _LISTING_DDL
    ).write.parquet(listing_path)
    for rows in batched(Location(spark, location).files(), _LISTING_PAGE):
        page = pa.table(list(zip(*rows)), schema=_LISTING_ARROW_SCHEMA)
        spark.createDataFrame(page, _LISTING_DDL).coalesce(1).write.parquet(
            listing_path, mode="append"
        )
    return spark.read.schema(_LISTING_DDL).parquet(listing_path)


def _iter_shard_entries(
    location: str, shard_id: int, num_shards: int
) -> Iterator[arrow_fs.FileInfo]:
    filesystem, root = resolve_arrow_filesystem(location)
    with os.scandir(root) as entries:
        shard_paths = (
            entry.path
            for entry in entries
            if zlib.crc32(os.fsencode(entry.name)) % num_shards == shard_id
        )
        yield from map(filesystem.get_file_info, shard_paths)


def _content_column(location: str, name_col: Column) -> Column:
    @F.arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for file_names in batches:
            filesystem, root = resolve_arrow_filesystem(location)
            for file_name in file_names.to_pylist():
                with filesystem.open_input_file(f"{root}/{file_name}") as file:
                    yield pa.array([file.read()], pa.binary())

    return read_content(name_col).alias("content")


def _load_documents(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    ship_package(spark)
    location = Location(spark, folder).qualified()
    # Recursive lookup disables partition discovery, which would find a subfolder such as year=2024 and read only that.
    files_df = reader.load(
        folder,
        "binaryFile",
        pathGlobFilter=f"*{DOCUMENT_SUFFIX}",
        recursiveFileLookup=True,
    )
    depth = F.array_size(F.split("_metadata.file_path", "/+"))
    top_level_df = files_df.filter(
        depth == len(re.split("/+", location.rstrip("/"))) + 1
    )
    # Hadoop can list but not open files with a colon in the name, so read those through Arrow.
    has_colon = F.col("_metadata.file_name").contains(":")
    metadata_cols = ["path", F.col("modificationTime").alias("modified_at")]
    colon_files_df = top_level_df.filter(has_colon).select(
        *metadata_cols, _content_column(location, source_name("path"))
    )
    return (
        top_level_df.filter(~has_colon)
        .select(*metadata_cols, "content")
        .union(colon_files_df)
    )
