"""Transformations for the document store, a table of (path, modified_at, content), and its bulk loads and uploads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.paths import (
    file_status,
    is_direct_child,
    source_name,
    store_path,
)
from pagequarry.operators.joins import lookup_join, semi_join, union_by_name
from pagequarry.operators.slices import with_lag


def _content_length() -> Column:
    return F.octet_length("content").cast("bigint")


def _has_filename() -> Column:
    return F.coalesce(F.col("filename") != "", F.lit(False))


def build_manifest(files: DataFrame) -> DataFrame:
    """List every file with its size, modification time and ingest status (ready, or the reason it is skipped)."""
    status = file_status(F.col("path"), _content_length()).alias("status")
    return files.select(
        "path",
        source_name("path").alias("source"),
        _content_length().alias("length"),
        "modified_at",
        status,
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``length`` and ``sha256``."""
    return files.withColumns(
        {"length": _content_length(), "sha256": F.sha2("content", 256)}
    ).drop("content")


def select_documents(files: DataFrame) -> DataFrame:
    """Return (source, content) for the files that are ready to ingest."""
    ready_files = files.filter(file_status(F.col("path"), _content_length()) == "ready")
    return ready_files.select(source_name("path").alias("source"), "content")


def files_to_load(files: DataFrame, folder: str) -> DataFrame:
    """Return the files to bulk load: direct children of ``folder``, of any file type, excluding dotfiles."""
    return files.filter(
        is_direct_child(F.col("path"), folder) & ~source_name("path").startswith(".")
    )


def to_store_paths(files: DataFrame) -> DataFrame:
    """Map the files of a single folder to their store paths, with a null ``upload_seq``."""
    return files.withColumns(
        {
            "path": store_path(source_name("path")),
            "upload_seq": F.lit(None).cast("bigint"),
        }
    )


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that have a filename, with their destination ``path``."""
    return uploads.filter(_has_filename()).withColumn("path", store_path("filename"))


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads without a filename, deduplicated by ``upload_seq``."""
    return uploads.filter(~_has_filename()).dropDuplicates(["upload_seq"])


def upload_receipts(uploads: DataFrame) -> DataFrame:
    """Return (upload_seq, filename, path) for each accepted upload, including those later overwritten."""
    return accepted_uploads(uploads).select("upload_seq", "filename", "path").distinct()


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload per path as a store row. With map-side aggregation, each task emits one row per path."""
    record = F.struct(
        F.col("uploaded_at").alias("modified_at"), "content", "upload_seq"
    )
    latest = (
        accepted_uploads(uploads)
        .groupBy("path")
        .agg(F.max_by(record, "upload_seq").alias("write"))
    )
    return latest.select("path", "write.*")


def filter_unapplied_uploads(files: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the ``files`` whose ``upload_seq`` is greater than the one in ``applied`` for their path, if any."""
    joined = lookup_join(
        files,
        applied.select("path", F.col("upload_seq").alias("applied_seq")),
        "path",
        "left",
    )
    return joined.filter(
        F.coalesce(F.col("upload_seq") > F.col("applied_seq"), F.lit(True))
    ).drop("applied_seq")


def upload_history(uploads: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Classify each upload as created, replaced, unchanged or rejected, and flag the current version of each file.

    Contents are compared by hash to avoid shuffling them, and the log may be arbitrarily skewed toward one path.
    """
    writes = accepted_uploads(uploads)
    content_hash = F.sha2("content", 256).alias("edition")
    # Existing files get a null upload_seq, so they sort before every upload to the same path.
    existing_versions = semi_join(stored_files, writes.select("path")).select(
        "path", content_hash
    )
    versions = union_by_name(
        writes.select("path", "upload_seq", content_hash), existing_versions
    ).distinct()
    outcome = (
        F.when(F.col("previous").isNull(), "created")
        .when(F.col("previous") == F.col("edition"), "unchanged")
        .otherwise("replaced")
    )
    history = with_lag(versions, "path", "upload_seq", "edition").filter(
        F.col("upload_seq").isNotNull()
    )
    accepted = history.select(
        "upload_seq",
        "path",
        outcome.alias("outcome"),
        F.col("is_last").alias("is_current"),
    )
    rejected_columns = [
        F.lit("rejected").alias("outcome"),
        F.lit(False).alias("is_current"),
    ]
    return union_by_name(
        accepted, rejected_uploads(uploads).select("upload_seq", *rejected_columns)
    )
