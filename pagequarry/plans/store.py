"""Jobs that load files into the document store. Files are inserted or replaced, never deleted."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pagequarry.operators.joins import lookup_join
from pagequarry.operators.store import (
    to_store_paths,
    files_to_load,
    get_latest_uploads,
    filter_unapplied_uploads,
    rejected_uploads,
    upload_receipts,
)
from pagequarry.runtime import job, materialize
from pagequarry.schemas import DROP_FILES, STORE, STORED_FILES, UPLOADS
from pagequarry.sources.folders import read_folder
from pagequarry.sources.publishing import Append, Published, Replace
from pagequarry.sources.tables import Input, load, read_parquet


def adopt_store(spark: SparkSession, table: str, store: str) -> Published:
    """Initialize a document store from an existing Parquet table of files, without copying the data."""
    read_parquet(spark, table, STORED_FILES)
    return Published.open(spark, store).adopt({STORE: table})


@job
def bulk_load_folder(
    spark: SparkSession,
    folder: str,
    store: str,
    *,
    files: Input | None = None,
    run_id: str | None = None
) -> Published:
    """Load a folder's top-level files into the store, replacing files with the same name.

    The folder is read from disk unless a ``files`` table is given. ``loaded_files`` records whether each path was
    added or replaced.
    """
    target = Published.open(spark, store)
    files_df = (
        read_folder(spark, folder) if files is None else load(spark, files, DROP_FILES)
    )
    loaded_df = to_store_paths(files_to_load(files_df, folder))
    paths_df = loaded_df.select("path")
    added_df = target.unknown(STORE.name, paths_df, "path").withColumn(
        "action", F.lit("added")
    )
    return target.publish(
        {"run_id": run_id},
        stored_files=Append(loaded_df, removing=paths_df),
        loaded_files=Replace(
            lookup_join(paths_df, added_df, "path", "left").fillna(
                {"action": "replaced"}
            )
        ),
    )


@job
def apply_uploads(spark: SparkSession, uploads: Input, store: str) -> Published:
    """Upsert an upload log into the store by file name, keeping the upload with the highest ``upload_seq``.

    The store tracks each file's applied sequence number, so logs may overlap, be replayed or arrive out of order. Each
    upload is recorded only once in ``upload_receipts`` or ``rejected_uploads``.
    """
    target = Published.open(spark, store)
    uploads_df = load(spark, uploads, UPLOADS)
    latest_df = get_latest_uploads(uploads_df)
    upserts_df = materialize(
        filter_unapplied_uploads(latest_df, target.read(STORE.name))
        if target.version
        else latest_df
    )
    return target.publish(
        stored_files=Append(upserts_df, removing=upserts_df.select("path")),
        upload_receipts=Append(
            target.unknown("upload_receipts", upload_receipts(uploads_df), "upload_seq")
        ),
        rejected_uploads=Append(
            target.unknown(
                "rejected_uploads", rejected_uploads(uploads_df), "upload_seq"
            )
        ),
    )
