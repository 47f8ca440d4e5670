"""Document store queries: bulk loads, uploads and listings."""

from pyspark.sql import DataFrame, SparkSession

from pagequarry.operators import store
from pagequarry.plans import store as jobs
from pagequarry.queries.folder import Folder
from pagequarry.schemas import DROP_FILES, STORE, STORED_FILES, UPLOADS
from pagequarry.sources.publishing import Published

# Source folder of the files in the drop_files table.
DROP_FOLDER = "/drop"


def bulk_load_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load the drop folder into the store and list each file as added, replaced or kept."""
    tables = Folder(spark, folder)
    published = jobs.bulk_load_folder(
        spark, DROP_FOLDER, tables.writable_store(), files=tables.path(DROP_FILES)
    )
    listing = store.with_digest(published.read(STORE.name)).join(
        published.read("loaded_files"), "path", "left"
    )
    return listing.select("path", "length", "sha256", "action").fillna(
        {"action": "kept"}
    )


def apply_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the upload log to the store and list each file with the upload that wrote it."""
    tables = Folder(spark, folder)
    return store_listing(
        jobs.apply_uploads(spark, tables.path(UPLOADS), tables.writable_store())
    )


def upload_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the upload log and return a receipt with the filename and path of each accepted upload."""
    tables = Folder(spark, folder)
    return jobs.apply_uploads(
        spark, tables.path(UPLOADS), tables.writable_store()
    ).read("upload_receipts")


def list_store(spark: SparkSession, folder: str) -> DataFrame:
    """List each stored file with its size, modification time and ingest status (ready, or why it is skipped)."""
    return store.build_manifest(Folder(spark, folder).read(STORED_FILES))


def upload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's outcome (rejected, created, replaced or unchanged) and whether it is still current."""
    tables = Folder(spark, folder)
    return store.upload_history(tables.read(UPLOADS), tables.read(STORED_FILES))


def store_listing(published: Published) -> DataFrame:
    """List each file in a published store with its upload sequence number, length and SHA-256 digest."""
    return store.with_digest(published.read(STORE.name)).select(
        "path", "upload_seq", "length", "sha256"
    )
