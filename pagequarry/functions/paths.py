"""Path helpers for the document store, and validation of which files count as documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_FOLDER = "/data/"
DOCUMENT_SUFFIX = ".pdf"


def source_name(path: Column | str) -> Column:
    """Return the basename: the text after the last slash, unmodified."""
    return F.substring_index(path, "/", -1)


def store_path(name: Column | str) -> Column:
    """Return the document store path for a file name."""
    return F.concat(F.lit(STORE_FOLDER), name)


def is_direct_child(path: Column, folder: str) -> Column:
    """Check whether the file is directly in ``folder``, rather than in a subfolder or elsewhere."""
    return path == F.concat(F.lit(folder.rstrip("/") + "/"), source_name(path))


def path_rejection_reason(path: Column) -> Column:
    """Return why the path is not a valid document path ('nested', 'hidden' or 'not_pdf'), or null if it is valid."""
    name = source_name(path)
    return (
        F.when(~is_direct_child(path, STORE_FOLDER), "nested")
        .when(name.startswith(".") | name.startswith("_"), "hidden")
        .when(~name.endswith(DOCUMENT_SUFFIX), "not_pdf")
    )


def file_status(path: Column, length: Column) -> Column:
    """Return 'ready' if the file is eligible for ingestion, otherwise the reason it is skipped."""
    return F.coalesce(
        path_rejection_reason(path), F.when(length == 0, "empty").otherwise("ready")
    )
