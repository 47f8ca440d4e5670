"""Extract numbered pages from documents. A corrupt file keeps the pages read so far and never fails the job."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagequarry.models.extractors import Extractor, form_feed_pages
from pagequarry.models.loading import WORKER_ERRORS
from pagequarry.runtime import ship_package, ensure_parallelism

_OUTPUT_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("page_num", pa.int32()),
        ("text", pa.string()),
        ("error", pa.string()),
    ]
)
_MAX_BATCH_BYTES = 8 << 20
_MAX_BATCH_ROWS = 10_000


def extract_documents(
    documents: DataFrame, extractor: Extractor = form_feed_pages
) -> DataFrame:
    """Parse each (source, content) once, producing rows for ``select_pages`` and ``select_extraction_errors``."""
    ship_package(documents.sparkSession)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for source, content in zip(batch["source"].to_pylist(), batch["content"]):
                for page_num, text, error in _read_pages(extractor, content.as_py()):
                    rows.append((source, page_num, text, error))
                    buffered_bytes += len(text or b"")
                    if (
                        buffered_bytes >= _MAX_BATCH_BYTES
                        or len(rows) >= _MAX_BATCH_ROWS
                    ):
                        yield pa.record_batch(list(zip(*rows)), _OUTPUT_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _OUTPUT_SCHEMA)

    schema = "source string, page_num int, text string, error string"
    return ensure_parallelism(documents.select("source", "content")).mapInArrow(
        extract_partition, schema
    )


def select_pages(extracted: DataFrame) -> DataFrame:
    """Return (source, page_num, text) for every extracted page, including blank ones. Page numbers are 1-based."""
    return extracted.filter(F.col("error").isNull()).drop("error")


def select_extraction_errors(extracted: DataFrame) -> DataFrame:
    """Return (source, pages_read, error) for every file that could not be fully parsed."""
    errors = extracted.filter(F.col("error").isNotNull())
    return errors.select("source", (F.col("page_num") - 1).alias("pages_read"), "error")


def _read_pages(
    extractor: Extractor, content: bytes
) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """Yield (page_num, text, error) for each page, stopping after the first parse error.

    Text is encoded here because parsers can return lone surrogates, which would make Arrow fail the whole task.
    """
    page_num = 1
    try:
        for text in extractor(content):
            yield page_num, text.encode("utf-8", "replace"), None
            page_num += 1
    except WORKER_ERRORS:
        raise
    except Exception as error:
        yield page_num, None, f"{type(error).__name__}: {error}".encode(
            "utf-8", "replace"
        )
