"""Deterministic ids derived from the data, stable across reruns and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def chunk_id(
    source: Column | str,
    page_num: Column | str,
    chunk_index: Column | str,
    content: Column | str,
) -> Column:
    """Return the hex SHA-256 of a chunk's location and content. Free text is pre-hashed to avoid delimiter collisions."""
    return F.sha2(
        F.concat_ws(
            ":", F.sha2(source, 256), page_num, chunk_index, F.sha2(content, 256)
        ),
        256,
    )


def id_to_int64(text: Column | str) -> Column:
    """Return the first 8 bytes of the text's SHA-256 as a signed big-endian integer. Half of all values are negative."""
    return F.conv(F.substring(F.sha2(text, 256), 1, 16), 16, -10).cast("bigint")


def question_key(query: Column | str, top_k: Column | str) -> Column:
    """Return a 32-byte deduplication key, so requests with the same query and ``top_k`` share one search."""
    return F.unhex(F.sha2(F.concat_ws(":", top_k, query), 256))
