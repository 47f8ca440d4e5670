"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagequarry.llm.texts import BLOCK_BYTES, iter_text_blocks
from pagequarry.runtime import materialize_table, ship_package

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_TASKS = 200_000


def qualified_column(name: str, table_alias: str | None = None) -> Column:
    """Reference a column by its literal name, including any dots, optionally qualified by ``table_alias``."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.col(f"{table_alias}.{quoted}" if table_alias else quoted)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only doc_id and text, so other columns are pruned and cannot cause name collisions."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    sized_by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded blocks of rows. It must yield lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, sized_by, block_bytes):
            for columns in func(block):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append the columns in ``schema``, computed by applying ``func`` to each block of rows.

    New columns replace input columns of the same name. ``keep`` lists the input columns to retain (default: all).
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    replaced_cols = {name.lower() for name in added_schema.names}
    kept_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in replaced_cols
    ]
    arrow_schema = to_arrow_schema(added_schema)
    input_cols = df.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(
            (batch.rename_columns(input_cols) for batch in batches), sized_by
        ):
            added = pa.record_batch(list(func(block)), schema=arrow_schema)
            yield pa.record_batch(
                [*block.select(kept_cols).columns, *added.columns],
                names=[*kept_cols, *arrow_schema.names],
            )

    # Use positional names because mapInArrow parses a dot in a column name as struct field access.
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(input_cols))))
    return renamed_df.mapInArrow(
        process_batches,
        StructType([*(df.schema[name] for name in kept_cols), *added_schema]),
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and eagerly clean up its shuffle files, which are never read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def shard_count(df: DataFrame, total: float | None, per_shard: int) -> int:
    """Return the number of shards needed to hold ``total`` at ``per_shard`` each, with at least one per core."""
    return max(
        math.ceil((total or 0) / per_shard),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_evenly(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition using the integer ``key`` as the partition ID, avoiding the skew caused by hash collisions."""
    return df.repartitionById(min(num_partitions, _MAX_TASKS), F.col(key))


def attach_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add each document's (doc_id, start, end) ``spans`` as a sorted array in ``output_col``, empty if it has none."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    kept_cols = [
        qualified_column(name, "docs")
        for name in docs.columns
        if name.lower() != output_col
    ]
    empty_spans = F.array().cast(spans_by_doc.schema["spans"].dataType)
    docs, has_id = docs.alias("docs"), F.col("docs.doc_id").isNotNull()
    joined = docs.where(has_id).join(
        spans_by_doc.alias("listed").hint("shuffle_hash"),
        F.col("docs.doc_id") == F.col("listed.doc_id"),
        "left",
    )
    # Rows with a null join key bypass the shuffle, which would skew them all into one task.
    return joined.select(
        *kept_cols, F.coalesce("listed.spans", empty_spans).alias(output_col)
    ).union(docs.where(~has_id).select(*kept_cols, empty_spans.alias(output_col)))
