"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagequarry.runtime import materialize, passing_tables, ship_package
from pagequarry.schemas import Table
from pagequarry.sources.publishing import Append, Published
from pagequarry.sources.tables import Input, load_stream


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    With an ``interval`` such as '1 minute', the query runs until stopped. Otherwise it processes the available data
    and terminates.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, source: Input, table: Table) -> DataFrame:
        return load_stream(spark, source, table, self.files_per_batch)

    def start(
        self,
        stream_df: DataFrame,
        output: str,
        name: str,
        process_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. It is checkpointed under ``output`` by job ``name``, so repeating the call resumes it."""
        ship_package(stream_df.sparkSession)

        def run_batch(batch_df: DataFrame, _: int) -> None:
            with passing_tables(batch_df.sparkSession):
                process_batch(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{output}/_streams/{name}"
        )
        return writer.trigger(**trigger).foreachBatch(run_batch).start()


def process_once_per_key(
    batch_df: DataFrame,
    key: str,
    output: str,
    transform: Callable[[DataFrame], dict[str, DataFrame]],
) -> Published:
    """Apply ``transform`` to one row per unprocessed key, and append the tables it returns.

    The keys are recorded in the ``handled`` table in the same commit, so duplicates are skipped however late they are.
    """
    target = Published.open(batch_df.sparkSession, output)
    unprocessed_df = materialize(
        target.unknown("handled", batch_df, key).dropDuplicates([key])
    )
    tables = transform(unprocessed_df) | {"handled": unprocessed_df.select(key)}
    return target.publish(**{name: Append(df) for name, df in tables.items()})
