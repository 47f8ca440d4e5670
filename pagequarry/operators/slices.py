"""Skew-tolerant window functions for groups too large for one task.

Rows are range-partitioned evenly, regardless of group size. One window runs within each partition, and a second,
over a single row per group and partition, propagates the result across partition boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagequarry.runtime import materialize


def _range_partition(df: DataFrame, *order_cols: str) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_cols).withColumn("_slice", F.spark_partition_id())
    )


def with_row_number(
    df: DataFrame, group_col: str, order_cols: list[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``."""
    partitioned = _range_partition(df, group_col, *order_cols)
    sizes = partitioned.groupBy(group_col, "_slice").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("count")
    offsets = sizes.select(group_col, "_slice", preceding_count.alias("_before"))
    numbered = partitioned.withColumn(
        output_col,
        F.row_number().over(
            Window.partitionBy(group_col, "_slice").orderBy(*order_cols)
        ),
    )
    return numbered.join(offsets, [group_col, "_slice"]).select(
        *df.columns, (F.col(output_col) + F.col("_before")).alias(output_col)
    )


def with_lag(
    df: DataFrame, group_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` within the group, and ``is_last``. ``value_col`` must not be null."""
    partitioned = _range_partition(df, group_col, order_col)
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    last_values = partitioned.groupBy(group_col, "_slice").agg(
        F.max(F.struct(order_col, value_col))[value_col].alias("_end")
    )
    boundaries = last_values.select(
        group_col,
        "_slice",
        F.lag("_end").over(group_window).alias("_carried"),
        F.lead("_slice").over(group_window).alias("_next"),
    )
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(order_col)
    return partitioned.join(boundaries, [group_col, "_slice"]).select(
        *df.columns,
        F.coalesce(F.lag(value_col).over(partition_window), "_carried").alias(
            "previous"
        ),
        F.coalesce(F.lead("_slice").over(partition_window), "_next")
        .isNull()
        .alias("is_last"),
    )
