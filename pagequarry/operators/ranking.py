"""Per-query ranking and top-k filtering of scored candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagequarry import limits
from pagequarry.operators.slices import with_row_number
from pagequarry.runtime import materialize


def get_max_top_k(queries: DataFrame) -> int:
    """Return the largest ``top_k``, which bounds the length of the lists to rank."""
    return queries.agg(F.max("top_k")).collect()[0][0] or 0


def get_max_group_size(df: DataFrame, key: str = "query_id") -> int:
    """Return the maximum number of rows per key."""
    return df.groupBy(key).count().agg(F.max("count")).collect()[0][0] or 0


def rank_hits(
    candidates: DataFrame, labels: list[str], max_group_size: int, score: str = "score"
) -> DataFrame:
    """Add a 1-based ``rank`` per ``query_id``, ordered by ascending ``score`` and then by the label columns.

    ``max_group_size`` bounds the candidates per query. If that is too many for one task, ranking is done in slices.
    """
    sort_columns = [score, *labels]
    if max_group_size <= limits.WINDOW_ROWS.of(candidates):
        return candidates.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("query_id").orderBy(*sort_columns)),
        )
    return with_row_number(
        materialize(candidates.drop("rank")), "query_id", sort_columns, "rank"
    )


def top_k(ranked: DataFrame) -> DataFrame:
    """Keep the rows ranked within each query's ``top_k``."""
    return ranked.filter(F.col("rank") <= F.col("top_k")).withColumn(
        "rank", F.col("rank").cast("int")
    )
