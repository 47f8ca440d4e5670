"""Shared test helpers for data directories, DuckDB queries, row comparison and synthetic test data."""

import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pagequarry import limits
from pagequarry.runtime import build_session
from pagequarry.schemas import DIMENSION, Table

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)
RAW_DOCUMENTS = ["a.pdf", "c d%20+é.pdf", "notes 10:30.pdf"]

# Low thresholds that force small inputs to use the plans meant for inputs too large to broadcast.
LARGE_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_BYTES.key: 0,
    limits.BROADCAST_KEYS.key: 50,
    limits.HOT_KEY_ROWS.key: 5,
    limits.TILE_QUERIES.key: 60,
    limits.TILE_ROWS.key: 200,
    limits.WINDOW_ROWS.key: 0,
    limits.LOCAL_EDGES.key: 1,
}


def local_session() -> SparkSession:
    conf = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    spark = build_session("pagequarry-tests", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"create view {table_path.stem} as select * from '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert _close(
            actual_row, expected_row
        ), f"{str(actual_row)[:600]} != {str(expected_row)[:600]}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def as_arrow(table: Table, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def frame(spark: SparkSession, table: Table, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table, rows), table.schema)


def write_rows(path: Path, table: Table, rows: list[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table, rows), path)
    return str(path)


def padded_vector(*values: float) -> list[float]:
    """Return the given values as a vector, zero-padded to the index dimension."""
    return [*map(float, values), *[0.0] * (DIMENSION - len(values))]


def numbered_words(count: int, start: int = 0, stem: str = "w") -> str:
    return " ".join(f"{stem}{number}" for number in range(start, start + count))


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    right = np.asarray(right, np.float64)
    return np.array(
        [((row - right) ** 2).sum(axis=1) for row in np.asarray(left, np.float64)]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype).partition(",")[0]
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _order(value):
    if isinstance(value, dict):
        return _order(list(value.values()))
    if isinstance(value, (list, tuple)):
        return 1, [_order(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def _close(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    return False
