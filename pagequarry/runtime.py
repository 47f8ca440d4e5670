"""Spark session utilities: scratch storage, materialization, parallelism, and shipping this package to the workers."""

import atexit
import io
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry import limits
from pagequarry.functions.sizes import estimate_row_bytes
from pagequarry.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_TABLE_FOLDER_SETTING = "pagequarry.tableFolder"
_MIN_TASK_BYTES = 128 << 10
_TARGET_TASK_BYTES = 128 << 20
_SOURCE_PLAN_NODES = {"LogicalRelation", "LogicalRDD", "LocalRelation"}

_setup_lock = threading.RLock()
_shipped_contexts = weakref.WeakSet()
# Paths written by each active ``passing_tables`` block, keyed by the block's scratch directory.
_written_locations: dict[str, list[str]] = {}


def build_session(
    app_name: str = "pagequarry", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. The tuning does not affect results."""
    defaults = {
        # Model inference and distance computations are far more expensive than the input size suggests.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(_MIN_TASK_BYTES),
        # Rows are large: a vector has hundreds of values, and a stored file can be megabytes.
        "spark.sql.parquet.columnarReaderBatchSize": "512",
        # One micro-batch generates more classes than the default limit of 100, forcing recompilation on every batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Streaming state is never evicted by a watermark, so it must be able to spill to disk.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It gets a temporary folder, which is removed when Python ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir:
                if sc.master.partition("[")[0] != "local":
                    raise ValueError(
                        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                    )
                temp_dir = tempfile.TemporaryDirectory(
                    prefix="pagequarry-", ignore_cleanup_errors=True
                )
                atexit.register(temp_dir.cleanup)
                checkpoint_dir = temp_dir.name
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything the block wrote through ``materialize`` and ``materialize_table``.

    Streaming jobs wrap each micro-batch in this, so they can run for months without filling the scratch directory.
    """
    sc = spark.sparkContext
    scope_dir = new_scratch_location(spark, "batch")
    previous_dir, _written_locations[scope_dir] = sc.getLocalProperty(
        _TABLE_FOLDER_SETTING
    ), [scope_dir]
    sc.setLocalProperty(_TABLE_FOLDER_SETTING, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_TABLE_FOLDER_SETTING, previous_dir)
        for path in map(
            spark._jvm.org.apache.hadoop.fs.Path, _written_locations.pop(scope_dir)
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def job(function: Callable) -> Callable:
    """Decorate a batch job to delete its intermediate results on exit. The job must publish everything it returns."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with passing_tables(spark):
            return function(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, so it is computed once and survives executor loss."""
    get_scratch_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if cleanup_paths := _written_locations.get(
        df.sparkSession.sparkContext.getLocalProperty(_TABLE_FOLDER_SETTING)
    ):
        cleanup_paths.append(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its plan is only a scan with filters and projections."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return df if node.nodeName() in _SOURCE_PLAN_NODES else materialize(df)


def new_table_location(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table."""
    return f"{spark.sparkContext.getLocalProperty(_TABLE_FOLDER_SETTING) or get_scratch_root(spark)}/table-{uuid.uuid4().hex}"


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so downstream joins are planned from its actual size.

    Use this instead of ``materialize`` in loops: a checkpoint keeps its plan's size estimate, which joins multiply on
    every iteration.
    """
    location = new_table_location(df.sparkSession)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, but a large overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Check whether the size estimate is within the auto-broadcast threshold. Uncompressed data may be far larger."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is estimated to be broadcastable and its decoded rows fit in ``limits.BROADCAST_BYTES``."""
    if not is_estimated_broadcastable(df):
        return False
    [[total_bytes]] = (
        df.select(estimate_row_bytes(df.schema).alias("size"))
        .coalesce(1)
        .agg(F.sum("size"))
        .collect()
    )
    return (total_bytes or 0) <= limits.BROADCAST_BYTES.of(df)


def repartition_by_row_count(
    df: DataFrame, min_rows_per_task: int, max_rows_per_task: int
) -> DataFrame:
    """Repartition evenly by row count rather than byte size, ahead of per-row model inference."""
    df, cores = (
        materialize_if_needed(df),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    row_count = df.count()
    return df.repartition(
        max(
            math.ceil(row_count / max_rows_per_task),
            min(cores, row_count // min_rows_per_task),
            1,
        )
    )


def ensure_parallelism(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition ``df`` as needed to use all cores in an expensive per-row step.

    Without ``keys``, the input is shuffled only if it has too few files or bytes to split well. With ``keys``, large
    inputs are hash-partitioned too, which reduces the skew from exploding one large input row into many.
    ``growth`` is the expected increase in row size as a factor, for example when vectors are joined to ids.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    expected_bytes = estimated_bytes(df) * growth
    if expected_bytes >= cores * _TARGET_TASK_BYTES:
        return df.repartition(*keys) if keys else df
    num_partitions = min(cores, expected_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or (not keys and len(df.inputFiles()) >= num_partitions):
        return df
    return df.repartition(num_partitions, *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, regardless of where the application was started."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it came from an archive that spark-submit already sent to the workers.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = new_scratch_location(spark, package_dir.name) + ".zip"
        Location(spark, archive_path).create(buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_contexts.add(sc)
