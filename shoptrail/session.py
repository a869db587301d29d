"""Spark session configuration and shared storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import resolve_hadoop_path

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TASK_ROWS_SETTING = "spark.shoptrail.taskRows"
DEFAULT_TASK_ROWS = 500_000

_MIN_PARTITIONS = 4
_MIN_PARTITION_ROWS = 40_000

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``conf``."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session confined to one machine may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, grouped by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/shoptrail-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read the result back.

    This truncates the lineage, survives executor loss and gives later joins accurate size
    statistics.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "stage")
    with session_settings(spark, get_unset_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS)):
        rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _stage_folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards.

    Other DataFrames are ignored, so only folders created by this process are ever deleted.
    """
    for table in tables:
        if folder := _stage_folders.pop(table, None):
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(hadoop_path, True)


def materialize_and_release(
    rows: DataFrame, *superseded_tables: DataFrame
) -> DataFrame:
    """Materialize ``rows``, then release the intermediate tables that the result supersedes."""
    materialized_df = materialize(rows)
    release(*superseded_tables)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside a ``with`` block. Streams started in the block retain them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` whose keys are not set in the session configuration."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for data with fixed partitioning that AQE cannot adjust."""
    target_partitions = max(row_count // _MIN_PARTITION_ROWS, _MIN_PARTITIONS)
    return min(target_partitions, shuffle_partitions(spark))


def task_rows(spark: SparkSession) -> int:
    """How many rows a task should hold in memory, as set in ``spark.shoptrail.taskRows``."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count for about ``task_rows`` rows each, not capped by shuffle partitions."""
    return max(-(-row_count // task_rows(spark)), _MIN_PARTITIONS)


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Split the scans and shuffles in a ``with`` block according to ``task_count_for_rows``.

    Spark sizes tasks by compressed bytes. Narrow rows need many times that much memory in a hash
    table or a sort, and even more when a task expands them into multiple rows.
    """
    task_count = str(
        max(
            task_count_for_rows(spark, row_count), spark.sparkContext.defaultParallelism
        )
    )
    settings = {
        "spark.sql.files.minPartitionNum": task_count,
        "spark.sql.shuffle.partitions": task_count,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings if row_count > task_rows(spark) else {})


def settings_for_rows(row_count: int) -> dict[str, str]:
    """Return settings tuned for ``row_count``. On small inputs, AQE planning overhead dominates."""
    if row_count >= _MIN_PARTITION_ROWS:
        return {}
    return {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
