"""Read and write Parquet tables on any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.schemas import enforce_schema

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PARTITION_PATTERN = r"/([\w-]+=[\w-]+)"
_PATH_END_PATTERN = r"(?=,\w+:/|}$)"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    return enforce_schema(spark.read.parquet(table_path(data_dir, table)), table)


def write_run_output(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a run's output folder, overwriting any earlier attempt, and read it back."""
    df.write.option(_SUCCESS_MARKER_SETTING, "true").parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_partitions(
    df: DataFrame, folder: str, partition_col: str, rebalance: bool = True
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col``, and return the full table.

    Only partitions present in ``df`` are overwritten. Rebalancing produces a few well-sized files
    for a typical partition and splits a skewed one across many tasks. It can be skipped if ``df``
    is already distributed that way.
    """
    (
        (df.hint("rebalance", partition_col) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(folder)
    )
    spark = df.sparkSession
    if not exists(spark, folder):
        return df.limit(0)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_partitions(spark: SparkSession, folder: str) -> list[str]:
    """List the ``key=value`` partition names directly under ``folder``, if it exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return re.findall(
        _PARTITION_PATTERN + _PATH_END_PATTERN,
        _serialize_paths(spark, file_system.listStatus(hadoop_path)),
    )


def list_complete_partitions(spark: SparkSession, folder: str) -> list[str]:
    """List the partitions directly under ``folder`` that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/*=*/_SUCCESS"
    )
    marker_paths = _serialize_paths(spark, file_system.globStatus(marker_glob))
    return re.findall(f"{_PARTITION_PATTERN}/_SUCCESS{_PATH_END_PATTERN}", marker_paths)


def _serialize_paths(spark: SparkSession, statuses: JavaObject) -> str:
    """Serialize the paths in ``statuses`` as a single ``{path,path}`` string.

    Streams list files in every micro-batch, so this avoids a JVM round trip per path.
    """
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)
