"""Result stores for report rows, tagged with the task id of the run that produced them."""

import re
import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.files import is_complete, write_run_output


def new_task_id() -> str:
    """Generate a unique id for a job run."""
    return str(uuid.uuid4())


def validate_task_id(task_id: str) -> str:
    """Return ``task_id``, or raise ``ValueError`` if it is not safe to use as a folder name."""
    if not re.fullmatch(r"[0-9A-Za-z][0-9A-Za-z._-]*", task_id):
        raise ValueError(
            f"task id {task_id!r} may only hold letters, digits, '.', '_' and '-'"
        )
    return task_id


def with_task_id(df: DataFrame, task_id: str) -> DataFrame:
    """Prepend a constant ``task_id`` column."""
    return df.select(F.lit(task_id).alias("task_id"), "*")


class ResultStore(Protocol):
    """Append-only tables that retain the results of every run."""

    def append(self, table: str, task_id: str, df: DataFrame) -> None:
        """Append a run's rows atomically. Does nothing if the run is already in the table."""

    def read(self, table: str, task_id: str) -> DataFrame:
        """Return the stored rows of one run, with the task id as the first column."""


class JdbcResultStore:
    """A result store backed by a relational database. ``options`` are Spark JDBC options.

    Columns are matched by position, so an existing table may use different column names. The table
    is created if it does not exist.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = dict(options)

    def append(self, table: str, task_id: str, df: DataFrame) -> None:
        tagged_df = with_task_id(df, task_id)
        self._save(tagged_df.limit(0), table, "ignore")
        existing_df = self.read(table, task_id)
        if existing_df.isEmpty():
            self._save(tagged_df.toDF(*existing_df.columns), table, "append")

    def read(self, table: str, task_id: str) -> DataFrame:
        df = (
            self.spark.read.format("jdbc").options(**self.options, dbtable=table).load()
        )
        return df.where(df[0] == task_id)

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        # Reports are small top-N lists. Using one connection makes the write a single transaction.
        df.write.options(**self.options).save(
            format="jdbc",
            mode=mode,
            dbtable=table,
            numPartitions="1",
            createTableColumnTypes="task_id VARCHAR(255)",
        )


class ParquetResultStore:
    """A Parquet result store partitioned by task id, for deployments without a database."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append(self, table: str, task_id: str, df: DataFrame) -> None:
        partition_path = self._partition(table, task_id)
        if not is_complete(self.spark, partition_path):
            write_run_output(df, partition_path)

    def read(self, table: str, task_id: str) -> DataFrame:
        return with_task_id(
            self.spark.read.parquet(self._partition(table, task_id)), task_id
        )

    def _partition(self, table: str, task_id: str) -> str:
        return f"{self.folder}/{table}/task_id={validate_task_id(task_id)}"
