"""Streaming sources for the ad topic (Kafka or file-based) and the action feed."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shoptrail.operators.joins import fits_broadcast
from shoptrail.sources.files import exists, is_file, escape_glob
from shoptrail.sources.incremental import AppendTable
from shoptrail.sources.schemas import ADS_LOG, enforce_schema, ddl

# A Kafka message ID packs the offset into this many low bits and the partition into the rest.
_OFFSET_BITS = 48

# By default, the file source ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Topic(Protocol):
    """A log of text messages with the schema ``(message_id, arrived_at, log_line)``."""

    def publish(self, messages: DataFrame) -> None:
        """Append unkeyed messages to the topic."""

    def read(self) -> DataFrame:
        """Return all messages currently in the topic as a batch DataFrame."""

    def subscribe(self, subscriber_folder: str, start_at: str = "latest") -> DataFrame:
        """Return the topic's messages as a streaming DataFrame.

        ``start_at`` (``latest`` or ``earliest``) only applies to a subscriber's first run. Later
        runs resume from the checkpoint.
        """


class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector, which receives ``options``.

    No consumer group is set, so jobs consume the same topic independently of each other.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        lines = messages.select(F.col("log_line").alias("value"))
        lines.write.format("kafka").options(**self.options, topic=self.name).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.reader_options("earliest")
        )
        return messages_from_records(reader.load())

    def subscribe(self, subscriber_folder: str, start_at: str = "latest") -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(start_at)
        )
        return messages_from_records(reader.load())

    def reader_options(self, start_at: str) -> dict[str, str]:
        """Return the Spark Kafka source options for this topic."""
        return {**self.options, "subscribe": self.name, "startingOffsets": start_at}


def messages_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("log_line"),
    )


class FolderFeed:
    """A Parquet file source for one input table. ``options`` are passed to the stream reader.

    Unlike Kafka, it preserves the arrival times of replayed messages when used as the ad topic.
    """

    file_format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.options = {**_MAX_FILE_AGE_OPTIONS, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        self._encode(enforce_schema(messages, self.table)).write.save(
            self.folder, self.file_format, mode="append"
        )

    def read(self) -> DataFrame:
        return self._decode(self._files(self.spark.read))

    def subscribe(self, subscriber_folder: str, start_at: str = "latest") -> DataFrame:
        stream = self._files(self.spark.readStream.options(**self.options))
        if start_at == "latest":
            backlog = self._backlog(f"{subscriber_folder}/{self.table}_backlog")
            skip_paths = F.broadcast(backlog) if fits_broadcast(backlog) else backlog
            stream = stream.join(
                skip_paths, F.col("file.file_path") == F.col("path"), "left_anti"
            )
        return self._decode(stream)

    def _file_schema(self) -> str:
        return ddl(self.table)

    def _encode(self, messages: DataFrame) -> DataFrame:
        return messages

    def _decode(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.drop("file")

    def _files(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if not exists(self.spark, self.folder):
            self.publish(self.spark.createDataFrame([], ddl(self.table)).limit(0))
        path = self.folder
        if is_file(self.spark, path):
            # The streaming file source only accepts a single file as a glob pattern.
            path = f"{escape_glob(path[:-1])}[{path[-1]}]"
        raw_df = reader.load(path, self.file_format, self._file_schema())
        metadata_cols = (
            f"_metadata.file_{field}" for field in ("path", "name", "modification_time")
        )
        return raw_df.withColumn("file", F.struct(*metadata_cols))

    def _backlog(self, folder: str) -> DataFrame:
        """Return the ``path`` of each file that existed on the subscriber's first run.

        Files are tracked by path rather than modification time, because a file moved into the
        folder keeps its original timestamp.
        """
        backlog_table = AppendTable(self.spark, folder, "path string")
        if not backlog_table.has(0):
            paths = self._files(self.spark.read).select(
                F.col("file.file_path").alias("path")
            )
            backlog_table.write(paths.distinct(), 0)
        return backlog_table.batch(0)


class TextFolderTopic(FolderFeed):
    """An ad topic backed by plain-text log files, using file modification time as arrival time."""

    file_format = "text"

    def __init__(
        self, spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark, folder, ADS_LOG, options)

    def _file_schema(self) -> str:
        return "value string"

    def _encode(self, messages: DataFrame) -> DataFrame:
        newline_error = F.raise_error(
            "a text topic cannot carry a message that holds a line break"
        )
        line = F.col("log_line")
        return messages.select(
            F.when(line.rlike("[\r\n]"), newline_error).otherwise(line)
        )

    def _decode(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.select(
            F.xxhash64("file.file_name", "value").alias("message_id"),
            F.col("file.file_modification_time").alias("arrived_at"),
            F.col("value").alias("log_line"),
        )
