"""Base class and helpers for streaming jobs: inputs, checkpoints, triggers and quarantine."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.config import JobConfig
from shoptrail.operators.actions import filter_valid_time, parse_actions
from shoptrail.operators.clicks import parse_clicks, get_rejected_messages
from shoptrail.session import get_unset_defaults, session_settings
from shoptrail.sources.incremental import AppendTable, UpsertTable
from shoptrail.sources.schemas import ADS_LOG, ddl

STREAM_DEFAULTS = {
    # Running totals never expire, so keep their state on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Batches are only cached for seconds, so skip compression. Allow coalescing of cached
    # partitions so that small batches do not produce many small files.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store checkpoints and tables in ``<work_dir>/<name>``.

    Restarting a job with the same ``work_dir`` resumes it from its checkpoint. Spark may then
    replay the last batch, so all writes are idempotent.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]] = (ADS_LOG,)
    trigger_seconds: ClassVar[float] = 5
    # Whether the job requires messages to be ordered by arrival time across batches.
    needs_arrival_order: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark = spark
        self.config = config
        self.store = config.store(spark)
        self._outputs: list[AppendTable | UpsertTable] = []

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the writer for the main query, without a trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def stored_sets(self) -> Sequence[str]:
        """Return the names of the key-value store sets that the job's result depends on."""
        return ()

    def stored_hashes(self) -> Sequence[str]:
        """Return the names of the key-value store hashes that the job's result depends on."""
        return ()

    def parts(self) -> dict[str, tuple[DataStreamWriter, float]]:
        """Return each query's writer and trigger interval in seconds, keyed by query name.

        In addition to the main query, jobs on the ad topic run one that quarantines malformed lines.
        """
        trigger_seconds = self.config.trigger_seconds or self.trigger_seconds
        query_specs = {"main": (self.writer(), trigger_seconds)}
        if ADS_LOG in self.inputs:
            quarantine_writer = self.to_files(
                get_rejected_messages(self.messages()), "quarantine"
            )
            query_specs["quarantine"] = quarantine_writer, trigger_seconds
        return query_specs

    def start(self) -> list[StreamingQuery]:
        """Start all of the job's queries, beginning with the main query."""
        query_specs, queries = self.parts(), []
        try:
            with session_settings(
                self.spark, get_unset_defaults(self.spark, STREAM_DEFAULTS)
            ):
                for name, (writer, trigger_seconds) in query_specs.items():
                    queries.append(self._start(name, writer, trigger_seconds))
        except Exception:
            stop_queries(queries)
            raise
        return queries

    def run(self) -> None:
        """Run until stopped or, with ``run_once``, until all available data is processed."""
        run_concurrently([self])

    def close(self) -> None:
        """Clean up after the job's queries have stopped."""

    def compact(self) -> None:
        """Compact the output tables to keep reads fast. Safe to call while the job is running."""
        for table in self._outputs:
            table.compact()

    def quarantined(self) -> DataFrame:
        """Return the malformed ad messages seen so far, each with its rejection ``reason``."""
        return self.from_files("quarantine", f"{ddl(ADS_LOG)}, reason string")

    def messages(self) -> DataFrame:
        """Return a stream of raw messages from the ad topic."""
        return self.config.ad_topic(self.spark).subscribe(
            self.folder(), self.config.start_at
        )

    def clicks(self) -> DataFrame:
        """Return a stream of valid, parsed ad clicks."""
        return parse_clicks(self.messages(), self.config.time_zone, self.config.strict)

    def actions(self) -> DataFrame:
        """Return a stream of parsed actions with valid timestamps."""
        feed = self.config.action_feed(self.spark)
        return filter_valid_time(
            parse_actions(feed.subscribe(self.folder(), self.config.start_at))
        )

    def folder(self, *parts: str) -> str:
        """Return a path under the job's working directory."""
        return self.config.folder(self.name, *parts)

    def upsert_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        """Create a keyed output table that is only compacted when ``compact`` is called."""
        table = UpsertTable(
            self.spark, self.folder(name), schema, keys, auto_compact=False
        )
        self._outputs.append(table)
        return table

    def state_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        """Create a keyed state table, auto-compacted because it is read in every batch."""
        return UpsertTable(self.spark, self.folder(name), schema, keys)

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Create an append-only output table in the job's folder."""
        table = AppendTable(self.spark, self.folder(name), schema)
        self._outputs.append(table)
        return table

    def add_to_store(self, increments: DataFrame, batch_id: int) -> None:
        """Apply all of a batch's increments to the stored counters exactly once."""
        self.store.add(increments, self.folder(), batch_id)

    def to_files(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Build an exactly-once writer that appends to a Parquet table in the job's folder."""
        return stream.writeStream.format("parquet").option("path", self.folder(name))

    def from_files(self, name: str, schema: str) -> DataFrame:
        """Read a table that was written with ``to_files``."""
        return self.spark.read.schema(schema).parquet(self.folder(name))

    def _start(
        self, query_name: str, writer: DataStreamWriter, trigger_seconds: float
    ) -> StreamingQuery:
        if self.config.run_once:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
            )
        return writer.option(
            "checkpointLocation", self.folder("checkpoints", query_name)
        ).start()


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each batch's new or updated rows and batch ID."""
    return stream.writeStream.outputMode("update").foreachBatch(handler)


def run_concurrently(jobs: Sequence[StreamJob]) -> None:
    """Run jobs concurrently until all terminate. If any query fails, stop them all."""
    queries = []
    try:
        for job in jobs:
            queries += job.start()
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        stop_queries(queries)
        for job in jobs:
            job.close()


def stop_queries(queries: Sequence[StreamingQuery]) -> None:
    """Stop the given streaming queries."""
    for query in queries:
        query.stop()
