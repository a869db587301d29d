"""Backfills: running a streaming job over archived logs."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.operators.arrivals import split_by_arrival
from shoptrail.session import (
    get_unset_defaults,
    partition_count_for_rows,
    session_settings,
)
from shoptrail.sources.files import exists, stored_bytes, table_path
from shoptrail.sources.schemas import ACTIONS, ADS_LOG
from shoptrail.streaming.job import StreamJob

_LARGE_BATCH_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "true"}


def replay(
    job_type: type[StreamJob], spark: SparkSession, config: JobConfig
) -> DataFrame:
    """Stream the logs in ``data_dir`` through a new job, and return its result.

    Each batch reads about ``replay_batch_bytes`` of the archive. The archive is streamed in place,
    file by file, unless the job requires arrival order; it is then split by arrival time and
    published to a job-specific topic. The live topic is never accessed and the live store is only
    read: the job writes to an isolated store in its own folder, seeded with the data it depends on.
    """
    if exists(spark, config.folder(job_type.name)):
        raise ValueError(f"{job_type.name} has already run in {config.work_dir}")
    job = job_type(spark, _build_isolated_config(job_type, config))
    live_store = config.store(spark)
    for name in job.stored_sets():
        job.store.add_members(name, live_store.members(name))
    for name in job.stored_hashes():
        job.store.put(live_store.entries(name).withColumn("hash_name", F.lit(name)))
    with sized_for_archive(job):
        if job.needs_arrival_order:
            archive_bytes = stored_bytes(spark, table_path(config.data_dir, ADS_LOG))
            num_batches = math.ceil(archive_bytes / config.replay_batch_bytes)
            for messages in split_by_arrival(
                config.input_table(spark, ADS_LOG), num_batches
            ):
                job.config.ad_topic(spark).publish(messages)
                job.run()
        else:
            job.run()
    return job.result()


def _build_isolated_config(job_type: type[StreamJob], config: JobConfig) -> JobConfig:
    source_dir = config.data_dir
    options = {"maxBytesPerTrigger": str(config.replay_batch_bytes)}
    if job_type.needs_arrival_order:
        source_dir = config.folder(job_type.name, "feed")
        options = {}
    return replace(
        config,
        redis_url=None,
        store_dir=config.folder(job_type.name, "store"),
        kafka_brokers=None,
        topic_format="parquet",
        topic_dir=table_path(source_dir, ADS_LOG),
        action_dir=table_path(source_dir, ACTIONS),
        source_options=options,
        start_at="earliest",
        run_once=True,
    )


@contextmanager
def sized_for_archive(job: StreamJob) -> Iterator[None]:
    """Temporarily limit the number of shuffle partitions based on the archive's row count.

    Each partition costs a state store and a file in every batch, even when it is empty.
    """
    spark = job.spark
    row_count = sum(
        job.config.input_table(spark, table).count() for table in job.inputs
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(partition_count_for_rows(spark, row_count))
    }
    with session_settings(
        spark, shuffle_conf | get_unset_defaults(spark, _LARGE_BATCH_CONF)
    ):
        yield


def replay_archive(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay the logs in ``data_dir`` through a job that starts from an empty store."""
    return replay(job_type, spark, JobConfig.standalone(spark, data_dir))
