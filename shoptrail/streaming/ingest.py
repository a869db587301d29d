"""Streaming ingestion of the ad topic into raw, parsed and deduplicated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.config import JobConfig
from shoptrail.functions.times import day_of_ms
from shoptrail.operators.arrivals import split_by_arrival
from shoptrail.operators.clicks import WIRE_FIELDS
from shoptrail.sources.schemas import ADS_LOG, ddl
from shoptrail.streaming.job import StreamJob, foreach_batch_writer
from shoptrail.streaming.replay import replay_archive, sized_for_archive

_MAX_RESTARTS = 2

_CLICK_COLUMNS = ("click_ms", "click_date", "area", "city", "user_id", "ad_id")
_CLICK_SCHEMA = "click_ms bigint, click_date date, area string, city string, user_id string, ad_id string"


class TopicArchiver(StreamJob):
    """Archives the ad topic to a table, starting at the latest offset or the last checkpoint."""

    name = "ad_topic_subscription"

    def writer(self) -> DataStreamWriter:
        return self.to_files(self.messages(), "messages")

    def result(self) -> DataFrame:
        return self.from_files("messages", ddl(ADS_LOG))


class AdLogIngest(StreamJob):
    """Parses the ad topic into a date-partitioned click table and a table of rejected lines."""

    name = "ad_log_ingest"

    def writer(self) -> DataStreamWriter:
        return self.to_files(self.clicks(), "clicks").partitionBy("click_date")

    def result(self) -> DataFrame:
        clicks = self.from_files("clicks", f"message_id bigint, {_CLICK_SCHEMA}")
        accepted = clicks.select(
            "message_id", F.lit("ok").alias("status"), *_CLICK_COLUMNS
        )
        rejected = self.quarantined().select(
            "message_id", F.col("reason").alias("status")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)


class ClickDeduplicator(StreamJob):
    """Deduplicates clicks into an append-only table, no matter how late duplicates arrive."""

    name = "stream_ad_dedup"

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        self.distinct_clicks = self.append_table("clicks", _CLICK_SCHEMA)

    def writer(self) -> DataStreamWriter:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. The current
        # timestamp is constant per batch, so a click is new if its min and max batch times match.
        deduplicated = (
            self.clicks()
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("click_date", *WIRE_FIELDS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        return foreach_batch_writer(
            deduplicated.where("is_new"), self.distinct_clicks.write
        )

    def result(self) -> DataFrame:
        by_ad_day = self.distinct_clicks.read().groupBy("click_date", "ad_id")
        return by_ad_day.agg(F.count("*").alias("billable_clicks"))


def ad_topic_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily published and received counts for a subscriber that joins after the first day.

    The subscriber skips the first day's backlog. It is stopped while each later chunk of the
    archive is published, and must still receive each of those messages exactly once.
    """
    config = JobConfig.standalone(spark, data_dir, start_at="latest")
    job = TopicArchiver(spark, config)
    topic = config.ad_topic(spark)
    archive = config.input_table(spark, ADS_LOG)
    arrival_date = day_of_ms(F.unix_millis("arrived_at"))
    is_backlog = arrival_date == F.lit(archive.agg(F.min(arrival_date)).first()[0])
    later_chunks = split_by_arrival(archive.where(~is_backlog), _MAX_RESTARTS)
    with sized_for_archive(job):
        for messages in (archive.where(is_backlog), *later_chunks):
            topic.publish(messages)
            job.run()
    published, received = (
        df.groupBy(arrival_date.alias("arrival_date")).agg(F.count("*").alias(name))
        for name, df in (
            ("published_count", topic.read()),
            ("received_count", job.result()),
        )
    )
    return published.join(received, "arrival_date", "left").fillna(0)


def ad_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ad message, either parsed as a click or rejected with a reason."""
    return replay_archive(AdLogIngest, spark, data_dir)


def stream_ad_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable clicks per day and ad after deduplicating redeliveries and retries."""
    return replay_archive(ClickDeduplicator, spark, data_dir)
