"""TOML-based job configuration and connector factories."""

import dataclasses
import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import Any
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from shoptrail.params import CLICK_LIMIT, STANDARD_PARAMS_JSON, ReportParams
from shoptrail.session import scratch_folder
from shoptrail.sources.catalog import Database
from shoptrail.sources.files import read_table
from shoptrail.sources.keyvalue import KeyValueStore, TableStore
from shoptrail.sources.redis_store import RedisStore
from shoptrail.sources.results import (
    ParquetResultStore,
    JdbcResultStore,
    ResultStore,
    validate_task_id,
    new_task_id,
)
from shoptrail.sources.schemas import ACTIONS, ADS_LOG
from shoptrail.sources.topics import FolderFeed, KafkaTopic, TextFolderTopic, Topic


class InvalidConfigError(ValueError):
    """Raised when the job configuration is invalid."""


@dataclass(frozen=True)
class JobConfig:
    """The settings of all jobs; ``config.example.toml`` explains each one.

    A connector that is not configured falls back to Parquet tables under ``work_dir``.
    """

    data_dir: str
    work_dir: str
    task_id: str = field(default_factory=new_task_id)
    params: ReportParams = ReportParams()
    as_of: date = field(default_factory=lambda: datetime.now(UTC).date())
    keep_from: date | None = None

    database: str = "default"
    database_location: str | None = None
    jdbc: Mapping[str, str] | None = field(default=None, repr=False)
    redis_url: str | None = field(default=None, repr=False)
    store_dir: str | None = None
    kafka_brokers: str | None = None
    topic: str = "ads_log"
    topic_dir: str | None = None
    topic_format: str = "parquet"
    action_dir: str | None = None
    source_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    start_at: str = "latest"
    trigger_seconds: float | None = None
    publish_seconds: float = 10
    refresh_seconds: float = 600
    replay_batch_bytes: int = 8 << 30
    run_once: bool = False
    strict: bool = False
    time_zone: str = "UTC"
    click_limit: int = CLICK_LIMIT
    count_on_from_store: bool = False
    hot_users: Sequence[str] = ()
    hot_user_tasks: int = 64

    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        validate_task_id(self.task_id)
        if type(self.as_of) is not date:
            raise InvalidConfigError("as_of must be a day, written without quotes")
        if self.keep_from is not None and type(self.keep_from) is not date:
            raise InvalidConfigError("keep_from must be a day, written without quotes")
        if self.start_at not in ("latest", "earliest"):
            raise InvalidConfigError("start_at must be 'latest' or 'earliest'")
        if self.topic_format not in ("parquet", "text"):
            raise InvalidConfigError("topic_format must be 'parquet' or 'text'")
        for name in ("click_limit", "replay_batch_bytes", "hot_user_tasks"):
            if getattr(self, name) < 1:
                raise InvalidConfigError(f"{name} must be at least 1")
        if self.jdbc is not None and "url" not in self.jdbc:
            raise InvalidConfigError("the jdbc table needs a url")
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError as error:
            raise InvalidConfigError(f"unknown time_zone {self.time_zone!r}") from error

    @classmethod
    def load(cls, path: str, **overrides: Any) -> "JobConfig":
        """Load a TOML file, expanding ``${NAME}`` environment variables in its values."""
        with open(path, "rb") as file:
            settings = {**_expand_env_vars(tomllib.load(file)), **overrides}
        unknown = settings.keys() - {f.name for f in dataclasses.fields(cls)}
        if unknown:
            raise InvalidConfigError(
                f"{path} has unknown settings: {', '.join(sorted(unknown))}"
            )
        missing = {"data_dir", "work_dir"} - settings.keys()
        if missing:
            raise InvalidConfigError(
                f"{path} lacks settings: {', '.join(sorted(missing))}"
            )
        return cls(
            **{
                **settings,
                "params": ReportParams.from_json(settings.get("params", "{}")),
            }
        )

    @classmethod
    def standalone(
        cls, spark: SparkSession, data_dir: str, **overrides: Any
    ) -> "JobConfig":
        """Configure a one-off run over archived tables that writes to a new scratch directory."""
        work_dir = scratch_folder(spark, "run")
        settings = {
            "data_dir": data_dir,
            "work_dir": work_dir,
            "params": ReportParams.from_json(STANDARD_PARAMS_JSON),
            "database": "shoptrail_" + work_dir.rpartition("-")[2],
            "database_location": f"{work_dir}/warehouse",
            "start_at": "earliest",
            "run_once": True,
        }
        return cls(**{**settings, **overrides})

    def folder(self, *parts: str) -> str:
        """Return a path under ``work_dir``."""
        return "/".join([self.work_dir.rstrip("/"), *parts])

    def task_folder(self, *parts: str) -> str:
        """Return this run's ``task_id`` partition path for a directory under ``work_dir``."""
        return self.folder(*parts, f"task_id={self.task_id}")

    def input_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read an input table from ``data_dir``."""
        return read_table(spark, self.data_dir, table)

    def warehouse(self, spark: SparkSession) -> Database:
        """Return the catalog database that holds the loaded tables."""
        return Database(spark, self.database, self.database_location)

    def results(self, spark: SparkSession) -> ResultStore:
        """Return the result store for batch reports."""
        if self.jdbc:
            return JdbcResultStore(spark, self.jdbc)
        return ParquetResultStore(spark, self.folder("results"))

    def store(self, spark: SparkSession) -> KeyValueStore:
        """Return the key-value store for counters, rankings and the blacklist."""
        if self.redis_url:
            return RedisStore.from_url(spark, self.redis_url)
        return TableStore(spark, self.store_dir or self.folder("store"))

    def ad_topic(self, spark: SparkSession) -> Topic:
        """Return the ad-click topic."""
        if self.kafka_brokers:
            return KafkaTopic(
                spark, self.kafka_brokers, self.topic, self.source_options
            )
        folder = self.topic_dir or self.folder("topics", self.topic)
        if self.topic_format == "text":
            return TextFolderTopic(spark, folder, self.source_options)
        return FolderFeed(spark, folder, ADS_LOG, self.source_options)

    def action_feed(self, spark: SparkSession) -> FolderFeed:
        """Return the file-based streaming source for the action log."""
        folder = self.action_dir or self.folder("topics", "actions")
        return FolderFeed(spark, folder, ACTIONS, self.source_options)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return os.path.expandvars(value) if isinstance(value, str) else value
