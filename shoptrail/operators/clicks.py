"""Parse, encode and count ad clicks. Wire format: ``<epoch ms> <area> <city> <user> <ad>``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import compose_key
from shoptrail.functions.times import day_of_ms
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import ADS_LOG

WIRE_FIELDS = ("click_ms", "area", "city", "user_id", "ad_id")
CITY_KEYS = ("click_date", "area", "city", "ad_id")
AREA_KEYS = ("click_date", "area", "ad_id")

# A timestamp of 1 to 13 digits followed by four non-empty fields. Trailing content is ignored.
_CLICK_LINE_PATTERN = r"\A[0-9]{1,13} [^ ]++ [^ ]++ [^ ]++ [^ ]"


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed clicks from the archived ad log in ``data_dir``."""
    return parse_clicks(read_table(spark, data_dir, ADS_LOG))


def is_click() -> Column:
    """Check whether a message contains a well-formed click. Never null."""
    return F.coalesce(F.col("log_line").rlike(_CLICK_LINE_PATTERN), F.lit(False))


def _field(index: int) -> Column:
    """Extract a single field from the log line, so that unused fields are never parsed."""
    return F.substring_index(F.substring_index("log_line", " ", index + 1), " ", -1)


def click_time_ms() -> Column:
    """Parse the first field as epoch milliseconds. Only meaningful where ``is_click`` is true."""
    return _field(0).try_cast("bigint")


def parse_clicks(
    messages: DataFrame, time_zone: str = "UTC", strict: bool = False
) -> DataFrame:
    """Parse the well-formed clicks from a batch or streaming DataFrame of messages.

    ``click_ms`` is the event time, ``click_date`` its date in ``time_zone`` and ``arrived_ms``
    the topic's ingestion time. With ``strict``, a malformed line fails the query.
    """
    is_valid = is_click()
    if strict:
        error_message = F.format_string(
            "malformed ad message %d: %s", "message_id", reject_reason()
        )
        is_valid = is_valid | F.raise_error(error_message).cast("boolean")
    return messages.where(is_valid).select(
        "message_id",
        F.unix_millis("arrived_at").alias("arrived_ms"),
        click_time_ms().alias("click_ms"),
        day_of_ms(click_time_ms(), time_zone).alias("click_date"),
        *(_field(index).alias(name) for index, name in enumerate(WIRE_FIELDS) if index),
    )


def reject_reason() -> Column:
    """Return the rejection reason for a malformed line."""
    fields = F.slice(
        F.split("log_line", " ", len(WIRE_FIELDS) + 1), 1, len(WIRE_FIELDS)
    )
    return (
        F.when(F.coalesce("log_line", F.lit("")) == "", "no_line")
        .when(F.size(fields) < len(WIRE_FIELDS), "too_short")
        .when(F.array_contains(fields, ""), "empty_field")
        .otherwise("bad_time")
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the original messages that ``parse_clicks`` rejects, with a ``reason`` column."""
    return messages.where(~is_click()).withColumn("reason", reject_reason())


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Serialize parsed clicks back into messages."""
    return clicks.select(
        "message_id",
        F.timestamp_millis("arrived_ms").alias("arrived_at"),
        compose_key(*WIRE_FIELDS, separator=" ").alias("log_line"),
    )


def count_clicks(clicks: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``click_count`` per key. On a stream, these are running totals."""
    return clicks.groupBy(*keys).agg(F.count("*").alias("click_count"))


def sum_clicks(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up ``click_count`` to coarser grouping keys."""
    return counts.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))


def click_count_sort_order(tiebreak_col: str) -> list[Column]:
    """Return sort keys: ``click_count`` descending, then ``tiebreak_col`` ascending."""
    return [F.desc("click_count"), F.asc(tiebreak_col)]
