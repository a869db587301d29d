"""Parsing, filtering and classification of action log rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.ids import MISSING_ID, id_list, nullify_missing_id
from shoptrail.functions.times import parse_time
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import ACTIONS, enforce_schema

CLICK = "click"
ORDER = "order"
PAY = "pay"
SEARCH = "search"
VIEW = "view"

FLAG_COLUMNS = {kind: f"is_{kind}" for kind in (CLICK, ORDER, PAY, SEARCH)}
LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)
COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the action log in ``data_dir``."""
    return parse_actions(read_table(spark, data_dir, ACTIONS))


def action_time() -> Column:
    """Parse the raw ``action_time`` column as a timestamp; null if it is invalid."""
    return parse_time(F.col("action_time"))


def _action_type_flags() -> dict[str, Column]:
    """Build one flag per action type. If a raw row matches several, the first takes precedence."""
    conditions = {
        CLICK: F.col("click_category_id") != MISSING_ID,
        ORDER: F.col("order_category_ids").isNotNull(),
        PAY: F.col("pay_category_ids").isNotNull(),
        SEARCH: F.col("search_keyword").isNotNull(),
    }
    flags, unmatched = {}, F.lit(True)
    for kind, condition in conditions.items():
        flags[kind] = unmatched & condition
        unmatched = unmatched & ~condition
    return flags


def parse_actions(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse and classify raw actions, keeping ``passthrough_cols`` unchanged.

    The type is exposed as ``action_type`` and as one flag per type, so that a report which uses
    only some types can prune the columns of the others. Rows with an invalid timestamp are kept,
    with null ``action_ts`` and ``action_day``.
    """
    flags = _action_type_flags()
    timestamp = action_time()
    action_type = F.coalesce(
        *(F.when(flag, kind) for kind, flag in flags.items()), F.lit(VIEW)
    )
    return enforce_schema(raw, ACTIONS).select(
        timestamp.cast("date").alias("action_day"),
        timestamp.alias("action_ts"),
        "user_id",
        "session_id",
        "page_id",
        action_type.alias("action_type"),
        "search_keyword",
        nullify_missing_id("click_category_id").alias("click_category_id"),
        nullify_missing_id("click_product_id").alias("click_product_id"),
        *(id_list(name).alias(name) for name in LIST_COLUMNS),
        "city_id",
        *(flag.alias(FLAG_COLUMNS[kind]) for kind, flag in flags.items()),
        *passthrough_cols,
    )


def with_action_type_flags(stored_actions: DataFrame) -> DataFrame:
    """Restore the flag columns that reports need; the stored table only has ``action_type``."""
    flags = {name: F.col("action_type") == kind for kind, name in FLAG_COLUMNS.items()}
    return stored_actions.withColumns(flags)


def parse_actions_in_range(
    raw: DataFrame, start_at: datetime | None, end_before: datetime | None
) -> DataFrame:
    """Parse the actions with a timestamp in ``[start_at, end_before)``; ``None`` means unbounded.

    Valid timestamps sort lexicographically, so the raw column is filtered for predicate pushdown
    to the Parquet scan. A table partitioned by ``action_day`` also gets partition pruning.
    """
    is_partitioned = "action_day" in raw.columns
    if start_at is not None:
        raw = raw.where(F.col("action_time") >= start_at.isoformat(sep=" "))
        raw = (
            raw.where(F.col("action_day") >= _date_literal(start_at))
            if is_partitioned
            else raw
        )
    if end_before is not None:
        raw = raw.where(F.col("action_time") < end_before.isoformat(sep=" "))
        raw = (
            raw.where(F.col("action_day") <= _date_literal(end_before))
            if is_partitioned
            else raw
        )
    return filter_valid_time(parse_actions(raw))


def _date_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.date().isoformat()).cast("date")


def filter_valid_time(actions: DataFrame) -> DataFrame:
    """Keep the actions that have a valid timestamp."""
    # The explode blocks predicate pushdown, which would make Spark parse each timestamp twice.
    parsed = actions.withColumn("action_ts", F.explode(F.array("action_ts")))
    valid_actions = parsed.where(F.col("action_ts").isNotNull())
    return valid_actions.withColumn("action_day", F.col("action_ts").cast("date"))


def has_session() -> Column:
    """Check for a non-empty session id. A null id gives null, which filters treat as false."""
    return F.col("session_id") != ""


def session_id_or_null() -> Column:
    """Convert empty session ids to null so that distinct counts skip them."""
    return F.nullif("session_id", F.lit("")).alias("session_id")


def filter_session_actions(actions: DataFrame) -> DataFrame:
    """Keep the actions that have a session id and a valid timestamp."""
    return filter_valid_time(actions.where(has_session()))


def is_kind(kind: str) -> Column:
    """Check whether a parsed action has the type ``kind``."""
    return F.col(FLAG_COLUMNS[kind])


def explode_category_events(actions: DataFrame) -> DataFrame:
    """Explode to one row per clicked, ordered or paid ``category_id``, keeping duplicates."""
    return actions.withColumn("category_id", F.explode(_action_item_ids("category")))


def explode_product_events(actions: DataFrame) -> DataFrame:
    """Explode to one row per clicked, ordered or paid ``product_id``, keeping duplicates."""
    events = actions.withColumn("product_id", F.explode(_action_item_ids("product")))
    return events.where(F.col("product_id").isNotNull())


def _action_item_ids(item_type: str) -> Column:
    return (
        F.when(is_kind(CLICK), F.array(f"click_{item_type}_id"))
        .when(is_kind(ORDER), F.col(f"order_{item_type}_ids"))
        .when(is_kind(PAY), F.col(f"pay_{item_type}_ids"))
    )


def action_count_aggs() -> list[Column]:
    """Return aggregate expressions that count clicks, orders and payments in one pass."""
    return [
        F.count_if(is_kind(kind)).alias(f"{kind}_count") for kind in (CLICK, ORDER, PAY)
    ]


def action_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum the counts from ``action_count_aggs``."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def activity_sort_order(tiebreak_col: str) -> list[Column]:
    """Return sort keys: clicks, orders and payments descending, then ``tiebreak_col`` ascending."""
    return [*(F.desc(name) for name in COUNT_COLUMNS), F.asc(tiebreak_col)]


def build_order_baskets(actions: DataFrame, ids_col: str) -> DataFrame:
    """Return each order's sorted, distinct ``ids_col`` as ``basket``, dropping empty baskets."""
    basket = F.sort_array(F.array_distinct(ids_col)).alias("basket")
    return (
        actions.where(is_kind(ORDER)).select(basket).where(F.array_size("basket") > 0)
    )
