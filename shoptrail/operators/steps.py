"""Sessions as sequences of steps, and the transitions between steps.

A session is ordered by time, and within one second by page or product. Rows that tie in that
order collapse into one *step* with a ``copies`` count, which reduces duplicates before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import epoch_seconds
from shoptrail.operators.actions import filter_session_actions
from shoptrail.operators.sequences import CHUNK, with_lead_rows

# Most sessions fit in one chunk, while a month-long crawler session spans about 3,000.
CHUNK_SECONDS = 900

PAGE_ORDER = ("second", "page_id")
PRODUCT_ORDER = ("second", "product_id")


def action_second() -> Column:
    """Return a typed action's timestamp in epoch seconds, aliased as ``second``."""
    return epoch_seconds(F.col("action_ts")).alias("second")


def with_chunk(df: DataFrame) -> DataFrame:
    """Add the ``chunk`` column by bucketing each row's ``second``."""
    return df.withColumn(CHUNK, floor_div(F.col("second"), CHUNK_SECONDS))


def build_page_steps(actions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``(session_id, second, page_id, copies, chunk)`` steps plus any ``extra_aggs``."""
    grouped = filter_session_actions(actions).groupBy(
        "session_id", action_second(), "page_id"
    )
    return with_chunk(grouped.agg(F.count("*").alias("copies"), *extra_aggs))


def filter_product_clicks(actions: DataFrame) -> DataFrame:
    """Keep product clicks, renaming ``click_product_id`` to ``product_id``."""
    renamed = actions.withColumnRenamed("click_product_id", "product_id")
    return renamed.where(F.col("product_id").isNotNull())


def build_product_steps(actions: DataFrame, merge_copies: bool = True) -> DataFrame:
    """Return ``(session_id, second, product_id, copies, chunk)`` steps for product clicks.

    Without ``merge_copies`` every click is a step, which is cheaper when no shuffle follows.
    """
    clicks = filter_session_actions(filter_product_clicks(actions))
    step_keys = ["session_id", action_second(), "product_id"]
    if not merge_copies:
        return with_chunk(
            clicks.select(*step_keys, F.lit(1).cast("bigint").alias("copies"))
        )
    return with_chunk(clicks.groupBy(*step_keys).agg(F.count("*").alias("copies")))


def build_page_transitions(steps: DataFrame) -> DataFrame:
    """Build each step's outgoing transitions as ``(to_page, to_second, moves)``.

    The step's page and time become ``from_page`` and ``from_second``. A step yields ``copies - 1``
    self-transitions and one transition to the next step; ``first_copy`` is the index of the copy
    a row starts at. A session's last row has a null ``to_page``, so a page's ``moves`` sum to its
    visit count.
    """

    def build_transition(
        page_col: str, second_col: str, moves: Column, first_copy: Column
    ) -> Column:
        destination = F.col(page_col).alias("to_page"), F.col(second_col).alias(
            "to_second"
        )
        return F.struct(
            *destination, moves.alias("moves"), first_copy.alias("first_copy")
        )

    one = F.lit(1).cast("bigint")
    copies = F.col("copies")
    to_self = build_transition("page_id", "second", moves=copies - 1, first_copy=one)
    to_next = build_transition(
        "next_1.page_id", "next_1.second", moves=one, first_copy=copies
    )
    return (
        with_lead_rows(steps, "session_id", PAGE_ORDER, fields=PAGE_ORDER)
        .select(*steps.columns, F.inline(F.array(to_self, to_next)))
        .withColumnsRenamed({"page_id": "from_page", "second": "from_second"})
        .where(F.col("moves") > 0)
    )


def count_page_transitions(
    transitions: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Sum ``build_page_transitions`` into ``transition_count`` per page pair and ``extra_keys``."""
    grouped = transitions.groupBy("from_page", "to_page", *extra_keys)
    return grouped.agg(F.sum("moves").alias("transition_count"))


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count consecutive product clicks within sessions as ``(source, target, weight)``.

    The target is null when a session ends or stays on the same product, so every clicked product
    appears as a source.
    """
    steps = with_lead_rows(
        build_product_steps(actions), "session_id", PRODUCT_ORDER, ["product_id"]
    )
    return steps.groupBy(
        F.col("product_id").alias("source"),
        F.nullif("next_1.product_id", "product_id").alias("target"),
    ).agg(F.count("*").alias("weight"))


def compute_session_spans(actions: DataFrame) -> DataFrame:
    """Compute each session's ``first_second``, ``duration_seconds`` and ``step_count``."""
    start = epoch_seconds(F.min("action_ts"))
    end = epoch_seconds(F.max("action_ts"))
    return (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(
            start.alias("first_second"),
            (end - start).alias("duration_seconds"),
            F.count("*").alias("step_count"),
        )
    )


def get_session_entry_exit_pages(actions: DataFrame) -> DataFrame:
    """Return each session's ``entry_page``, ``exit_page`` and ``step_count``."""
    sort_key = F.struct("action_ts", "page_id")
    return (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(
            F.min(sort_key)["page_id"].alias("entry_page"),
            F.max(sort_key)["page_id"].alias("exit_page"),
            F.count("*").alias("step_count"),
        )
    )
