"""Page navigation analytics: transitions, funnels, dwell time and paths to order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.ids import concat_ids
from shoptrail.functions.numbers import truncated_percent
from shoptrail.operators.actions import (
    ORDER,
    filter_session_actions,
    is_kind,
    read_actions,
)
from shoptrail.operators.histograms import compute_duration_stats
from shoptrail.operators.paths import build_path_parts, match_pattern_prefixes
from shoptrail.operators.ranking import top_n
from shoptrail.operators.sequences import CHUNK
from shoptrail.operators.steps import (
    build_page_transitions,
    build_page_steps,
    get_session_entry_exit_pages,
    count_page_transitions,
)
from shoptrail.params import PURCHASE_FLOW

MAX_DWELL_SECONDS = 1_800
PRE_ORDER_PAGES = 4
TOP_PATHS = 20


def count_page_visits(actions: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``visit_count`` grouped by page and ``keys``. Every action type counts as a visit."""
    return actions.groupBy("page_id", *keys).agg(F.count("*").alias("visit_count"))


def filter_flow_source_pages(
    actions: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Keep actions on the source page of any pair in the flow."""
    return actions.where(F.col("page_id").isin([source for source, _ in pairs]))


def flow_literal(pairs: Sequence[tuple[int, int]]) -> Column:
    """Return the flow's page pairs as an array literal of ``(from_page, to_page)`` structs."""
    structs = (F.struct(F.lit(source), F.lit(target)) for source, target in pairs)
    return F.array(*structs).cast("array<struct<from_page:bigint, to_page:bigint>>")


def filter_flow_transitions(
    transitions: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Keep transitions between consecutive pages of the flow."""
    return transitions.where(
        F.array_contains(flow_literal(pairs), F.struct("from_page", "to_page"))
    )


def compute_conversion_rates(
    transitions: DataFrame, visits: DataFrame, *keys: str
) -> DataFrame:
    """Compute each ``transition_count`` as a percentage of its source page's ``visit_count``."""
    source_visits = visits.withColumnRenamed("page_id", "from_page")
    joined = transitions.join(source_visits, [*keys, "from_page"])
    conversion_pct = truncated_percent(F.col("transition_count"), F.col("visit_count"))
    return joined.select(
        *keys,
        "from_page",
        "to_page",
        "transition_count",
        "visit_count",
        conversion_pct.alias("conversion_pct"),
    )


def compute_flow_conversion(
    actions: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the percentage of visits that go directly to the next page, for each flow pair.

    Transitions are built before filtering pages, so an intervening page prevents a conversion.
    """
    transitions = count_page_transitions(
        filter_flow_transitions(
            build_page_transitions(build_page_steps(actions)), pairs
        )
    )
    return compute_conversion_rates(
        transitions, count_page_visits(filter_flow_source_pages(actions, pairs))
    )


def build_transition_matrix(actions: DataFrame) -> DataFrame:
    """Return the transition count, session count and share of source page visits per page pair."""
    transition_counts = (
        count_page_transitions(
            build_page_transitions(build_page_steps(actions)), "session_id"
        )
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("transition_count").alias("transition_count"),
            F.count("*").alias("session_count"),
        )
    )
    visit_count = F.sum("transition_count").over(Window.partitionBy("from_page"))
    return (
        transition_counts.withColumn("visit_count", visit_count)
        .where(F.col("to_page").isNotNull())
        .withColumn("share", F.col("transition_count") / F.col("visit_count"))
    )


def compute_ordered_funnel(
    actions: DataFrame, flow: Sequence[int] = PURCHASE_FLOW
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, allowing other pages in between."""
    steps = build_page_steps(actions.where(F.col("page_id").isin(*flow)))
    prefix_matches = match_pattern_prefixes(
        build_path_parts(steps, copies_needed=len(flow)), [flow]
    )
    sessions_per_step = F.array(
        *(F.count_if(F.col("matched") > i) for i in range(len(flow)))
    )
    previous_count = F.get("reached", F.col("place") - 1)
    return (
        prefix_matches.agg(sessions_per_step.alias("reached"))
        .select("reached", F.posexplode("reached").alias("place", "session_count"))
        .select(
            (F.col("place") + 1).alias("step"),
            "session_count",
            F.try_divide("session_count", previous_count).alias("share_of_previous"),
        )
    )


def count_entries_and_exits(actions: DataFrame) -> DataFrame:
    """Count entries, exits and bounces (single-action sessions) per page."""
    entry_exit_counts = (
        get_session_entry_exit_pages(actions)
        .unpivot("step_count", ["entry_page", "exit_page"], "end", "page_id")
        .withColumn("entry", F.col("end") == "entry_page")
        .groupBy("page_id")
        .agg(
            F.count_if("entry").alias("entry_count"),
            F.count_if(~F.col("entry")).alias("exit_count"),
            F.count_if(F.col("entry") & (F.col("step_count") == 1)).alias(
                "bounce_count"
            ),
        )
    )
    page_counts = (
        count_page_visits(filter_session_actions(actions))
        .join(entry_exit_counts, "page_id", "left")
        .fillna(0)
    )
    return page_counts.withColumns(
        {
            "exit_rate": F.col("exit_count") / F.col("visit_count"),
            "bounce_rate": F.try_divide("bounce_count", "entry_count"),
        }
    )


def compute_dwell_times(
    actions: DataFrame, max_seconds: int = MAX_DWELL_SECONDS
) -> DataFrame:
    """Compute the exact mean, median and 90th percentile dwell time per page, in seconds."""
    dwell_times = (
        build_page_transitions(build_page_steps(actions))
        .withColumnRenamed("from_page", "page_id")
        .withColumn("seconds", F.col("to_second") - F.col("from_second"))
        .where(F.col("seconds") <= max_seconds)
    )
    return compute_duration_stats(dwell_times, "page_id", "moves", "dwell_count")


def _trim_to_pre_order_steps(steps: DataFrame, length: int, *keys: str) -> DataFrame:
    """Keep each key's first order, if any, and the last ``length`` actions before any order."""
    key_window = Window.partitionBy(*keys)
    later_steps_window = key_window.orderBy(
        F.desc("second"), F.desc("page_id")
    ).rowsBetween(Window.unboundedPreceding, -1)
    first_order_second = F.min(F.when(F.col("orders"), F.col("second"))).over(
        key_window
    )
    later_action_count = F.sum(F.when(F.col("earlier"), F.col("copies"))).over(
        later_steps_window
    )
    return (
        steps.withColumn("first_order", first_order_second)
        .withColumn(
            "earlier", F.coalesce(F.col("second") < F.col("first_order"), F.lit(True))
        )
        .where(
            F.col("earlier")
            | (F.col("orders") & (F.col("second") == F.col("first_order")))
        )
        .withColumn(
            "copies", F.least("copies", length - F.zeroifnull(later_action_count))
        )
        .where(F.col("copies") > 0)
    )


def top_paths_to_order(
    actions: DataFrame, length: int = PRE_ORDER_PAGES, n: int = TOP_PATHS
) -> DataFrame:
    """Return the top ``n`` paths of up to ``length`` pages just before a session's first order.

    Steps are trimmed within each chunk first, then again across the session's remaining steps.
    """
    steps = build_page_steps(actions, F.bool_or(is_kind(ORDER)).alias("orders"))
    trimmed_steps = _trim_to_pre_order_steps(
        _trim_to_pre_order_steps(steps, length, "session_id", CHUNK),
        length,
        "session_id",
    )
    paths = build_path_parts(
        trimmed_steps.where(F.col("second") < F.col("first_order")).withColumn(
            CHUNK, F.lit(0)
        )
    )
    path_counts = paths.groupBy(concat_ids(F.col("pages"), ">").alias("path")).agg(
        F.count("*").alias("session_count")
    )
    return top_n(path_counts, [F.desc("session_count"), F.asc("path")], n)


def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page-to-page transition and its share of the source page's visits."""
    return build_transition_matrix(read_actions(spark, data_dir))


def ordered_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions reaching each purchase funnel step in order, allowing pages in between."""
    return compute_ordered_funnel(read_actions(spark, data_dir))


def page_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry, exit and bounce metrics for each page."""
    return count_entries_and_exits(read_actions(spark, data_dir))


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell time statistics per page, measured up to the visitor's next action."""
    return compute_dwell_times(read_actions(spark, data_dir))


def paths_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common page paths leading up to a session's first order."""
    return top_paths_to_order(read_actions(spark, data_dir))
