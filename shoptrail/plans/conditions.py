"""Batch reports computed for all saved parameter sets (conditions) at once.

The time bounds of all conditions split the timeline into *periods*. The log is aggregated by
period and each condition sums the periods it covers, so actions are not duplicated per condition.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.functions.ids import adjacent_pairs, id_list
from shoptrail.functions.text import compose_key, is_not_blank
from shoptrail.functions.times import epoch_seconds, parse_day, parse_time
from shoptrail.operators.actions import (
    action_total_aggs,
    activity_sort_order,
    filter_valid_time,
    parse_actions,
)
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.steps import (
    action_second,
    build_page_transitions,
    build_page_steps,
    count_page_transitions,
)
from shoptrail.plans.categories import TOP_CATEGORIES, count_category_actions
from shoptrail.plans.pages import compute_conversion_rates, count_page_visits
from shoptrail.session import materialize
from shoptrail.sources.files import read_table, write_run_output
from shoptrail.sources.schemas import ACTIONS, CONDITIONS

logger = logging.getLogger(__name__)

OK = "ok"
BAD_JSON = "bad_json"
BAD_DATE = "bad_date"
CONDITIONS_PER_PASS = 100

_PARAMS_SCHEMA = (
    "struct<startDate:string, endDate:string, targetPageFlow:variant, seal:string>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

Report = Callable[[DataFrame, DataFrame, Sequence[int]], DataFrame]


def _parse_json_object(text: Column) -> Column:
    """Parse the parameters, returning null unless the entire text is a single JSON object.

    ``from_json`` ignores content after the first value. To detect it, wrap the text in an array,
    append a sentinel holding the text's checksum, and verify that it parses as the second element.
    """
    checksum = F.sha2(text, 256)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_json, f"array<{_PARAMS_SCHEMA}>", _STRICT_JSON_OPTIONS)
    return F.when(F.get(parsed, 1)["seal"] == checksum, F.get(parsed, 0))


def parse_conditions(conditions: DataFrame) -> DataFrame:
    """Parse conditions into ``status``, bounds and ``flow_pairs`` using ``ReportParams`` rules."""
    start, end, flow = (
        F.col("params")[key] for key in ("startDate", "endDate", "targetPageFlow")
    )
    start_at = F.coalesce(parse_day(start).cast("timestamp_ntz"), parse_time(start))
    exclusive_end_ts = parse_time(end) + F.expr("INTERVAL 1 SECOND")
    end_before = F.coalesce(parse_day(end).cast("timestamp_ntz"), exclusive_end_ts)
    flow_text = F.when(
        F.schema_of_variant(flow) == "STRING", flow.cast("string")
    ).otherwise("")
    status = (
        F.when(F.col("params").isNull(), BAD_JSON)
        .when(is_not_blank(start) & start_at.isNull(), BAD_DATE)
        .when(is_not_blank(end) & end_before.isNull(), BAD_DATE)
        .otherwise(OK)
    )
    is_valid = F.col("status") == OK
    return (
        conditions.withColumn("params", _parse_json_object(F.col("params_json")))
        .withColumns({"status": status, "flow": id_list(flow_text)})
        .select(
            "condition_id",
            "status",
            F.when(is_valid, start_at).alias("start_at"),
            F.when(is_valid, end_before).alias("end_before"),
            F.when(is_valid, adjacent_pairs(F.col("flow"))).alias("flow_pairs"),
        )
    )


def _period_index(time_col: str, boundaries: Sequence[int]) -> Column:
    """Count the sorted ``boundaries`` at or before ``time_col`` using binary search."""

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({time_col} < {boundaries[mid]}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return F.expr(build_search_expr(0, len(boundaries)))


def _run_per_condition(
    report_fn: Report, actions: DataFrame, parsed_conditions: DataFrame, batch_size: int
) -> DataFrame:
    """Run ``report_fn`` on the valid conditions, each with its ``first`` and ``last`` period.

    The bounds are inlined in the query plan, so long lists of conditions are processed in batches.
    """
    valid_conditions = parsed_conditions.where(F.col("status") == OK).withColumns(
        {
            "start": epoch_seconds(F.col("start_at")),
            "stop": epoch_seconds(F.col("end_before")),
        }
    )
    num_batches = max(math.ceil(valid_conditions.count() / batch_size), 1)
    results = []
    for batch_index in range(num_batches):
        batch = valid_conditions.where(
            F.pmod(F.xxhash64("condition_id"), F.lit(num_batches)) == batch_index
        )
        bounds_agg = F.flatten(
            F.collect_list(F.array_compact(F.array("start", "stop")))
        )
        boundaries = sorted(set(batch.agg(bounds_agg).first()[0]))
        first = F.when(F.col("start").isNull(), 0).otherwise(
            _period_index("start", boundaries)
        )
        last = F.when(F.col("stop").isNull(), len(boundaries)).otherwise(
            _period_index("stop", boundaries) - 1
        )
        period_ranges = batch.select(
            "condition_id", "flow_pairs", first.alias("first"), last.alias("last")
        )
        results.append(report_fn(filter_valid_time(actions), period_ranges, boundaries))
    return reduce(DataFrame.union, results)


def top_categories_per_condition(
    actions: DataFrame,
    parsed_conditions: DataFrame,
    batch_size: int = CONDITIONS_PER_PASS,
) -> DataFrame:
    """Return the top ten categories within each valid condition's time range."""

    def build_report(
        actions: DataFrame, period_ranges: DataFrame, boundaries: Sequence[int]
    ) -> DataFrame:
        period_actions = actions.select("*", action_second()).withColumn(
            "period", _period_index("second", boundaries)
        )
        periods = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))
        totals = (
            count_category_actions(period_actions, "period")
            .join(
                period_ranges.select(
                    "condition_id", F.explode(periods).alias("period")
                ),
                "period",
            )
            .groupBy("condition_id", "category_id")
            .agg(*action_total_aggs())
        )
        sort_order = activity_sort_order("category_id")
        return top_n_per_group(totals, ["condition_id"], sort_order, TOP_CATEGORIES)

    return _run_per_condition(build_report, actions, parsed_conditions, batch_size)


def conversion_per_condition(
    actions: DataFrame,
    parsed_conditions: DataFrame,
    batch_size: int = CONDITIONS_PER_PASS,
) -> DataFrame:
    """Compute conversion rates for each valid condition's page flow and time range.

    A time range selects a contiguous part of a session, so a condition's transitions are those in
    the full log with both endpoints in range. Sessions are sorted once for all conditions.
    """

    def build_report(
        actions: DataFrame, period_ranges: DataFrame, boundaries: Sequence[int]
    ) -> DataFrame:
        flow_pairs = period_ranges.select(
            "condition_id", "first", "last", F.inline("flow_pairs")
        )
        source_pages = (
            flow_pairs.drop("to_page")
            .withColumnRenamed("from_page", "page_id")
            .distinct()
        )
        endpoint_periods = [
            _period_index("from_second", boundaries).alias("begun"),
            _period_index("to_second", boundaries).alias("ended"),
        ]
        transitions = (
            count_page_transitions(
                build_page_transitions(build_page_steps(actions)), *endpoint_periods
            )
            .join(flow_pairs, ["from_page", "to_page"])
            .where(
                (F.col("begun") >= F.col("first")) & (F.col("ended") <= F.col("last"))
            )
            .groupBy("condition_id", "from_page", "to_page")
            .agg(F.sum("transition_count").alias("transition_count"))
        )
        period = _period_index("second", boundaries).alias("period")
        visits = (
            count_page_visits(actions.select("page_id", action_second()), period)
            .join(source_pages, "page_id")
            .where(F.col("period").between(F.col("first"), F.col("last")))
            .groupBy("condition_id", "page_id")
            .agg(F.sum("visit_count").alias("visit_count"))
        )
        return compute_conversion_rates(transitions, visits, "condition_id")

    return _run_per_condition(build_report, actions, parsed_conditions, batch_size)


def _load_inputs(spark: SparkSession, config: JobConfig) -> tuple[DataFrame, DataFrame]:
    """Load actions and parsed conditions. Invalid conditions are quarantined without failing."""
    conditions = config.input_table(spark, CONDITIONS)
    parsed_conditions = materialize(parse_conditions(conditions))
    quarantine_dir = config.task_folder("quarantine", "conditions")
    invalid_conditions = parsed_conditions.where(F.col("status") != OK).select(
        "condition_id", "status"
    )
    if not write_run_output(
        invalid_conditions.join(conditions, "condition_id"), quarantine_dir
    ).isEmpty():
        logger.warning(
            "some saved conditions cannot be used; they are listed in %s",
            quarantine_dir,
        )
    return parse_actions(config.input_table(spark, ACTIONS)), parsed_conditions


def run_saved_category_reports(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the top ten categories for each saved parameter set."""
    report = top_categories_per_condition(*_load_inputs(spark, config))
    return write_run_output(report, config.task_folder("saved_reports", "categories"))


def run_saved_conversion_reports(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the page conversion rates for each saved parameter set."""
    report = conversion_per_condition(*_load_inputs(spark, config))
    return write_run_output(report, config.task_folder("saved_reports", "conversion"))


def job_conditions_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved parameter set's status, time bounds and page pairs."""
    formatted_pairs = F.transform(
        "flow_pairs",
        lambda pair: compose_key(pair["from_page"], pair["to_page"], separator="-"),
    )
    parsed_conditions = parse_conditions(read_table(spark, data_dir, CONDITIONS))
    return parsed_conditions.withColumn("flow_pairs", formatted_pairs)


def category_top10_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories for each saved parameter set."""
    return run_saved_category_reports(spark, JobConfig.standalone(spark, data_dir))


def page_conversion_per_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page conversion rates for each saved parameter set."""
    return run_saved_conversion_reports(spark, JobConfig.standalone(spark, data_dir))
