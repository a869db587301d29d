"""The three published batch reports: top categories, their top sessions, and page conversion.

Each reads the action table from the catalog, filters it to the configured time range, and appends
its rows to the results database under the run's task id. Returned rows are read back from there.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.functions.text import compose_key
from shoptrail.operators.actions import parse_actions_in_range
from shoptrail.plans.categories import (
    count_category_actions,
    rank_categories,
    rank_sessions,
    top_sessions,
)
from shoptrail.plans.pages import compute_flow_conversion
from shoptrail.sources.schemas import ACTIONS

CATEGORY_TABLE = "category_top10"
SESSION_TABLE = "category_top10_session_count"
CONVERSION_TABLE = "page_conversion"


def _load_actions(spark: SparkSession, config: JobConfig) -> DataFrame:
    raw_actions = config.warehouse(spark).table(ACTIONS)
    return parse_actions_in_range(
        raw_actions, config.params.start_at, config.params.end_before
    )


def _publish(config: JobConfig, table: str, rows: DataFrame) -> DataFrame:
    """Write a report unless it already exists for this task id, and return the stored rows."""
    results = config.results(rows.sparkSession)
    results.append(table, config.task_id, rows)
    stored_rows = results.read(table, config.task_id).toDF("task_id", *rows.columns)
    return stored_rows.select(
        *(F.col(field.name).cast(field.dataType) for field in rows.schema)
    )


def publish_top_categories(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Publish the top ten categories by clicks, then orders, then payments."""
    ranked_categories = rank_categories(
        count_category_actions(_load_actions(spark, config))
    )
    return rank_categories(
        _publish(config, CATEGORY_TABLE, ranked_categories.drop("rank"))
    )


def publish_top_sessions(
    spark: SparkSession, config: JobConfig, categories: DataFrame | None = None
) -> DataFrame:
    """Publish the top ten sessions by click count for each of the top ``categories``."""
    actions = _load_actions(spark, config)
    if categories is None:
        categories = rank_categories(count_category_actions(actions))
    ranked_sessions = top_sessions(actions, categories)
    return rank_sessions(_publish(config, SESSION_TABLE, ranked_sessions.drop("rank")))


def publish_page_conversion(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Publish the target flow's conversion rates, as rows and as text lines like ``1-2:28``."""
    rates = compute_flow_conversion(
        _load_actions(spark, config), config.params.flow_pairs
    )
    report_line = F.format_string("%d-%d:%d", "from_page", "to_page", "conversion_pct")
    report = _publish(config, CONVERSION_TABLE, rates).withColumn(
        "report_line", report_line
    )
    # There is at most one line per flow pair, so the limit yields one small, sorted file.
    lines = report.orderBy("from_page", "to_page").limit(len(config.params.flow_pairs))
    lines.select("report_line").write.mode("overwrite").text(
        config.task_folder("conversion_lines")
    )
    return report


def publish_nightly_reports(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Publish all three reports under one task id. A rerun with that id adds only what is missing.

    Returns one summary row, ``(report, item, amount, figure)``, per published row.
    """

    def build_summary(
        rows: DataFrame,
        report_name: str,
        item_key: Column,
        amount_column: str,
        figure_column: str,
    ) -> DataFrame:
        return rows.select(
            F.lit(report_name).alias("report"),
            item_key.alias("item"),
            F.col(amount_column).alias("amount"),
            F.col(figure_column).cast("bigint").alias("figure"),
        )

    categories = publish_top_categories(spark, config)
    sessions = publish_top_sessions(spark, config, categories)
    conversion = publish_page_conversion(spark, config)
    category_key = compose_key("category_id")
    session_key = compose_key("category_id", "session_id")
    transition_key = compose_key("from_page", "to_page", separator="-")
    return reduce(
        DataFrame.union,
        [
            build_summary(
                categories, "category_top10", category_key, "click_count", "rank"
            ),
            build_summary(
                sessions, "category_session_top10", session_key, "click_count", "rank"
            ),
            build_summary(
                conversion,
                "page_conversion",
                transition_key,
                "transition_count",
                "conversion_pct",
            ),
        ],
    )


def _file_job_config(spark: SparkSession, data_dir: str) -> JobConfig:
    config = JobConfig.standalone(spark, data_dir)
    config.warehouse(spark).attach(ACTIONS, data_dir)
    return config


def category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten categories for the default date range."""
    return publish_top_categories(spark, _file_job_config(spark, data_dir))


def category_session_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten most active sessions for each of the top ten categories."""
    return publish_top_sessions(spark, _file_job_config(spark, data_dir))


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the direct page-to-page conversion rate for each step of the purchase flow."""
    return publish_page_conversion(spark, _file_job_config(spark, data_dir))


def nightly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three batch reports under one task id."""
    return publish_nightly_reports(spark, _file_job_config(spark, data_dir))
