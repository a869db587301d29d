"""Daily category counts, updated incrementally from action log deliveries.

A delivery is the set of rows sharing an ``action_date``. It may include late-arriving rows from
earlier days.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.config import JobConfig
from shoptrail.operators.actions import filter_valid_time, parse_actions
from shoptrail.operators.arrivals import split_by_delivery
from shoptrail.operators.joins import filter_by_values
from shoptrail.plans.categories import count_category_actions
from shoptrail.session import materialize
from shoptrail.sources.incremental import AppendTable, UpsertTable
from shoptrail.sources.schemas import ACTIONS

BACKFILL_RUNS = 3


class DailyCategoryCounts:
    """Counts per day and category, with a ledger of processed deliveries.

    A run commits by appending to the ledger as its final step. Uncommitted counts from an
    interrupted run are never read and are overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        self._ledger = AppendTable(
            spark, config.folder("category_daily", "deliveries"), "action_date string"
        )
        self._counts = UpsertTable(
            spark,
            config.folder("category_daily", "counts"),
            "action_day date, category_id bigint, "
            "click_count bigint, order_count bigint, pay_count bigint",
            keys=["action_day", "category_id"],
        )

    def merge(self, raw_actions: DataFrame) -> None:
        """Merge the deliveries in ``raw_actions``, skipping any already processed."""
        batch_id = len(self._ledger.batches())
        new_dates = materialize(
            raw_actions.select("action_date").distinct().subtract(self._ledger.read())
        )
        if new_dates.isEmpty():
            return
        actions = filter_valid_time(
            parse_actions(filter_by_values(raw_actions, new_dates))
        )
        self._counts.add(count_category_actions(actions, "action_day"), batch_id)
        self._ledger.write(new_dates, batch_id)

    def read(self) -> DataFrame:
        """Return the counts from all committed deliveries."""
        return self._counts.read(before=len(self._ledger.batches()))


def merge_new_deliveries(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Merge new action log deliveries into the daily category counts."""
    table = DailyCategoryCounts(spark, config)
    table.merge(config.input_table(spark, ACTIONS))
    return table.read()


def category_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily category counts from archived deliveries over several runs."""
    config = JobConfig.standalone(spark, data_dir)
    table = DailyCategoryCounts(spark, config)
    for deliveries in split_by_delivery(
        config.input_table(spark, ACTIONS), BACKFILL_RUNS
    ):
        table.merge(deliveries)
    return table.read()
