"""Streaming order jobs: click-to-order attribution and unpaid order detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.config import JobConfig
from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import MINUTE_MS, epoch_seconds, from_epoch_seconds
from shoptrail.operators.actions import CLICK, ORDER, PAY, is_kind, action_count_aggs
from shoptrail.operators.clicks import count_clicks, read_clicks
from shoptrail.plans.attribution import get_order_times
from shoptrail.plans.payments import PAY_WITHIN_SECONDS, filter_checkout_actions
from shoptrail.session import cached
from shoptrail.sources.incremental import DELETED, UpsertTable
from shoptrail.sources.schemas import ACTIONS, ADS_LOG
from shoptrail.streaming.job import StreamJob, foreach_batch_writer
from shoptrail.streaming.replay import replay, replay_archive
from shoptrail.streaming.state import read_matching_rows

ORDER_WINDOW_MS = 30 * MINUTE_MS

# A replay salts users with at least this share of all clicks, so at most 100 users are salted.
_HOT_USER_SHARE = 0.01


class ClickOrderJoin(StreamJob):
    """Joins each ad click to the same user's orders in the following 30 minutes.

    There is no watermark, so rows match no matter how late either side arrives. The join key
    includes a 30-minute time bucket, so a click is only compared with orders close in time. To
    reduce skew, clicks from the configured ``hot_users`` are salted across ``hot_user_tasks``,
    and only those users' orders are replicated per salt.
    """

    name = "stream_click_order_join"
    inputs = (ADS_LOG, ACTIONS)

    def writer(self) -> DataStreamWriter:
        num_salts = self._salts()
        salt = F.pmod(F.hash("message_id", F.spark_partition_id()), num_salts)
        clicks = self.clicks().withColumns(
            {"stretch": floor_div(F.col("click_ms"), ORDER_WINDOW_MS), "salt": salt}
        )
        time_bucket = floor_div(F.col("order_ms"), ORDER_WINDOW_MS)
        orders = (
            get_order_times(self.actions())
            .withColumn("stretch", F.explode(F.array(time_bucket - 1, time_bucket)))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        )
        pairs = (
            clicks.join(orders, ["user_id", "stretch", "salt"])
            .where((F.col("order_ms") - F.col("click_ms")).between(0, ORDER_WINDOW_MS))
            .select(
                "message_id",
                "ad_id",
                F.col("user_id").cast("bigint"),
                "click_ms",
                "order_ms",
            )
        )
        return self.to_files(pairs, "pairs")

    def _salts(self) -> Column:
        """Return each user's salt count, fixed on the first run as the join state depends on it."""
        layout = self.append_table("layout", "hot_users array<string>, tasks int")
        if not layout.has(0):
            layout_rows = [
                (list(map(str, self.config.hot_users)), self.config.hot_user_tasks)
            ]
            layout.write(self.spark.createDataFrame(layout_rows, layout.schema), 0)
        hot_users, num_tasks = layout.batch(0).first()
        return F.when(F.col("user_id").isin(hot_users), num_tasks).otherwise(1)

    def result(self) -> DataFrame:
        schema = "message_id bigint, ad_id string, user_id bigint, click_ms bigint, order_ms bigint"
        return self.from_files("pairs", schema)


class UnpaidOrders(StreamJob):
    """Tracks orders with no payment in the same session within the following 30 minutes.

    An order is removed as soon as a matching payment arrives, however late. Orders and payments
    are keyed by 30-minute bucket, and a batch only reads its own and adjacent buckets.
    """

    name = "stream_unpaid_orders"
    inputs = (ACTIONS,)

    _PLACE = ["stretch", "session_id"]

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        key_schema = "stretch bigint, session_id string, second bigint"
        keys = [*self._PLACE, "second"]
        self._payments = self.state_table("payments", key_schema, keys)
        self._unpaid = self.state_table(
            "unpaid", f"{key_schema}, order_count bigint", keys
        )

    def writer(self) -> DataStreamWriter:
        actions = filter_checkout_actions(self.actions())
        projected = actions.select(
            "session_id", "second", *map(is_kind, (CLICK, ORDER, PAY))
        )
        return foreach_batch_writer(projected, self._settle)

    def _settle(self, actions: DataFrame, batch_id: int) -> None:
        time_bucket = floor_div(F.col("second"), PAY_WITHIN_SECONDS).alias("stretch")
        with cached(
            actions.groupBy(time_bucket, "session_id", "second").agg(
                *action_count_aggs()
            )
        ) as counts:
            self._payments.upsert(counts.where(F.col("pay_count") > 0), batch_id)
            pending_orders = self._near(counts, self._unpaid, batch_id, [-1, 0])
            orders = (
                pending_orders.withColumn("was_stored", F.lit(True))
                .unionByName(
                    counts.where(F.col("order_count") > 0), allowMissingColumns=True
                )
                .groupBy(*self._PLACE, "second")
                .agg(
                    F.sum("order_count").alias("order_count"),
                    F.max("was_stored").alias("was_stored"),
                )
            )
            payments = self._near(counts, self._payments, batch_id + 1, [-1, 0, 1])
            flagged = self._with_paid(orders, payments).withColumnRenamed(
                "paid", DELETED
            )
            self._unpaid.upsert(
                flagged.where(~F.col(DELETED) | F.col("was_stored")), batch_id
            )

    def _near(
        self, df: DataFrame, table: UpsertTable, before: int, offsets: list[int]
    ) -> DataFrame:
        """Read stored rows for the sessions in ``df``, at the given time bucket ``offsets``."""
        time_buckets = F.explode(
            F.array(*(F.col("stretch") + offset for offset in offsets))
        )
        return read_matching_rows(
            table, before, df.select(time_buckets.alias("stretch"), "session_id")
        )

    def _with_paid(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        """Add a ``paid`` flag to each order.

        It is enough to check the last payment in the order's bucket and the first in the next.
        """
        second = F.col("second")
        is_same_bucket = F.col("back") == 0
        payment_bounds = (
            payments.withColumn("back", F.explode(F.lit([0, 1])))
            .groupBy((F.col("stretch") - F.col("back")).alias("stretch"), "session_id")
            .agg(
                F.max(F.when(is_same_bucket, second)).alias("last"),
                F.min(F.when(~is_same_bucket, second)).alias("next"),
            )
        )
        is_paid = (F.col("last") >= second) | (
            F.col("next") <= second + PAY_WITHIN_SECONDS
        )
        joined = orders.join(payment_bounds, self._PLACE, "left")
        return joined.withColumn("paid", F.coalesce(is_paid, F.lit(False)))

    def overdue(self, now: Column) -> DataFrame:
        """Return unpaid orders more than 30 minutes old as of ``now``, a ``timestamp_ntz``."""
        age_seconds = epoch_seconds(now) - epoch_seconds(F.col("ordered_at"))
        return self.result().where(age_seconds > PAY_WITHIN_SECONDS)

    def result(self) -> DataFrame:
        ordered_at = from_epoch_seconds(F.col("second")).alias("ordered_at")
        return self._unpaid.read().select("session_id", ordered_at, "order_count")


def stream_click_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad click joined to the same user's orders in the following 30 minutes."""
    user_counts = count_clicks(read_clicks(spark, data_dir), "user_id")
    threshold = user_counts.agg(F.sum("click_count") * _HOT_USER_SHARE).scalar()
    hot_users = [
        row.user_id
        for row in user_counts.where(F.col("click_count") >= threshold).collect()
    ]
    config = JobConfig.standalone(
        spark,
        data_dir,
        hot_users=hot_users,
        hot_user_tasks=spark.sparkContext.defaultParallelism,
    )
    return replay(ClickOrderJoin, spark, config)


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were not paid within 30 minutes."""
    return replay_archive(UnpaidOrders, spark, data_dir)
