"""Session stitching: attribute guest actions to the account the visitor later signs in with."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.functions.times import epoch_seconds
from shoptrail.operators.actions import action_time, has_session
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import max_by_weight
from shoptrail.operators.sequences import with_min_after
from shoptrail.operators.steps import with_chunk
from shoptrail.session import materialize, release, materialize_and_release
from shoptrail.sources.files import write_run_output
from shoptrail.sources.schemas import ACTIONS


def find_guest_user_id(raw_actions: DataFrame) -> int | None:
    """Infer the shared guest ID as the most frequent ``user_id``, breaking ties by smallest ID."""
    return (
        raw_actions.groupBy("user_id")
        .count()
        .agg(max_by_weight("user_id", "count"))
        .first()[0]
    )


def _session_time_key() -> Column:
    return F.struct("session_id", epoch_seconds(action_time()).alias("second"))


def _find_next_sign_ins(raw_actions: DataFrame, guest_id: int | None) -> DataFrame:
    """Map each (session, second) key with guest activity to the next signed-in account, if any."""
    is_guest = F.col("user_id") == F.lit(guest_id)
    session_seconds = materialize(
        raw_actions.where(has_session())
        .select(F.inline(F.array(_session_time_key())), "user_id")
        .where(F.col("second").isNotNull())
        .groupBy("session_id", "second")
        .agg(
            F.bool_or(is_guest).alias("has_guest"),
            F.min(F.when(~is_guest, F.col("user_id"))).alias("account"),
        )
    )
    sign_in = F.when(F.col("account").isNotNull(), F.struct("second", "account"))
    return materialize_and_release(
        with_min_after(
            with_chunk(session_seconds), "session_id", ["second"], "later", sign_in
        )
        .where("has_guest")
        .select(
            F.struct("session_id", "second").alias("moment"),
            F.coalesce("account", "later.account").alias("account"),
        )
        .dropna(),
        session_seconds,
    )


def store_stitched_actions(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write every action with its ``resolved_user_id`` and return a per-user stitching summary.

    A guest action resolves to the first non-guest account in its session at or after the same
    second, breaking ties by smallest ID. It keeps the guest ID if it has no session, no valid
    timestamp or no such account. Rerunning overwrites the table.
    """
    raw_actions = config.input_table(spark, ACTIONS)
    guest_id = find_guest_user_id(raw_actions)
    is_guest = F.col("user_id") == F.lit(guest_id)
    sign_ins = _find_next_sign_ins(raw_actions, guest_id)
    guest_actions = raw_actions.where(is_guest).withColumn(
        "moment", _session_time_key()
    )
    resolved_actions = (
        lookup_join(guest_actions, sign_ins, "moment", "left")
        .unionByName(raw_actions.where(~is_guest), allowMissingColumns=True)
        .select(
            *raw_actions.columns,
            F.coalesce("account", "user_id").alias("resolved_user_id")
        )
    )
    stored_actions = write_run_output(
        resolved_actions, config.folder("stitched_actions")
    )
    release(sign_ins)
    return summarize_stitching(stored_actions)


def summarize_stitching(stitched_actions: DataFrame) -> DataFrame:
    """Count each user's rows before and after stitching, and the sessions stitched to them."""
    stitched_session_id = F.when(
        F.col("resolved_user_id") != F.col("user_id"), F.col("session_id")
    )
    logged_counts = stitched_actions.groupBy("user_id").agg(
        F.count("*").alias("logged_rows")
    )
    resolved_counts = stitched_actions.groupBy(
        F.col("resolved_user_id").alias("user_id")
    ).agg(
        F.count("*").alias("resolved_rows"),
        F.count_distinct(stitched_session_id).alias("stitched_sessions"),
    )
    return logged_counts.join(resolved_counts, "user_id", "left").fillna(0)


def guest_session_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's action counts before and after guest session stitching."""
    return store_stitched_actions(spark, JobConfig.standalone(spark, data_dir))
