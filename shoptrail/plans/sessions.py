"""Session analytics: paths, summaries, length distribution and sampling for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.functions.numbers import ceil_div, floor_to
from shoptrail.functions.times import HOUR_SECONDS, epoch_seconds, from_epoch_seconds
from shoptrail.operators.actions import (
    filter_session_actions,
    action_count_aggs,
    action_total_aggs,
    read_actions,
    parse_actions,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.paths import build_path_parts, full_path_agg
from shoptrail.operators.sequences import CHUNK, with_sum_before
from shoptrail.operators.steps import build_page_steps, compute_session_spans
from shoptrail.session import materialize
from shoptrail.sources.files import write_run_output
from shoptrail.sources.schemas import ACTIONS

# Inclusive lower bounds of the session length histogram bins.
DURATION_BANDS = (0, 10, 30, 60, 180, 600, 1800)
STEP_BANDS = (1, 2, 4, 7, 10, 30, 60)

SAMPLE_ONE_IN = 100
_SAMPLE_CHUNK_BITS = 10


def build_page_paths(actions: DataFrame) -> DataFrame:
    """Collect each session's pages into one array in time order.

    Pages are sorted per chunk and the sorted parts concatenated. Consumers that can process parts
    separately should use ``build_path_parts``, whose rows stay small regardless of session length.
    """
    return (
        build_path_parts(build_page_steps(actions))
        .groupBy("session_id")
        .agg(
            from_epoch_seconds(F.min("first_second")).alias("started_at"),
            F.sum(F.size("pages")).alias("step_count"),
            full_path_agg(),
        )
    )


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's last user, time span, entry and exit pages, and action counts."""
    page_stats = (
        filter_session_actions(actions)
        .groupBy("session_id", "page_id", "user_id")
        .agg(
            F.min("action_ts").alias("first"),
            F.max("action_ts").alias("last"),
            F.count("*").alias("rows"),
            *action_count_aggs(),
        )
    )
    return page_stats.groupBy("session_id").agg(
        F.max(F.struct("last", "user_id"))["user_id"].alias("user_id"),
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        (epoch_seconds(F.max("last")) - epoch_seconds(F.min("first"))).alias(
            "duration_seconds"
        ),
        F.min(F.struct("first", "page_id"))["page_id"].alias("entry_page"),
        F.max(F.struct("last", "page_id"))["page_id"].alias("exit_page"),
        F.sum("rows").alias("step_count"),
        F.count_distinct("page_id").alias("page_count"),
        *action_total_aggs(),
    )


def _band_start(column: str, lower_bounds: Sequence[int]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) >= bound, bound) for bound in reversed(lower_bounds))
    )


def compute_length_distribution(actions: DataFrame) -> DataFrame:
    """Compute histograms of session length by ``duration`` and by ``steps``."""
    histogram = (
        compute_session_spans(actions)
        .select(
            _band_start("duration_seconds", DURATION_BANDS).alias("duration"),
            _band_start("step_count", STEP_BANDS).alias("steps"),
        )
        .unpivot([], ["duration", "steps"], "measure", "band_start")
        .groupBy("measure", "band_start")
        .agg(F.count("*").alias("session_count"))
    )
    total_sessions = F.sum("session_count").over(Window.partitionBy("measure"))
    return histogram.withColumn("share", F.col("session_count") / total_sessions)


def _sampling_hash() -> Column:
    """Return the uniformly distributed 64-bit hash that orders sessions for sampling."""
    return F.xxhash64("session_id")


def sample_sessions_by_hour(
    actions: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Sample one in ``one_in`` sessions per start hour, rounding up so each hour has at least one.

    Sessions are selected in order of their id's hash, so the sample is deterministic.
    """
    start_hour = from_epoch_seconds(floor_to(F.col("first_second"), HOUR_SECONDS))
    sessions = materialize(
        compute_session_spans(actions).select(
            start_hour.alias("start_hour"), "session_id"
        )
    )
    session_hash = _sampling_hash()
    ranked_sessions = with_sum_before(
        sessions.withColumns(
            {
                "draw": session_hash,
                CHUNK: F.shiftright(session_hash, 64 - _SAMPLE_CHUNK_BITS),
            }
        ),
        "start_hour",
        ["draw", "session_id"],
        "ahead",
        F.lit(1),
    )
    hourly_counts = sessions.groupBy("start_hour").agg(
        F.count("*").alias("hour_sessions")
    )
    sample_rank = (F.col("ahead") + 1).cast("int").alias("slot")
    return (
        lookup_join(ranked_sessions, hourly_counts, "start_hour")
        .where(F.col("ahead") < ceil_div(F.col("hour_sessions"), one_in))
        .select("start_hour", sample_rank, "hour_sessions", "session_id")
    )


def export_session_sample(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the hourly session sample and all its raw actions to the ``session_sample`` folder."""
    raw_actions = config.input_table(spark, ACTIONS)
    sample = write_run_output(
        sample_sessions_by_hour(parse_actions(raw_actions)),
        config.task_folder("session_sample", "sessions"),
    )
    # Most sampled sessions fall in the low end of the hash range, which covers few log rows.
    # Joining that range and the remainder separately keeps one side of each join small.
    is_low_hash = _sampling_hash() < 2**64 * 2 // SAMPLE_ONE_IN - 2**63
    low_hash_actions, high_hash_actions = (
        lookup_join(
            raw_actions.where(predicate),
            sample.select("session_id").where(predicate),
            "session_id",
            "semi",
        )
        for predicate in (is_low_hash, ~is_low_hash)
    )
    write_run_output(
        low_hash_actions.union(high_hash_actions),
        config.task_folder("session_sample", "actions"),
    )
    return sample


def session_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's pages in time order."""
    return build_page_paths(read_actions(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, duration, entry and exit pages, and action counts."""
    return summarize_sessions(read_actions(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of session duration and step count."""
    return compute_length_distribution(read_actions(spark, data_dir))


def session_hourly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return a deterministic 1% sample of sessions, stratified by start hour."""
    return export_session_sample(spark, JobConfig.standalone(spark, data_dir))
