"""Streaming metrics from the action log: top categories and page conversion."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.config import JobConfig
from shoptrail.functions.numbers import floor_to, truncated_percent
from shoptrail.functions.text import compose_key
from shoptrail.functions.times import HOUR_SECONDS, from_epoch_seconds
from shoptrail.operators.actions import has_session, activity_sort_order
from shoptrail.operators.sequences import CHUNK
from shoptrail.operators.steps import (
    PAGE_ORDER,
    action_second,
    with_chunk,
    build_page_steps,
)
from shoptrail.plans.categories import TOP_CATEGORIES, count_category_actions
from shoptrail.plans.pages import (
    filter_flow_transitions,
    flow_literal,
    filter_flow_source_pages,
    count_page_visits,
)
from shoptrail.session import cached
from shoptrail.sources.keyvalue import CONVERSION_HASH, to_hash_entries
from shoptrail.sources.schemas import ACTIONS
from shoptrail.streaming.job import StreamJob, foreach_batch_writer
from shoptrail.streaming.replay import replay_archive
from shoptrail.streaming.state import Leaderboard, read_matching_rows

_SESSION_CHUNK_KEY = ["session_id", CHUNK]


class HourlyTopCategories(StreamJob):
    """Maintains the top ten categories per hour, replacing an hour's ranking when it changes."""

    name = "stream_category_top10"
    inputs = (ACTIONS,)

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        self._leaders = Leaderboard(
            self,
            group_schema="action_hour timestamp_ntz",
            entry_schema=(
                "category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
            ),
            order=activity_sort_order("category_id"),
            n=TOP_CATEGORIES,
        )

    def writer(self) -> DataStreamWriter:
        hour = from_epoch_seconds(floor_to(action_second(), HOUR_SECONDS))
        totals = count_category_actions(
            self.actions().withColumn("action_hour", hour), "action_hour"
        )
        return foreach_batch_writer(totals, self._leaders.update)

    def result(self) -> DataFrame:
        return self._leaders.ranking()


def _aggregate_chunks(steps: DataFrame) -> DataFrame:
    """Return one row per session chunk with its sorted ``steps`` and its first and last page."""
    sorted_steps = F.sort_array(F.collect_list(F.struct(*PAGE_ORDER, "copies")))
    pages = F.col("steps.page_id")
    return (
        steps.repartition(*_SESSION_CHUNK_KEY)
        .groupBy(*_SESSION_CHUNK_KEY, *PAGE_ORDER)
        .agg(F.sum("copies").alias("copies"))
        .groupBy(*_SESSION_CHUNK_KEY)
        .agg(sorted_steps.alias("steps"))
        .withColumns(
            {"first_page": F.element_at(pages, 1), "last_page": F.element_at(pages, -1)}
        )
    )


def _count_transitions_within_chunks(chunks: DataFrame) -> DataFrame:
    """Return ``(from_page, to_page, count)`` rows within each chunk, weighted by its ``sign``."""
    next_pages = F.slice("steps.page_id", 2, F.size("steps"))
    zipped = F.inline(F.arrays_zip("steps.page_id", "steps.copies", next_pages))
    page, sign = F.col("page_id"), F.col("sign")
    transitions = F.stack(
        F.lit(2), page, sign * (F.col("copies") - 1), F.col("following"), sign
    )
    return chunks.select(sign, zipped.alias("page_id", "copies", "following")).select(
        page, transitions
    )


def _count_transitions_between_chunks(chunks: DataFrame) -> DataFrame:
    """Return ``(from_page, to_page, count)`` rows between consecutive chunks of equal ``sign``."""
    window = Window.partitionBy("session_id", "sign").orderBy(CHUNK)
    return chunks.select("last_page", F.lead("first_page").over(window), "sign")


def _get_session_chunks(batch_df: DataFrame) -> DataFrame:
    """Return all chunks of the batch's sessions, flagging those with new actions as ``touched``."""
    chunk = F.explode(F.coalesce("chunks", F.array(CHUNK))).alias(CHUNK)
    return (
        with_chunk(
            batch_df.where(has_session()).select(
                "session_id", "chunks", action_second()
            )
        )
        .select("session_id", chunk, F.col("chunks").isNull().alias("touched"))
        .groupBy(*_SESSION_CHUNK_KEY)
        .agg(F.bool_or("touched").alias("touched"))
    )


def _get_affected_and_adjacent_chunks(chunks: DataFrame) -> DataFrame:
    """Return the ``touched`` chunks and the previous and next chunk of each in its session."""
    window = Window.partitionBy("session_id").orderBy(CHUNK).rowsBetween(-1, 1)
    is_affected_or_adjacent = F.bool_or("touched").over(window)
    return (
        chunks.withColumn("is_near", is_affected_or_adjacent)
        .where("is_near")
        .drop("is_near")
    )


class LivePageConversion(StreamJob):
    """Maintains conversion rates along the target flow, no matter how late rows arrive.

    Sessions are stored in chunks. Each batch merges its rows into the affected chunks and updates
    the totals by the difference between the new and old transition counts. Keyed state lists each
    session's chunks, so only the affected and adjacent chunks are read.
    """

    name = "stream_page_conversion"
    inputs = (ACTIONS,)

    def __init__(self, spark: SparkSession, config: JobConfig):
        super().__init__(spark, config)
        self._pairs = config.params.flow_pairs
        self._parts = self.state_table(
            "sessions",
            f"session_id string, {CHUNK} bigint, first_page bigint, last_page bigint, "
            "steps array<struct<second bigint, page_id bigint, copies bigint>>",
            keys=[CHUNK, "session_id"],
        )
        self._totals = self.state_table(
            "totals",
            "from_page bigint, to_page bigint, transition_count bigint, visit_count bigint",
            keys=["from_page", "to_page"],
        )

    def writer(self) -> DataStreamWriter:
        actions = self.actions().select("session_id", "action_ts", "page_id")
        chunked = with_chunk(
            actions.where(has_session()).select("session_id", action_second())
        )
        chunks = chunked.groupBy("session_id").agg(F.collect_set(CHUNK).alias("chunks"))
        return foreach_batch_writer(
            chunks.unionByName(actions, allowMissingColumns=True), self._update
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch of action rows unioned with rows listing each session's ``chunks``."""
        actions = batch_df.where(F.col("chunks").isNull())
        # The first batch has no stored state. Skip caching so the optimizer can prune the lookup.
        maybe_cached = cached if batch_id else nullcontext
        with (
            cached(batch_df),
            maybe_cached(
                _get_affected_and_adjacent_chunks(_get_session_chunks(batch_df))
            ) as chunk_keys,
            maybe_cached(self._stored_parts(chunk_keys, batch_id)) as stored,
        ):
            deltas = (
                self._move_changes(build_page_steps(actions), stored, batch_id)
                .unionByName(self._new_visits(actions), allowMissingColumns=True)
                .fillna(0)
                .groupBy("from_page", "to_page")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("transition_count", "visit_count")
                    )
                )
            )
            self._totals.add(deltas, batch_id)
        # A pair whose transitions were all retracted has a null rate, which deletes its hash field.
        pair_key = compose_key("from_page", "to_page", separator="-")
        self.store.put(
            to_hash_entries(
                self._rates(), CONVERSION_HASH, pair_key, F.col("conversion_pct")
            )
        )

    def _stored_parts(self, chunk_keys: DataFrame, batch_id: int) -> DataFrame:
        """Read the chunks stored for ``chunk_keys`` before this batch, with a ``touched`` flag."""
        join_keys = self._parts.keys
        return read_matching_rows(
            self._parts, batch_id, chunk_keys.select(*join_keys)
        ).join(chunk_keys, join_keys)

    def _move_changes(
        self, new_steps: DataFrame, stored: DataFrame, batch_id: int
    ) -> DataFrame:
        def with_signs(chunks: DataFrame, *signs: int) -> DataFrame:
            sign = F.explode(F.lit(list(signs)).cast("array<bigint>")).alias("sign")
            return chunks.select(*self._parts.columns, sign)

        old_chunks = stored.where("touched")
        steps = old_chunks.select(*_SESSION_CHUNK_KEY, F.inline("steps")).unionByName(
            new_steps
        )
        changed = with_signs(old_chunks, -1).union(
            with_signs(self._parts.upsert(_aggregate_chunks(steps), batch_id), 1)
        )
        unchanged = with_signs(stored.where(~F.col("touched")), -1, 1)
        transitions = _count_transitions_within_chunks(changed).union(
            _count_transitions_between_chunks(changed.union(unchanged))
        )
        return filter_flow_transitions(
            transitions.toDF("from_page", "to_page", "transition_count"), self._pairs
        )

    def _new_visits(self, actions: DataFrame) -> DataFrame:
        return (
            count_page_visits(filter_flow_source_pages(actions, self._pairs))
            .select("*", F.inline(flow_literal(self._pairs)))
            .where(F.col("page_id") == F.col("from_page"))
            .drop("page_id")
        )

    def _rates(self) -> DataFrame:
        transitions = F.col("transition_count")
        visits = F.col("visit_count")
        percent = F.when(transitions > 0, truncated_percent(transitions, visits))
        return self._totals.read().withColumn("conversion_pct", percent)

    def result(self) -> DataFrame:
        return self._rates().where(F.col("transition_count") > 0)


def stream_category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories per hour."""
    return replay_archive(HourlyTopCategories, spark, data_dir)


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates along the purchase flow, corrected for late-arriving rows."""
    return replay_archive(LivePageConversion, spark, data_dir)
