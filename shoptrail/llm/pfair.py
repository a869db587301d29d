"""Pfair scheduling of blocks (Baruah et al., 1996) across any number of lanes.

Block ``j`` (zero-based) of a lane with share ``w`` is released at slot ``floor(j / w)`` and due
before slot ``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline.

Blocks are ranked by deadline. The higher-priority half of a *group* of blocks is always scheduled
first, so the slots it takes within the group depend only on its own release times, and the other
half gets the slots left idle. Repeated bisection assigns one block to each slot. Only integer
arithmetic is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.operators.ranking import global_rank
from shoptrail.session import shuffle_partitions, materialize_and_release

FRAME_SLOTS = 16_384


def _multiply_divide(
    value: Column, factor: Column, divisor: Column, round_up: bool = False
) -> Column:
    """Return the exact floor or ceiling of ``value * factor / divisor``.

    The intermediate product may exceed 64 bits.
    """
    product = value.cast("decimal(18, 0)") * factor.cast("decimal(18, 0)")
    return F.call_function(
        "div", product + (divisor - 1) if round_up else product, divisor
    )


def _rank_blocks(lanes: DataFrame, slots: int, frame_slots: int) -> DataFrame:
    """Return ``(lane, block, release, rank)`` for blocks released within ``slots``, ranked from 0."""
    total_parts = F.lit(lanes.agg(F.sum("parts")).first()[0] or 1)
    parts = F.col("parts")
    block = F.col("block")
    first = F.col("first")
    last = _multiply_divide(F.lit(max(slots, 1)), parts, total_parts, round_up=True) - 1
    blocks = (
        lanes.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last, F.lit(frame_slots)))
        )
        .repartition(shuffle_partitions(lanes.sparkSession), "lane", "first")
        .withColumn(
            "block",
            F.explode(F.sequence(first, F.least(first + frame_slots - 1, last))),
        )
        .select(
            "lane",
            "block",
            _multiply_divide(block, total_parts, parts).alias("release"),
            _multiply_divide(block + 1, total_parts, parts, round_up=True).alias(
                "deadline"
            ),
        )
    )
    ranked = global_rank(blocks, ["deadline", "lane"])
    return ranked.select("lane", "block", "release", (F.col("rank") - 1).alias("rank"))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_balance(events: DataFrame) -> DataFrame:
    """Add ``balance`` and ``lowest`` columns, computed per frame and group.

    ``balance`` is the running total of releases minus slots, and ``lowest`` is its minimum over the
    preceding rows.
    """
    window = Window.partitionBy("frame", "group").orderBy("slot", F.desc("step"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balances = events.withColumn("balance", F.sum("step").over(cumulative_window))
    return balances.withColumn("lowest", F.min("balance").over(_preceding_rows(window)))


def _assign_slot_half(backlog: Column) -> Column:
    """Return the ID of the child group that gets the slot.

    The higher-priority half leaves a slot idle when its balance, including ``backlog``, reaches a
    new minimum below zero. That slot goes to the other half.
    """
    is_idle = F.col("balance") < F.least("lowest", -backlog)
    return 2 * F.col("group") + is_idle.cast("bigint")


def _bisect_groups(
    assignments: DataFrame, blocks: DataFrame, bit: int, frame_bits: int
) -> DataFrame:
    """Split groups on one rank bit and assign each ``(group, slot)`` to the half that fills it.

    Slots are partitioned into frames, and each frame's backlog is derived from the totals of
    earlier frames, so a large group is distributed across all tasks.
    """
    releases = (
        blocks.where(F.getbit("rank", F.lit(bit)) == 0)
        .groupBy(F.shiftright("rank", bit + 1), "release")
        .count()
    )
    steps = assignments.withColumn("step", F.lit(-1)).union(releases)
    events = _with_balance(steps.withColumn("frame", F.shiftright("slot", frame_bits)))
    prior_frames = _preceding_rows(Window.partitionBy("group").orderBy("frame"))
    min_balance = F.least(
        F.min(F.col("opening") + F.col("low")).over(prior_frames), F.lit(0)
    )
    backlogs = (
        events.groupBy("frame", "group")
        .agg(F.sum("step").alias("total"), F.min("balance").alias("low"))
        .withColumn("opening", F.zeroifnull(F.sum("total").over(prior_frames)))
        .select("frame", "group", (F.col("opening") - min_balance).alias("waiting"))
    )
    return (
        events.where(F.col("step") < 0)
        .join(backlogs, ["frame", "group"])
        .select(_assign_slot_half(F.col("waiting")).alias("group"), "slot")
    )


def _resolve_groups(assignments: DataFrame, blocks: DataFrame, bits: int) -> DataFrame:
    """Bisect groups of ``2 ** bits`` blocks down to single blocks.

    Each group is treated as one frame, so it is shuffled only once.
    """
    group = F.shiftright("rank", bits).alias("group")
    releases = blocks.select(
        "lane", "block", "rank", group, F.col("release").alias("slot")
    )
    events = (
        assignments.unionByName(releases, allowMissingColumns=True)
        .withColumn("frame", F.col("group"))
        .repartition(shuffle_partitions(assignments.sparkSession), "frame")
    )
    is_slot = F.col("rank").isNull()
    for bit in reversed(range(bits)):
        step = F.when(is_slot, -1).otherwise(1 - F.getbit("rank", F.lit(bit)))
        child_group = F.when(is_slot, _assign_slot_half(F.lit(0))).otherwise(
            F.shiftright("rank", bit)
        )
        events = _with_balance(events.withColumn("step", step)).withColumn(
            "group", child_group
        )
    return (
        events.groupBy("frame", "group")
        .agg(F.max("lane"), F.max("block"), F.max(F.when(is_slot, F.col("slot"))))
        .drop("frame", "group")
        .toDF("lane", "block", "slot")
        .where(F.col("slot").isNotNull())
    )


def pfair_order(
    spark: SparkSession,
    parts: DataFrame | Sequence[int],
    slots: int,
    frame_slots: int = FRAME_SLOTS,
) -> DataFrame:
    """Return ``(lane, block, slot)`` for the first ``slots`` slots, in proportion to ``parts``.

    ``parts`` is a DataFrame of ``(lane, parts)`` or a list of weights indexed by lane. Ties go to
    the lowest lane. ``frame_slots`` only affects partitioning. It is rounded up to a power of two
    large enough that the number of frames does not exceed the slots per frame. The result is
    materialized.
    """
    if not isinstance(parts, DataFrame):
        exploded = F.posexplode(F.lit(list(parts)).cast("array<bigint>")).alias(
            "lane", "parts"
        )
        parts = spark.range(1, numPartitions=1).select(exploded)
    frame_bits = max((frame_slots - 1).bit_length(), (slots.bit_length() + 1) // 2)
    blocks = _rank_blocks(parts.select("lane", "parts"), slots, 1 << frame_bits)
    rank_bits = max(blocks.count() - 1, 0).bit_length()
    assignments = spark.range(slots).select(
        F.lit(0).alias("group"), F.col("id").alias("slot")
    )
    for bit in reversed(range(frame_bits, rank_bits)):
        assignments = materialize_and_release(
            _bisect_groups(assignments, blocks, bit, frame_bits), assignments
        )
    schedule = _resolve_groups(assignments, blocks, min(frame_bits, rank_bits))
    return materialize_and_release(
        schedule.where(F.col("lane").isNotNull()), assignments
    )
