"""Interleave sources so that every prefix of the mix matches their target weights.

Each source is shuffled and split into blocks, which are assigned to slots by Pfair scheduling, so
no source ever deviates from its target share by a full block. The schedule is computed from the
weights and row counts alone, and the documents themselves are shuffled only once.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.names import unique_column_name
from shoptrail.functions.numbers import ceil_div, floor_div
from shoptrail.llm.frames import with_struct_fields
from shoptrail.llm.pfair import pfair_order
from shoptrail.operators.ranking import global_rank
from shoptrail.session import materialize, shuffle_partitions, materialize_and_release

BLOCK_ROWS = 4

# At this precision, the integer weights and their sum are also exactly representable as doubles.
_WEIGHT_DIGITS = 14


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``(source, weight)`` rows that use small sources in full and downweight large ones.

    A source ``k`` times the mean size, for ``k > 1``, is weighted ``k ** exponent`` times the mean.
    """
    sizes = docs.groupBy("source").agg(
        ceil_div(F.count("*"), block_rows).alias("blocks")
    )
    mean_blocks = sizes.agg(F.avg("blocks")).scalar()
    tempered = F.floor(
        F.col("blocks") * F.pow(F.col("blocks") / mean_blocks, exponent - 1)
    )
    return sizes.select("source", F.least("blocks", tempered).alias("weight"))


def _build_lanes(weights: DataFrame) -> DataFrame:
    """Return each weighted source's ``lane_key`` and its weight quantized to integer ``parts``."""
    weight = F.col("weight").cast("double")
    valid_weights = materialize(
        weights.where((weight > 0) & (weight < float("inf")))
        .groupBy(F.array("source").alias("lane_key"))
        .agg(F.sum(weight).alias("weight"))
    )
    total_weight = valid_weights.agg(F.sum(weight)).first()[0] or 1.0
    resolution = 10.0 ** (math.floor(math.log10(total_weight)) + 1 - _WEIGHT_DIGITS)
    parts = F.greatest(F.rint(weight / resolution).cast("bigint"), F.lit(1))
    return valid_weights.select("lane_key", parts.alias("parts"))


def _compute_quotas(
    lanes: DataFrame, bucket_sizes: DataFrame, block_rows: int
) -> DataFrame:
    """Return ``(lane_key, parts, blocks, lane)`` per weighted source; ``lane`` is zero-based."""
    block_counts = bucket_sizes.groupBy("lane_key").agg(
        ceil_div(F.sum("count"), block_rows).alias("blocks")
    )
    quotas = lanes.join(block_counts, "lane_key", "left").withColumn(
        "blocks", F.zeroifnull("blocks")
    )
    return global_rank(quotas, ["lane_key"], "lane").withColumn(
        "lane", F.col("lane") - 1
    )


def _build_bucket_plans(
    lanes: DataFrame, bucket_sizes: DataFrame, block_rows: int
) -> tuple[DataFrame, int]:
    """Return a ``plan`` per lane and bucket, and the first slot at which a lane is exhausted.

    A plan holds the lane's target ``share``, its row count ``before`` the bucket, and the
    ``slots`` of the blocks that contain the bucket's rows.
    """
    spark = bucket_sizes.sparkSession
    quotas = _compute_quotas(lanes, bucket_sizes, block_rows)
    # A lane is exhausted by the deadline of its first missing block, so no later slot is needed.
    min_deadline_expr = F.min((F.col("blocks") + 1) / F.col("parts"))
    num_lanes, total_parts, min_deadline = quotas.agg(
        F.count("*"), F.sum("parts"), min_deadline_expr
    ).first()
    schedule = pfair_order(
        spark, quotas, math.ceil(min_deadline * total_parts) + 1 if num_lanes else 0
    )
    unfilled_slots = schedule.join(
        quotas.withColumnRenamed("blocks", "block"), ["lane", "block"]
    )
    cutoff_slot = unfilled_slots.agg(F.min("slot")).first()[0] or 0

    running_count = F.sum("count").over(
        Window.partitionBy("lane_key").orderBy("bucket")
    )
    first_row = F.col("before")
    last_row = F.col("before") + F.col("count") - 1
    blocks = F.sequence(
        floor_div(first_row, block_rows), floor_div(last_row, block_rows)
    )
    overflow_slot = cutoff_slot + 1 + F.col("block") * num_lanes + F.col("lane")
    slots = F.sort_array(F.collect_list(F.coalesce("slot", overflow_slot)))
    plans = (
        bucket_sizes.join(quotas, "lane_key")
        .withColumn("before", running_count - F.col("count"))
        .repartition(shuffle_partitions(spark), "lane", "bucket")
        .withColumn("block", F.explode(blocks))
        .join(schedule.where(F.col("slot") < cutoff_slot), ["lane", "block"], "left")
        .groupBy(
            "lane_key",
            "bucket",
            "before",
            (F.col("parts") / total_parts).alias("share"),
        )
        .agg(slots.alias("slots"))
        .select(
            "lane_key", "bucket", F.struct("share", "before", "slots").alias("plan")
        )
    )
    return materialize_and_release(plans, schedule), cutoff_slot


def mix_sources(
    docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS, seed: int = 0
) -> DataFrame:
    """Interleave documents according to the given ``(source, weight)`` targets.

    Each source is shuffled by a hash of ``doc_id`` and split into blocks of ``block_rows``; its
    last block may be shorter. Every row is returned once, with these columns added or replaced:

    - ``target_share``: the fraction of slots allocated to its source;
    - ``block``, ``slot``: its block index within the source, and that block's index in the mix;
    - ``position``: a unique sort key that defines the read order;
    - ``in_mix``: true until the first slot at which a source is exhausted. After that the targets
      cannot be met without repeating documents, and the remaining blocks are ordered round-robin.

    Weights are rounded at the 14th significant digit of their sum, and duplicate entries are
    summed. Every source gets its own blocks and share, regardless of how small its weight is or how
    many sources there are. A null source is treated like any other. Rows whose source has no
    positive, finite weight get nulls and are excluded from the mix. Rows with a duplicate or null
    ``doc_id`` are placed consecutively in arbitrary order. The text is never inspected.
    """
    if block_rows < 1:
        raise ValueError("a block must have a row")
    lanes = _build_lanes(weights)
    lane_col, order_col, bucket_col, plan_col = (
        unique_column_name(docs, base_name)
        for base_name in ("lane", "ticket", "bucket", "plan")
    )
    # Number each lane's rows per hash-range bucket, so a large source is spread over all tasks.
    bucket_bits = (4 * shuffle_partitions(docs.sparkSession)).bit_length()
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    bucket_id = F.shiftright(doc_hash, 64 - bucket_bits)
    bucketed = docs.withColumns(
        {lane_col: F.array("source"), order_col: doc_hash, bucket_col: bucket_id}
    )

    bucket_sizes = materialize(
        bucketed.groupBy(lane_col, bucket_col)
        .count()
        .toDF("lane_key", "bucket", "count")
    )
    plans, cutoff_slot = _build_bucket_plans(lanes, bucket_sizes, block_rows)
    row_in_bucket = F.row_number().over(
        Window.partitionBy(lane_col, bucket_col).orderBy(order_col)
    )
    numbered = bucketed.withColumn(order_col, row_in_bucket - 1).join(
        plans.toDF(lane_col, bucket_col, plan_col), [lane_col, bucket_col], "left"
    )
    bucket_offset = F.col(plan_col)["before"]
    row_idx = bucket_offset + F.col(order_col)
    block = floor_div(row_idx, block_rows)
    slot = F.col(plan_col)["slots"][
        (block - floor_div(bucket_offset, block_rows)).cast("int")
    ]
    placement = F.struct(
        F.col(plan_col)["share"].alias("target_share"),
        block.alias("block"),
        slot.alias("slot"),
        (slot * block_rows + row_idx % block_rows).alias("position"),
        F.coalesce(slot < cutoff_slot, F.lit(False)).alias("in_mix"),
    )
    return with_struct_fields(numbered, placement).drop(
        lane_col, order_col, bucket_col, plan_col
    )
