"""Skew-resistant window operations that avoid sorting all rows of a key in one task.

A plain window by session or user sends all rows of a crawler or a guest account to one task.
Here the caller adds a ``chunk`` column that is non-decreasing in the sort order, such as an hourly
bucket. Windows are computed within each chunk, and only a few rows per chunk are combined per key.

The running aggregates and ``sessionize_buckets`` read their input twice; materialize it if costly.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div, floor_to

CHUNK = "chunk"

_RANGE_SPLIT_SIZE = 100_000


def with_lead_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    fields: Sequence[str],
    max_offset: int = 1,
    chunked: bool = True,
) -> DataFrame:
    """Add structs ``next_1`` to ``next_<max_offset>`` with the ``fields`` of the key's next rows.

    A struct is null past the key's last row. ``order_by`` must be unique within a key. If every
    key is known to fit in one task, ``chunked`` can be disabled, which also allows duplicate rows.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        offsets = range(1, max_offset + 1)
        return {f"next_{n}": F.lead(F.struct(*fields), n).over(window) for n in offsets}

    key_window = Window.partitionBy(key).orderBy(*order_by)
    if not chunked:
        return df.withColumns(build_lead_columns(key_window))
    chunk_window = Window.partitionBy(key, CHUNK).orderBy(*order_by)
    chunk_leads = df.withColumns(
        {
            **build_lead_columns(chunk_window),
            "_head": F.row_number().over(chunk_window) <= max_offset,
        }
    ).withColumn("_tail", F.col(f"next_{max_offset}").isNull())
    boundary_rows = chunk_leads.where(F.col("_head") | F.col("_tail"))
    tail_rows = boundary_rows.withColumns(build_lead_columns(key_window)).where("_tail")
    return (
        chunk_leads.where(~F.col("_tail")).unionByName(tail_rows).drop("_head", "_tail")
    )


def with_sum_before(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the key's preceding rows, 0 for the first."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _with_aggregate_before(
        df, key, order_by, output_col, F.sum, value, null_safe_add
    )


def with_max_before(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` over the key's preceding rows, or null if none.

    This is an as-of join if ``value`` is a struct starting with the time, and null on other rows.
    """
    return _with_aggregate_before(
        df, key, order_by, output_col, F.max, value, F.greatest
    )


def with_min_after(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str, value: Column
) -> DataFrame:
    """Add ``output_col``: the minimum ``value`` over the key's following rows, or null if none."""
    # Reversing the order takes one pass, whereas a frame of following rows is recomputed per row.
    negated_chunk = {CHUNK: -F.col(CHUNK)}
    desc_order = [F.desc(column) for column in order_by]
    reversed_df = df.withColumns(negated_chunk)
    result = _with_aggregate_before(
        reversed_df, key, desc_order, output_col, F.min, value, F.least
    )
    return result.withColumns(negated_chunk)


def _with_aggregate_before(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_col: str,
    aggregate: Callable[[str], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def agg_preceding(window: WindowSpec) -> Column:
        return aggregate(output_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    with_value = df.withColumn(output_col, value)
    prior_chunk_aggs = (
        with_value.groupBy(key, CHUNK)
        .agg(aggregate(output_col).alias(output_col))
        .select(
            key,
            CHUNK,
            agg_preceding(Window.partitionBy(key).orderBy(CHUNK)).alias("_carried"),
        )
    )
    return (
        with_value.withColumn(
            output_col, agg_preceding(Window.partitionBy(key, CHUNK).orderBy(*order_by))
        )
        .join(prior_chunk_aggs, [key, CHUNK])
        .select(
            *df.columns, combine(F.col(output_col), F.col("_carried")).alias(output_col)
        )
    )


def with_lookback(df: DataFrame, time_col: str, width: int, lookback: int) -> DataFrame:
    """Bucket ``time_col`` into chunks of ``width``, each overlapping the previous by ``lookback``.

    Rows replicated from the previous chunk have ``own`` set to false. A window over one chunk then
    covers the full ``lookback`` of each of its own rows.
    """
    if lookback > width:
        raise ValueError("the lookback may not exceed the width of a chunk")
    own_chunk = floor_to(F.col(time_col), width)
    last_chunk = floor_to(F.col(time_col) + lookback, width)
    chunks = F.explode(F.sequence(own_chunk, last_chunk, F.lit(width)))
    return df.withColumn(CHUNK, chunks).withColumn("own", F.col(CHUNK) == own_chunk)


def aggregate_activity_buckets(
    df: DataFrame, key: str, time: Column, gap: int, tag_col: str
) -> DataFrame:
    """Aggregate rows per key, tag and ``gap``-wide time bucket, so no bucket spans two sessions.

    This is a plain aggregation, so a stream can update it however late the data arrives.
    """
    return df.groupBy(key, floor_div(time, gap).alias("cell"), tag_col).agg(
        F.min(time).alias("first"),
        F.max(time).alias("last"),
        F.count("*").alias("row_count"),
    )


def sessionize_buckets(
    buckets: DataFrame, key: str, gap: int, tag_col: str
) -> DataFrame:
    """Sessionize ``aggregate_activity_buckets`` output, splitting when inactivity exceeds ``gap``.

    Returns one row per key and ``spell`` (the 1-based session number) with its ``first`` and
    ``last`` time, ``row_count`` and ``tag_count``, the number of distinct non-null tags.
    """
    key_window = Window.partitionBy(key).orderBy("cell")
    exceeds_gap = F.col("first") - F.lag("last").over(key_window) > gap
    session_numbers = (
        buckets.groupBy(key, "cell")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", F.coalesce(exceeds_gap, F.lit(True)))
        .select(key, "cell", F.count_if("opens").over(key_window).alias("spell"))
    )
    return (
        buckets.join(session_numbers, [key, "cell"])
        .groupBy(key, "spell")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.count_distinct(tag_col).alias("tag_count"),
        )
    )


def explode_range(df: DataFrame, size: Column, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``size``, splitting long ranges over tasks."""
    starts = F.explode(F.sequence(F.lit(1), size, F.lit(_RANGE_SPLIT_SIZE)))
    splits = df.where(size > 0).withColumn("_start", starts)
    indices = F.explode(
        F.sequence("_start", F.least(F.col("_start") + _RANGE_SPLIT_SIZE - 1, size))
    )
    return (
        splits.repartition(*splits.columns)
        .withColumn(output_col, indices)
        .drop("_start")
    )
