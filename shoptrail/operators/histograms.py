"""Exact histogram-based statistics for low-cardinality durations in whole seconds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import ceil_div


def compute_duration_stats(
    df: DataFrame, key: str, weight_col: str, count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the count, mean, median and 90th percentile of ``seconds`` per key.

    ``weight_col`` holds each row's frequency. Rows are first aggregated into a histogram, so the
    work per key is bounded by the value range rather than the row count. ``extra_aggs`` are
    additional aggregates over the histogram's ``seconds`` and ``weight`` columns.
    """

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("so_far") >= ceil_div(F.col(count_col) * percent, 100)
        return F.min(F.when(reaches_rank, F.col("seconds")))

    key_window = Window.partitionBy(key)
    return (
        df.groupBy(key, "seconds")
        .agg(F.sum(weight_col).alias("weight"))
        .withColumn("so_far", F.sum("weight").over(key_window.orderBy("seconds")))
        .withColumn(count_col, F.sum("weight").over(key_window))
        .groupBy(key, count_col)
        .agg(
            (F.sum(F.col("seconds") * F.col("weight")) / F.sum("weight")).alias(
                "mean_seconds"
            ),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
            *extra_aggs,
        )
    )
