"""Split archived data into slices in arrival order."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import parse_day
from shoptrail.session import scratch_folder
from shoptrail.sources.files import replace_partitions

_ACCURACY_PER_SLICE = 50


def split_by_arrival(messages: DataFrame, num_slices: int) -> list[DataFrame]:
    """Split ad messages by ``arrived_at`` into ``num_slices`` slices of roughly equal size."""
    return _split_into_slices(messages, F.unix_micros("arrived_at"), num_slices)


def split_by_delivery(raw: DataFrame, num_slices: int) -> list[DataFrame]:
    """Split raw actions into slices, keeping each ``action_date`` together. Undated rows go last."""
    return _split_into_slices(
        raw, F.unix_date(parse_day(F.col("action_date"))), num_slices
    )


def _split_into_slices(
    df: DataFrame, sort_key: Column, num_slices: int
) -> list[DataFrame]:
    """Split ``df`` at approximate quantiles of ``sort_key``.

    Rows are written partitioned by slice in one pass, so reading all slices costs one more scan.
    """
    if num_slices == 1:
        return [df]
    keyed = df.withColumn(
        "position", F.coalesce(sort_key.cast("double"), F.lit(math.inf))
    )
    probabilities = [index / num_slices for index in range(1, num_slices)]
    quantiles = keyed.approxQuantile(
        "position", probabilities, 1 / (_ACCURACY_PER_SLICE * num_slices)
    )
    boundaries = sorted(set(quantiles) - {math.inf}) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="position",
        outputCol="slice",
    )
    bucketed = bucketizer.transform(keyed).select(
        *df.columns, F.col("slice").cast("int")
    )
    partitioned = replace_partitions(
        bucketed, scratch_folder(df.sparkSession, "slices"), "slice"
    )
    return [
        partitioned.where(F.col("slice") == index).drop("slice")
        for index in range(num_slices)
    ]
