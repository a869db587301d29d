"""Top-N and ranking operators. Sort orders must have no ties for results to be deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.session import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark limits every group to ``n`` rows per task before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def global_rank(
    df: DataFrame, order_by: SortOrder, output_col: str = "rank"
) -> DataFrame:
    """Assign 1-based global row numbers without a single-partition sort.

    Rows are range-partitioned, sorted locally, and offset by the row count of earlier partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which bounds both the window and the broadcast.
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_row").alias("last_row"))
        .select(
            "_range",
            (F.sum("size").over(Window.orderBy("_range")) - F.col("last_row")).alias(
                "_shift"
            ),
        )
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def max_by_weight(value_col: str, weight: Column | str) -> Column:
    """Aggregate to the non-null value with the highest ``weight``; ties go to the smaller value."""
    sort_key = F.struct(
        F.negative(weight).alias("lack"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def collect_in_order(order_col: str, *fields: str) -> Column:
    """Collect ``fields`` structs into an array sorted by ``order_col``. For bounded groups only."""
    entry = F.struct(
        F.col(order_col).alias("position"), F.struct(*fields).alias("fields")
    )
    return F.sort_array(F.collect_list(entry))["fields"]
