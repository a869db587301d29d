"""Load the raw tables into the catalog, and write typed and compacted copies of the action log."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.functions.names import named, unique_column_name
from shoptrail.functions.numbers import floor_div, sum_if
from shoptrail.operators.actions import (
    FLAG_COLUMNS,
    action_time,
    filter_valid_time,
    parse_actions,
)
from shoptrail.operators.joins import lookup_join, filter_by_values
from shoptrail.session import (
    materialize,
    materialize_and_release,
    task_rows,
    task_count_for_rows,
)
from shoptrail.sources.files import replace_partitions, write_run_output
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS, enforce_schema

WAREHOUSE_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)
UNKNOWN_DAY = "unknown"

# Each day's rows are counted per content hash bucket to detect skew from heavily duplicated rows.
_CONTENT_HASH_BUCKETS = 1_024


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact ``row_count``, ``null_count`` and ``distinct_count`` per table and column."""
    value_counts = [
        df.select(*(F.col(column).cast("string") for column in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy(F.lit(name).alias("table_name"), "column_name", "value")
        .count()
        for name, df in tables.items()
    ]
    # Zero-count placeholder rows keep the columns of an empty table in the report.
    placeholder_rows = [
        F.struct(*(F.lit(value) for value in (name, column, None, 0)))
        for name, df in tables.items()
        for column in df.columns
    ]
    return (
        reduce(
            DataFrame.union,
            [*value_counts, spark.tvf.inline(F.array(*placeholder_rows))],
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(F.col("value").isNull(), "count").alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def load_warehouse(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Overwrite the four catalog tables with the input files, and profile the stored tables.

    All schemas are validated before any table is modified. The action table is partitioned by an
    added ``action_day`` column to allow partition pruning in date-range reports. A preview of each
    stored table is written under ``previews``.
    """
    inputs = {name: config.input_table(spark, name) for name in WAREHOUSE_TABLES}
    database = config.warehouse(spark)
    actions_df = inputs.pop(ACTIONS).withColumn(
        "action_day", action_time().cast("date")
    )
    database.replace(ACTIONS, actions_df, partition_by="action_day")
    for name, df in inputs.items():
        database.replace(name, df)
    for name in WAREHOUSE_TABLES:
        database.preview(name).write.json(
            config.task_folder("previews", name), mode="overwrite"
        )
    stored_tables = {
        name: enforce_schema(database.table(name), name) for name in WAREHOUSE_TABLES
    }
    return profile_columns(spark, stored_tables)


def store_typed_actions(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the typed action log partitioned by day, and quarantine rows without a valid time."""
    raw_df = config.input_table(spark, ACTIONS)
    write_run_output(
        raw_df.where(action_time().isNull()),
        config.task_folder("quarantine", "actions"),
    )
    actions_df = filter_valid_time(parse_actions(raw_df)).drop(*FLAG_COLUMNS.values())
    return replace_partitions(actions_df, config.folder("typed_actions"), "action_day")


def _deduplicate_and_partition_by_day(
    df: DataFrame, row_hash: Column, daily_counts_df: DataFrame
) -> DataFrame:
    """Deduplicate rows and repartition them for a day-partitioned write in a single shuffle.

    Days get consecutive ranges of row offsets, which are split evenly across tasks. ``row_hash``
    determines a row's offset within its day, so duplicates land in the same partition.
    """
    size_col, end_col, task_col = (
        unique_column_name(df, name) for name in ("size", "end", "task")
    )
    total_rows = daily_counts_df.agg(F.zeroifnull(F.sum("rows_in"))).first()[0]
    task_count = task_count_for_rows(df.sparkSession, total_rows)
    cumulative_rows = F.sum("rows_in").over(Window.orderBy("day_label"))
    day_ranges_df = daily_counts_df.select(
        "day_label", "rows_in", cumulative_rows
    ).toDF("day_label", size_col, end_col)
    row_offset = F.col(end_col) - 1 - F.pmod(row_hash, F.col(size_col))
    assigned_df = lookup_join(df, day_ranges_df, "day_label", "left").withColumn(
        task_col, floor_div(row_offset, total_rows // task_count + 1).cast("int")
    )
    return (
        assigned_df.drop(size_col, end_col)
        .repartitionById(task_count, task_col)
        .distinct()
        .drop(task_col)
    )


def compact_actions(raw_df: DataFrame, folder: str) -> DataFrame:
    """Write deduplicated rows partitioned by event day, and return row counts for each input day.

    Rows are shuffled once. Only hash buckets large enough to overload a task are deduplicated
    beforehand.
    """
    event_day = F.when(action_time().isNotNull(), F.substring("action_time", 1, 10))
    labelled_df = raw_df.withColumn("day_label", event_day.otherwise(UNKNOWN_DAY))
    row_hash = F.xxhash64(*map(named, labelled_df.drop("day_label").columns))
    bucket = F.pmod(row_hash, F.lit(_CONTENT_HASH_BUCKETS))
    bucket_counts_df = materialize(
        labelled_df.groupBy("day_label", bucket.alias("slot")).count()
    )
    skewed_buckets_df = (
        bucket_counts_df.where(F.col("count") > task_rows(raw_df.sparkSession))
        .select("slot")
        .distinct()
    )
    is_skewed = bucket.isin([row.slot for row in skewed_buckets_df.collect()])
    input_counts_df = materialize_and_release(
        bucket_counts_df.groupBy("day_label").agg(F.sum("count").alias("rows_in")),
        bucket_counts_df,
    )
    pre_deduplicated_df = labelled_df.where(~is_skewed).union(
        labelled_df.where(is_skewed).distinct()
    )
    deduplicated_df = _deduplicate_and_partition_by_day(
        pre_deduplicated_df, row_hash, input_counts_df
    )
    stored_df = replace_partitions(
        deduplicated_df, folder, "day_label", rebalance=False
    )
    has_date_mismatch = ~F.col("action_date").eqNullSafe(F.col("day_label"))
    output_counts_df = (
        filter_by_values(stored_df, input_counts_df.select("day_label"))
        .groupBy("day_label")
        .agg(
            F.count("*").alias("rows_out"),
            F.count_if(has_date_mismatch).alias("refiled_rows"),
        )
    )
    return input_counts_df.join(output_counts_df, "day_label")


def compact_action_log(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write a deduplicated action log. A rerun overwrites the day partitions it covers."""
    return compact_actions(
        config.input_table(spark, ACTIONS), config.folder("compacted_actions")
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input files into a new catalog database and profile every stored column."""
    return load_warehouse(spark, JobConfig.standalone(spark, data_dir))


def typed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, classified action log partitioned by day, and return the stored table."""
    return store_typed_actions(spark, JobConfig.standalone(spark, data_dir))


def action_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the action log and return input, output and date-mismatch row counts per day."""
    return compact_action_log(spark, JobConfig.standalone(spark, data_dir))
