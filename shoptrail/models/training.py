"""Shared training utilities: the time-based train/holdout split and a binary classifier."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY_SECONDS
from shoptrail.session import partition_count_for_rows

# The named queries train on data before this date and are evaluated on the rest.
HOLDOUT_START_DATE = date(2024, 3, 25)

_RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 6,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "sqrt",
    "seed": 0,
}


def day_start_epoch_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY_SECONDS


def with_predicted_probability(
    df: DataFrame,
    training: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Train a random forest and add ``output_col``, the probability that ``label_col`` is true.

    If the training data has fewer than two classes, no model is fitted and every row gets the
    base rate. ``training`` is read several times.
    """
    label = F.col(label_col).cast("double")
    base_rate, row_count = training.agg(
        F.zeroifnull(F.avg(label)), F.count("*")
    ).first()
    if base_rate in (0.0, 1.0):
        return df.withColumn(output_col, F.lit(base_rate))
    feature_vector = _feature_vector(feature_cols)
    # The forest samples rows by position, so partition and sort by value for reproducibility.
    examples = (
        training.groupBy(*feature_cols, label_col)
        .count()
        .repartition(
            partition_count_for_rows(training.sparkSession, row_count),
            *feature_cols,
            label_col
        )
        .sortWithinPartitions(*feature_cols, label_col)
        .select(feature_vector, label.alias("label"), "count")
    )
    # Regression on 0/1 labels builds the same trees as classification. The classifier's model also
    # references the SparkSession, which Spark 4.1 cannot serialize after it has run an Observation.
    model = RandomForestRegressor(
        **_RANDOM_FOREST_PARAMS, weightCol="count", predictionCol=output_col
    ).fit(examples)
    return model.transform(df.select("*", feature_vector)).select(
        *df.columns, output_col
    )


def _feature_vector(feature_cols: Sequence[str]) -> Column:
    values = (F.zeroifnull(F.col(feature).cast("double")) for feature in feature_cols)
    return array_to_vector(F.array(*values)).alias("features")
