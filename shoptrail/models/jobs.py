"""Jobs for date-dependent models. Each trains on data from before ``as_of`` and writes its
predictions under ``<work_dir>/predictions``.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.config import JobConfig
from shoptrail.models.forecast import forecast_hourly_clicks
from shoptrail.models.interests import recommend_products
from shoptrail.models.predictions import (
    keyword_categories,
    next_pages,
    order_propensity,
)
from shoptrail.operators.actions import read_actions
from shoptrail.operators.clicks import read_clicks
from shoptrail.sources.files import write_run_output
from shoptrail.sources.schemas import USERS


def _write_predictions(
    config: JobConfig, name: str, predictions: DataFrame
) -> DataFrame:
    return write_run_output(predictions, config.task_folder("predictions", name))


def store_recommendations(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the top ten unseen products for each user with product clicks."""
    predictions = recommend_products(read_actions(spark, config.data_dir), config.as_of)
    return _write_predictions(config, "recommendations", predictions)


def store_order_propensity(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the predicted order probability for each new session."""
    actions = read_actions(spark, config.data_dir)
    users = config.input_table(spark, USERS)
    return _write_predictions(
        config, "order_propensity", order_propensity(actions, users, config.as_of)
    )


def store_keyword_categories(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the predicted category for each newly searched keyword."""
    predictions = keyword_categories(read_actions(spark, config.data_dir), config.as_of)
    return _write_predictions(config, "keyword_categories", predictions)


def store_next_pages(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the predicted and actual next page for each new page transition."""
    predictions = next_pages(read_actions(spark, config.data_dir), config.as_of)
    return _write_predictions(config, "next_pages", predictions)


def store_click_forecast(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write each area's hourly ad click forecast for the ``as_of`` date."""
    predictions = forecast_hourly_clicks(
        read_clicks(spark, config.data_dir), config.as_of
    )
    return _write_predictions(config, "click_forecast", predictions)
