"""Day-ahead forecast of hourly ad clicks per area."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div, sum_if
from shoptrail.functions.times import HOUR_MS, SECOND_MS
from shoptrail.models.training import day_start_epoch_seconds
from shoptrail.operators.clicks import count_clicks, read_clicks
from shoptrail.session import materialize

FORECAST_DAY = date(2024, 3, 31)

_HOURS = range(24)
_YESTERDAY_WEIGHT = 1_000_000


def _recency_weight(day_offset: Column) -> Column:
    """Return a non-zero weight inversely proportional to a day's age. Offset -1 is yesterday."""
    return F.ceil(_YESTERDAY_WEIGHT / F.greatest(-day_offset, F.lit(1)))


def _compute_hourly_baseline(history: DataFrame) -> list[float]:
    """Return the recency-weighted median clicks per hour of day, over all days with traffic."""
    day_offset = floor_div(F.col("hour"), 24).alias("day")
    hourly_sums = (
        sum_if(F.pmod("hour", F.lit(24)) == hour, "click_count") for hour in _HOURS
    )
    daily_counts = history.groupBy(day_offset).agg(
        F.array(*hourly_sums).alias("clicks")
    )
    median = F.percentile("col", 0.5, _recency_weight(F.col("day")))
    medians = dict(
        daily_counts.select("day", F.posexplode("clicks"))
        .groupBy("pos")
        .agg(median)
        .collect()
    )
    return [medians.get(hour, 0.0) for hour in _HOURS]


def forecast_hourly_clicks(
    clicks: DataFrame, forecast_day: date = FORECAST_DAY
) -> DataFrame:
    """Return ``forecast`` and ``actual_clicks`` for each area and hour of a UTC day.

    The forecast is the site-wide hourly baseline multiplied by the area's share of traffic. Both
    are recency-weighted and use all clicks that occurred and arrived before ``forecast_day``. The
    baseline uses medians to be robust to one-off promotions.
    """
    start_ms = day_start_epoch_seconds(forecast_day) * SECOND_MS
    hour, is_known = F.col("hour"), F.col("known")
    counts = materialize(
        count_clicks(
            clicks,
            "area",
            floor_div(F.col("click_ms") - start_ms, HOUR_MS).alias("hour"),
            (F.greatest("click_ms", "arrived_ms") < start_ms).alias("known"),
        )
    )
    weighted_clicks = sum_if(
        is_known,
        F.col("click_count").cast("double") * _recency_weight(floor_div(hour, 24)),
    )
    share = weighted_clicks / max(counts.agg(weighted_clicks).first()[0], 1)
    baseline = F.get(
        F.lit(_compute_hourly_baseline(counts.where(is_known))), "hour_of_day"
    )
    actual = F.array(
        *(sum_if(hour == hour_of_day, "click_count") for hour_of_day in _HOURS)
    )
    return (
        counts.groupBy("area")
        .agg(
            F.bool_or(is_known).alias("known"),
            share.alias("share"),
            actual.alias("actual"),
        )
        .where(is_known)
        .select(
            "area",
            "share",
            F.posexplode("actual").alias("hour_of_day", "actual_clicks"),
        )
        .withColumn("forecast", baseline * F.col("share"))
        .drop("share")
    )


def ad_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly ad clicks for each area."""
    return forecast_hourly_clicks(read_clicks(spark, data_dir))
