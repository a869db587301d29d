"""Bot detection: abuse scores for users and anomaly scores for sessions."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import DAY_MS, HOUR_MS
from shoptrail.models.training import with_predicted_probability
from shoptrail.operators.actions import (
    SEARCH,
    filter_session_actions,
    is_kind,
    action_count_aggs,
    read_actions,
)
from shoptrail.operators.clicks import read_clicks
from shoptrail.operators.steps import action_second
from shoptrail.plans.abuse import compute_abuse_signals
from shoptrail.session import materialize
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import BLOCKED_USERS

NUM_FOLDS = 3
INLIER_FRACTION = 0.99

_NIGHT_END_MS = 6 * HOUR_MS

# Added to every variance to avoid dividing by zero when a feature is constant across inliers.
_VARIANCE_FLOOR = 1e-3


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user click behaviour features. No feature is derived from the user id."""
    hour = floor_div(F.col("click_ms"), HOUR_MS).alias("hour")
    is_night = F.pmod(F.col("hour") * HOUR_MS, F.lit(DAY_MS)) < _NIGHT_END_MS
    user_stats = (
        clicks.groupBy("user_id", hour, "ad_id", "city")
        .count()
        .groupBy("user_id")
        .agg(
            F.count_distinct("hour").alias("hours"),
            F.count_distinct("ad_id").alias("ads"),
            F.count_distinct("city").alias("cities"),
            F.sum(F.when(is_night, F.col("count")).otherwise(0)).alias("night_clicks"),
            (F.max("hour") - F.min("hour")).alias("span_hours"),
        )
    )
    count_cols = (
        "top_ad_clicks",
        "peak_minute_clicks",
        "hours",
        "ads",
        "cities",
        "night_clicks",
    )
    ratios = {
        f"{name}_per_click": F.col(name) / F.col("click_count") for name in count_cols
    }
    return compute_abuse_signals(clicks).join(user_stats, "user_id").withColumns(ratios)


def compute_abuse_scores(
    clicks: DataFrame, blocked_users: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Score from 0 to 1 how closely each user's click behaviour resembles ``blocked_users``.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the others, so a
    user's own label never leaks into their score.
    """
    features = build_click_features(clicks)
    feature_cols = [name for name in features.columns if name != "user_id"]
    users = materialize(
        features.join(
            blocked_users.withColumn("listed", F.lit(True)), "user_id", "left"
        )
        .fillna({"listed": False})
        .withColumn("fold", F.pmod(F.xxhash64(*feature_cols), F.lit(num_folds)))
    )
    scored_folds = [
        with_predicted_probability(
            users.where(is_holdout),
            users.where(~is_holdout),
            feature_cols,
            "listed",
            "abuse_score",
        )
        for is_holdout in (F.col("fold") == fold for fold in range(num_folds))
    ]
    return reduce(DataFrame.union, scored_folds).select(
        "user_id", "click_count", "listed", "abuse_score"
    )


def build_session_features(actions: DataFrame) -> DataFrame:
    """Return each session's ``step_count`` and a ``traits`` struct of similarly scaled features."""
    step_count = F.col("step_count")
    duration = F.col("duration")
    features = {
        "length": F.log(step_count),
        "duration": F.log1p(duration),
        "pace": F.log1p(duration / step_count),
        "page_variety": F.col("pages") / step_count,
        "product_variety": F.col("products") / step_count,
        "category_variety": F.log1p("categories"),
        "user_changes": F.log("users"),
        "city_changes": F.log("cities"),
        "searching": F.col("searches") / step_count,
        "ordering": F.log1p("order_count"),
        "paying": F.log1p("pay_count"),
    }
    distinct_count_cols = {
        "pages": "page_id",
        "products": "click_product_id",
        "categories": "click_category_id",
        "users": "user_id",
        "cities": "city_id",
    }
    return (
        filter_session_actions(actions)
        .select("*", action_second())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("step_count"),
            (F.max("second") - F.min("second")).alias("duration"),
            F.count_if(is_kind(SEARCH)).alias("searches"),
            *action_count_aggs(),
            *(
                F.count_distinct(column).alias(name)
                for name, column in distinct_count_cols.items()
            ),
        )
        .select(
            "session_id",
            "step_count",
            F.struct(*(value.alias(name) for name, value in features.items())).alias(
                "traits"
            ),
        )
    )


def _whiten_features(baseline: DataFrame, feature_names: list[str]) -> Column:
    """Apply ZCA whitening to the features, using the mean and covariance of ``baseline``."""
    product_exprs = [
        f"avg(traits.{a} * traits.{b})" for a in feature_names for b in feature_names
    ]
    moments = baseline.selectExpr(
        *(f"avg(traits.{name})" for name in feature_names), *product_exprs
    ).first()
    values = np.array([value or 0.0 for value in moments])
    mean = values[: len(feature_names)]
    covariance = values[len(feature_names) :].reshape(
        len(feature_names), -1
    ) - np.outer(mean, mean)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    # The symmetric inverse square root keeps whitened features closest to the original features.
    zca_matrix = (
        eigenvectors @ np.diag((eigenvalues + _VARIANCE_FLOOR) ** -0.5) @ eigenvectors.T
    )
    centred = [
        F.col("traits")[name] - float(mu) for name, mu in zip(feature_names, mean)
    ]
    return F.array(
        *(
            sum(c * float(weight) for c, weight in zip(centred, row))
            for row in zca_matrix
        )
    )


def compute_anomaly_scores(
    actions: DataFrame, inlier_fraction: float = INLIER_FRACTION
) -> DataFrame:
    """Return each session's Mahalanobis distance and the feature that contributes most to it.

    The baseline is fitted on all sessions, then refitted without the outliers from the first fit,
    so that bots do not inflate the covariance used to score them.
    """
    sessions = materialize(build_session_features(actions))
    feature_names = sessions.schema["traits"].dataType.names
    distance = F.sqrt(F.aggregate("squares", F.lit(0.0), lambda acc, x: acc + x))

    def score_sessions(baseline: DataFrame) -> DataFrame:
        squares = F.transform(
            _whiten_features(baseline, feature_names), lambda x: x * x
        )
        return sessions.withColumn("squares", squares).withColumn(
            "anomaly_score", distance
        )

    initial_scores = score_sessions(sessions)
    cutoff = initial_scores.agg(
        F.percentile_approx("anomaly_score", inlier_fraction)
    ).first()[0]
    top_feature_position = F.array_position("squares", F.array_max("squares")).cast(
        "int"
    )
    return score_sessions(
        initial_scores.where(F.col("anomaly_score") <= F.lit(cutoff))
    ).select(
        "session_id",
        "step_count",
        "anomaly_score",
        F.element_at(F.lit(feature_names), top_feature_position).alias("main_trait"),
    )


def click_abuse_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user with clicks by their similarity to blocked users."""
    return compute_abuse_scores(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLOCKED_USERS)
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session to detect new kinds of bots."""
    return compute_anomaly_scores(read_actions(spark, data_dir))
