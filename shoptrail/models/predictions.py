"""Visitor behaviour models, each trained before a cutoff date and applied to the holdout period."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.text import normalize_keyword
from shoptrail.functions.times import DAY_SECONDS
from shoptrail.models.training import (
    HOLDOUT_START_DATE,
    day_start_epoch_seconds,
    with_predicted_probability,
)
from shoptrail.operators.actions import (
    CLICK,
    ORDER,
    SEARCH,
    filter_session_actions,
    is_kind,
    read_actions,
)
from shoptrail.operators.dimensions import with_segment
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import max_by_weight
from shoptrail.operators.sequences import explode_range, with_min_after, with_sum_before
from shoptrail.operators.steps import (
    PAGE_ORDER,
    action_second,
    with_chunk,
    build_page_transitions,
    build_page_steps,
    count_page_transitions,
)
from shoptrail.params import PURCHASE_FLOW
from shoptrail.session import materialize
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import USERS

OBSERVATION_WINDOW_SECONDS = 60


def build_early_session_features(
    actions: DataFrame, users: DataFrame, flow: Sequence[int] = PURCHASE_FLOW
) -> DataFrame:
    """Build features from the first minute of each session that has no order in that minute.

    ``ordered`` is the label; all columns after it are features.
    """
    session_actions = filter_session_actions(actions).select("*", action_second())
    second = F.col("second")
    window_end = F.col("start") + OBSERVATION_WINDOW_SECONDS
    sessions = materialize(
        session_actions.groupBy("session_id")
        .agg(
            F.min(second).alias("start"),
            F.min(F.when(is_kind(ORDER), second)).alias("order"),
        )
        .where(F.col("order").isNull() | (F.col("order") >= window_end))
        .select("session_id", "start", F.col("order").isNotNull().alias("ordered"))
    )
    session_features = (
        lookup_join(session_actions, sessions, "session_id")
        .where(second < window_end)
        .groupBy(*sessions.columns)
        .agg(
            F.min("user_id").alias("user_id"),
            F.count("*").alias("steps"),
            F.count_if(is_kind(CLICK)).alias("clicks"),
            F.count_if(is_kind(SEARCH)).alias("searches"),
            F.max(second - F.col("start")).alias("last_seen"),
            *(
                F.count_if(F.col("page_id") == page).alias(f"on_flow_page_{position}")
                for position, page in enumerate(flow, start=1)
            ),
        )
    )
    return with_segment(session_features, users).select(
        *(name for name in session_features.columns if name != "user_id"),
        "age_band",
        (F.col("gender") == "f").alias("female"),
        F.pmod("start", F.lit(DAY_SECONDS)).alias("time_of_day"),
    )


def order_propensity(
    actions: DataFrame, users: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the ``probability`` that each holdout session orders after its first minute."""
    sessions = materialize(build_early_session_features(actions, users))
    feature_cols = sessions.columns[sessions.columns.index("ordered") + 1 :]
    is_holdout = F.col("start") >= day_start_epoch_seconds(holdout_start)
    scored = with_predicted_probability(
        sessions.where(is_holdout),
        sessions.where(~is_holdout),
        feature_cols,
        "ordered",
        "probability",
    )
    return scored.select("session_id", "ordered", "probability")


def label_searches(actions: DataFrame) -> DataFrame:
    """Return ``(keyword, second, label, searches)``, labelled with the next clicked category."""
    is_search = F.col("as_search")
    keyword = F.col("keyword")
    # A row can be both a search and a click. Within a second, clicks sort before searches.
    events = materialize(
        filter_session_actions(actions)
        .withColumn("keyword", normalize_keyword("search_keyword"))
        .select("*", action_second())
        .withColumn("as_search", F.explode(F.lit([False, True])))
        .where(F.when(is_search, keyword.isNotNull()).otherwise(is_kind(CLICK)))
        .groupBy(
            "session_id",
            "second",
            is_search,
            F.when(is_search, keyword).alias("keyword"),
        )
        .agg(
            F.count("*").alias("searches"), F.min("click_category_id").alias("category")
        )
    )
    click = F.when(~is_search, F.struct("second", "category"))
    return (
        with_min_after(
            with_chunk(events), "session_id", ["second", "as_search"], "next", click
        )
        .where(is_search & F.col("next").isNotNull())
        .select("keyword", "second", F.col("next.category").alias("label"), "searches")
    )


def _weighted_mode(counts: DataFrame, value_col: str, weight_col: str) -> Column:
    """Return the value with the highest total weight as a literal; null if there are no rows."""
    totals = counts.groupBy(value_col).agg(F.sum(weight_col).alias(weight_col))
    return F.lit(totals.agg(max_by_weight(value_col, weight_col)).first()[0])


def keyword_categories(
    actions: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the next clicked category for each keyword searched in the holdout period.

    A keyword seen in training gets its most frequent category. An unseen keyword uses a weighted
    vote over its words' category distributions, falling back to the most frequent category overall.
    """
    is_holdout = (F.col("second") >= day_start_epoch_seconds(holdout_start)).alias(
        "held_out"
    )
    counts = materialize(
        label_searches(actions)
        .groupBy("keyword", "label", is_holdout)
        .agg(F.sum("searches").alias("searches"))
    )
    training = counts.where(~F.col("held_out"))
    holdout = (
        counts.where("held_out")
        .groupBy("keyword")
        .agg(F.sum("searches").alias("search_count"))
    )
    keyword_predictions = training.groupBy("keyword").agg(
        max_by_weight("label", "searches").alias("by_keyword")
    )
    prediction = F.coalesce(
        "by_keyword", "by_words", _weighted_mode(training, "label", "searches")
    )
    return (
        holdout.join(keyword_predictions, "keyword", "left")
        .join(_predict_by_word_votes(holdout, training), "keyword", "left")
        .select("keyword", "search_count", prediction.alias("predicted_category_id"))
    )


def _predict_by_word_votes(keywords: DataFrame, training: DataFrame) -> DataFrame:
    word = F.explode(F.array_distinct(F.split("keyword", " "))).alias("word")
    counts = (
        training.select(word, "label", "searches")
        .groupBy("word", "label")
        .agg(F.sum("searches").alias("searches"))
    )
    totals = counts.groupBy("word").agg(F.sum("searches").alias("total"))
    vote = (F.col("searches") / (F.col("total") + 1)).alias("vote")
    votes = materialize(counts.join(totals, "word").select("word", "label", vote))
    return (
        lookup_join(keywords.select("keyword", word), votes, "word")
        .groupBy("keyword", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("keyword")
        .agg(max_by_weight("label", "votes").alias("by_words"))
    )


def next_pages(
    actions: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the destination of each page transition that ends in the holdout period.

    The model is a first-order Markov chain; a page with no outgoing transitions in training falls
    back to the most frequent destination.
    """
    steps = materialize(
        with_sum_before(
            build_page_steps(actions),
            "session_id",
            PAGE_ORDER,
            "before",
            F.col("copies"),
        )
    )
    transitions = materialize(
        build_page_transitions(steps).select(
            "session_id",
            (F.col("before") + F.col("first_copy")).alias("first_step"),
            "from_page",
            "to_page",
            "moves",
            (F.col("to_second") >= day_start_epoch_seconds(holdout_start)).alias(
                "held_out"
            ),
        )
    )
    training = count_page_transitions(transitions.where(~F.col("held_out")))
    count_col = "transition_count"
    top_destinations = training.groupBy("from_page").agg(
        max_by_weight("to_page", count_col).alias("likeliest")
    )
    prediction = F.coalesce(
        "likeliest", _weighted_mode(training, "to_page", count_col), "from_page"
    )
    holdout = lookup_join(
        transitions.where("held_out"), top_destinations, "from_page", "left"
    )
    return explode_range(holdout, F.col("moves"), "move").select(
        "session_id",
        (F.col("first_step") + F.col("move") - 1).alias("step"),
        "from_page",
        "to_page",
        prediction.alias("predicted_page"),
    )


def session_order_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout session's order probability, predicted from its first minute."""
    return order_propensity(
        read_actions(spark, data_dir), read_table(spark, data_dir, USERS)
    )


def keyword_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted category for each keyword searched in the holdout period."""
    return keyword_categories(read_actions(spark, data_dir))


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted next page for each step in the holdout period, for prefetching."""
    return next_pages(read_actions(spark, data_dir))
