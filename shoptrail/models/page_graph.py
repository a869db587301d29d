"""Markov chain model of site navigation: conversion probability, removal effect and click depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import sum_if
from shoptrail.operators.actions import read_actions
from shoptrail.operators.graphs import breadth_first_search
from shoptrail.operators.markov import compute_expected_visits
from shoptrail.operators.steps import (
    build_page_transitions,
    build_page_steps,
    get_session_entry_exit_pages,
    count_page_transitions,
)
from shoptrail.params import PURCHASE_FLOW
from shoptrail.session import materialize

HOME_PAGE = PURCHASE_FLOW[0]
GOAL_PAGE = PURCHASE_FLOW[-1]
MIN_LINK_PERCENT = 1


def _build_page_graph(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return transition counts without self-loops, and per-page visit, move and leave counts."""
    counts = materialize(
        count_page_transitions(build_page_transitions(build_page_steps(actions)))
    )
    is_self_loop = F.col("to_page").eqNullSafe(F.col("from_page"))
    pages = counts.groupBy(F.col("from_page").alias("page_id")).agg(
        F.sum("transition_count").alias("visit_count"),
        sum_if(F.col("to_page").isNotNull(), "transition_count").alias("move_count"),
        sum_if(~is_self_loop, "transition_count").alias("leave_count"),
    )
    transitions = counts.where(F.col("to_page") != F.col("from_page"))
    return (
        transitions.join(pages.withColumnRenamed("page_id", "from_page"), "from_page"),
        pages,
    )


def _build_absorbing_chain(goal_page: int, transitions: DataFrame) -> DataFrame:
    """Build a chain absorbing at ``goal_page``. Self-loops only delay absorption and are omitted."""
    return transitions.where(F.col("from_page") != goal_page).select(
        F.col("from_page").alias("source"),
        F.col("to_page").alias("next"),
        (F.col("transition_count") / F.col("leave_count")).alias("probability"),
    )


def compute_goal_probabilities(
    actions: DataFrame, goal_page: int = GOAL_PAGE
) -> DataFrame:
    """Compute the probability of eventually reaching ``goal_page`` from each page."""
    transitions, pages = _build_page_graph(actions)
    target = pages.where(F.col("page_id") == goal_page).select(
        F.col("page_id").alias("target")
    )
    probabilities = compute_expected_visits(
        _build_absorbing_chain(goal_page, transitions), target
    ).withColumnRenamed("start", "page_id")
    return pages.join(probabilities, "page_id", "left").select(
        "page_id",
        "visit_count",
        F.least(F.zeroifnull("visits"), F.lit(1.0)).alias("goal_probability"),
    )


def compute_removal_effects(
    actions: DataFrame, goal_page: int = GOAL_PAGE
) -> DataFrame:
    """Compute the modelled rate of reaching ``goal_page`` with and without each other page.

    Removing a page loses exactly the walks that visit it and would then have reached the goal.
    Both probabilities come from the original chain, so it is not solved again for each page.
    """
    transitions, pages = _build_page_graph(actions)
    targets = pages.select(F.col("page_id").alias("target"))
    visits = compute_expected_visits(
        _build_absorbing_chain(goal_page, transitions), targets
    )
    entries = materialize(
        get_session_entry_exit_pages(actions)
        .groupBy(F.col("entry_page").alias("start"))
        .count()
    )
    entry_probability = F.zeroifnull("count") / F.lit(
        entries.agg(F.sum("count")).first()[0]
    )

    # Hitting probability = expected visits per session / expected visits starting from the page.
    self_visits = sum_if(F.col("start") == F.col("target"), "visits")
    hitting_probabilities = materialize(
        visits.join(entries, "start", "left")
        .groupBy(F.col("target").alias("page_id"))
        .agg(
            (F.sum(entry_probability * F.col("visits")) / self_visits).alias("arrives")
        )
    )
    goal_probabilities = visits.where(F.col("target") == goal_page).select(
        F.col("start").alias("page_id"), "visits"
    )
    base_rate = F.lit(
        hitting_probabilities.agg(
            sum_if(F.col("page_id") == goal_page, "arrives")
        ).first()[0]
    )
    rate_without_page = F.greatest(
        base_rate - F.col("arrives") * F.zeroifnull("visits"), F.lit(0.0)
    )
    return (
        hitting_probabilities.where(F.col("page_id") != goal_page)
        .join(goal_probabilities, "page_id", "left")
        .select(
            "page_id",
            base_rate.alias("base_rate"),
            rate_without_page.alias("rate_without"),
        )
    )


def compute_click_depths(
    actions: DataFrame, home_page: int = HOME_PAGE, min_percent: int = MIN_LINK_PERCENT
) -> DataFrame:
    """Compute the shortest path length from ``home_page`` to each page.

    Only links with at least ``min_percent`` of their source page's transitions are followed.
    """
    transitions, pages = _build_page_graph(actions)
    links = transitions.where(
        F.col("transition_count") * 100 >= F.col("move_count") * min_percent
    )
    reachable = breadth_first_search(
        materialize(links.select("from_page", "to_page").toDF("source", "target")),
        pages.where(F.col("page_id") == home_page).select(
            F.col("page_id").alias("node")
        ),
    )
    depths = reachable.toDF("page_id", "depth", "via_page")
    return pages.select("page_id").join(depths, "page_id", "left")


def page_goal_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's probability of leading to the last page of the purchase flow."""
    return compute_goal_probabilities(read_actions(spark, data_dir))


def page_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelled conversion rate before and after removing each page."""
    return compute_removal_effects(read_actions(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's click depth from the home page."""
    return compute_click_depths(read_actions(spark, data_dir))
