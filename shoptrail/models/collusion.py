"""Detection of coordinated accounts and sessions: click rings and scripted replays."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import HOUR_SECONDS, SECOND_MS
from shoptrail.operators.actions import has_session, read_actions
from shoptrail.operators.clicks import read_clicks
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.pairs import (
    join_within_groups,
    find_overlapping_pairs,
    get_shared_memberships,
    find_similar_pairs,
)
from shoptrail.operators.ranking import max_by_weight
from shoptrail.operators.sequences import CHUNK, with_lead_rows
from shoptrail.operators.steps import filter_product_clicks
from shoptrail.session import materialize

MIN_SHARED_SLOTS = 3
HOT_SLOT_USERS = 32

MIN_REPLAY_PRODUCTS = 8
MIN_REPLAY_PERCENT = 80


def detect_click_rings(
    clicks: DataFrame, min_slots: int = MIN_SHARED_SLOTS, crowded: int = HOT_SLOT_USERS
) -> DataFrame:
    """Find connected components of users, linking those who share at least ``min_slots`` slots.

    A slot is a combination of ad, area, city and second. Large rings create hot slots (more than
    ``crowded`` users), where enumerating all links would be quadratic. These rings are first
    connected by a linear number of guaranteed links, so the exact search only needs to find links
    that lead outside those components.
    """
    second = floor_div(F.col("click_ms"), SECOND_MS).alias("second")
    slot = F.struct(second, "ad_id", "area", "city").alias("group")
    memberships = clicks.select(F.col("user_id").alias("item"), slot).distinct()
    shared_memberships = get_shared_memberships(memberships).withColumn(
        "weight", F.lit(1)
    )
    links = shared_memberships.select("item", "item").limit(0)
    hot_memberships = shared_memberships.where(F.col("group_size") > crowded)
    if not hot_memberships.isEmpty():
        links = materialize(
            connected_components(_find_guaranteed_links(hot_memberships, min_slots))
        )
        shared_memberships = _mark_majority_components(shared_memberships, links)
    links = links.union(
        find_overlapping_pairs(shared_memberships, min_slots).drop("overlap")
    )
    rings = connected_components(links.toDF("source", "target")).toDF(
        "user_id", "ring_id"
    )
    ring_sizes = rings.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return lookup_join(rings, ring_sizes, "ring_id")


def _find_guaranteed_links(memberships: DataFrame, min_slots: int) -> DataFrame:
    """Link users who share a combination of ``min_slots`` slots to the smallest id among them.

    Combinations are drawn from a small window of each user's consecutive slots, which keeps the
    cost linear.
    """
    lookahead = min_slots + 1
    lead_cols = [f"next_{offset}.group" for offset in range(1, lookahead + 1)]
    slot_combinations = (
        F.array("group", *cols) for cols in combinations(lead_cols, min_slots - 1)
    )
    slots = memberships.withColumn(
        CHUNK, floor_div(F.col("group.second"), HOUR_SECONDS)
    )
    user_combinations = materialize(
        with_lead_rows(slots, "item", ["group"], ["group"], lookahead)
        .select(
            F.col("item").alias("source"),
            F.explode(F.array(*slot_combinations)).alias("slots"),
        )
        .where(F.element_at("slots", -1).isNotNull())
    )
    min_user_ids = materialize(
        user_combinations.groupBy("slots")
        .agg(F.min("source").alias("target"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    return lookup_join(user_combinations, min_user_ids, "slots").select(
        "source", "target"
    )


def _mark_majority_components(
    memberships: DataFrame, components: DataFrame
) -> DataFrame:
    """Add a ``settled`` flag for members of the component with the most users in each slot."""
    labelled = lookup_join(
        memberships, components.withColumnRenamed("node", "item"), "item", "left"
    )
    majority_components = materialize(
        labelled.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(max_by_weight("component", "count").alias("majority"))
    )
    in_majority = F.coalesce(
        F.col("component") == F.col("majority"), F.lit(False)
    ).alias("settled")
    return materialize(
        lookup_join(labelled, majority_components, "group").select(
            *memberships.columns, in_majority
        )
    )


def detect_replayed_sessions(
    actions: DataFrame,
    min_products: int = MIN_REPLAY_PRODUCTS,
    min_percent: int = MIN_REPLAY_PERCENT,
) -> DataFrame:
    """Find all session pairs whose clicked product sets have at least ``min_percent`` similarity.

    Identical product sets are deduplicated by a 128-bit digest before comparison.
    """
    session_products = (
        filter_product_clicks(actions.where(has_session()))
        .select("session_id", F.col("product_id").alias("group"))
        .distinct()
    )
    digest = (F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2))
    sessions = materialize(
        session_products.groupBy("session_id")
        .agg(F.array(*digest).alias("item"), F.count("*").alias("set_size"))
        .where(F.col("set_size") >= min_products)
    )
    product_sets = materialize(
        sessions.groupBy("item", "set_size").agg(
            F.min("session_id").alias("session_id"), F.count("*").alias("sessions")
        )
    )
    memberships = lookup_join(session_products, product_sets, "session_id").select(
        "item", "group", "set_size"
    )
    similar_pairs = find_similar_pairs(materialize(memberships), min_percent)
    identical_pairs = product_sets.where(F.col("sessions") > 1).select(
        "item", "item", "set_size", F.lit(1.0)
    )
    return _expand_to_session_pairs(
        similar_pairs.union(identical_pairs), product_sets, sessions
    )


def _expand_to_session_pairs(
    set_pairs: DataFrame, product_sets: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Expand each matching pair of product sets into the corresponding session pairs."""
    session_counts = product_sets.select("item", "sessions").toDF(
        "item_b", "group_size"
    )
    groups = materialize(
        set_pairs.join(session_counts, "item_b").select(
            F.struct(*set_pairs.columns).alias("group"), "group_size"
        )
    )
    left, right = (
        groups.withColumn("item", F.col("group")[side])
        .join(sessions, "item")
        .select("group", "group_size", F.col("session_id").alias("item"))
        for side in ("item_a", "item_b")
    )
    sets_differ = F.col("a.group.item_a") != F.col("a.group.item_b")
    return (
        join_within_groups(left, right)
        .where(sets_differ | (F.col("a.item") < F.col("b.item")))
        .select(
            F.least("a.item", "b.item").alias("session_a"),
            F.greatest("a.item", "b.item").alias("session_b"),
            F.col("a.group.overlap").alias("shared_products"),
            "a.group.similarity",
        )
    )


def click_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly click the same ad in the same city and second."""
    return detect_click_rings(read_clicks(spark, data_dir))


def replayed_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sessions with near-duplicate sets of clicked products."""
    return detect_replayed_sessions(read_actions(spark, data_dir))
