"""User interest models: category-based segmentation and product recommendations."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.models.training import HOLDOUT_START_DATE
from shoptrail.operators.actions import read_actions
from shoptrail.operators.clicks import count_clicks
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import (
    global_rank,
    max_by_weight,
    top_n,
    top_n_per_group,
)
from shoptrail.operators.sequences import explode_range
from shoptrail.operators.steps import filter_product_clicks
from shoptrail.plans.categories import filter_category_clicks
from shoptrail.session import limit_task_size, materialize, materialize_and_release

NUM_SEGMENTS = 8
NUM_RECOMMENDATIONS = 10

# Pseudo-count for the global popularity prior, measured in products clicked by the user.
GLOBAL_PRIOR_WEIGHT = 40.0

_GLOBAL_CATEGORY = "all"


def cluster_users_by_interest(
    actions: DataFrame, num_segments: int = NUM_SEGMENTS, tolerance: float = 1e-3
) -> DataFrame:
    """Cluster users by k-means on each category's share of their clicks.

    Clusters are initialized from the most common favourite categories, plus one for all other
    users. This makes the result deterministic. The cost (sum of squared distances) never
    increases, and iteration stops once its relative improvement is at most ``tolerance``.
    """
    counts = materialize(
        count_clicks(filter_category_clicks(actions), "user_id", "category_id")
    )
    users = materialize(
        counts.groupBy("user_id").agg(
            F.sum("click_count").alias("clicks"),
            max_by_weight("category_id", "click_count").alias("favourite_category_id"),
            (F.sum(F.col("click_count") ** 2) / F.sum("click_count") ** 2).alias(
                "square"
            ),
        )
    )
    favourite_counts = users.groupBy("favourite_category_id").count()
    seeds = top_n(
        favourite_counts,
        [F.desc("count"), F.asc("favourite_category_id")],
        num_segments - 1,
    )
    assignments = users.join(
        F.broadcast(seeds), "favourite_category_id", "left"
    ).select(
        "user_id",
        "clicks",
        (F.coalesce("rank", F.lit(num_segments)) - 1).alias("segment"),
    )
    total_sum_squares = users.agg(F.zeroifnull(F.sum("square"))).first()[0]
    cost = total_sum_squares
    previous_cost = float("inf")
    to_release = []
    while previous_cost - cost > tolerance * abs(cost):
        centroids = materialize_and_release(
            _compute_centroids(counts, assignments, num_segments), *to_release
        )
        assignments, explained_sum_squares = _assign_nearest_centroids(
            counts, centroids, num_segments
        )
        cost, previous_cost, to_release = (
            total_sum_squares - explained_sum_squares,
            cost,
            [centroids],
        )
    segmented_users = users.drop("square").join(assignments.drop("clicks"), "user_id")
    return segmented_users.withColumnRenamed("clicks", "click_count")


def _compute_centroids(
    counts: DataFrame, assignments: DataFrame, num_segments: int
) -> DataFrame:
    """Return unnormalized centroids as ``mass``: each category's click shares summed by segment."""
    share = F.col("click_count") / F.col("clicks")
    sums = (
        F.sum(F.when(F.col("segment") == s, share).otherwise(0.0))
        for s in range(num_segments)
    )
    per_category = counts.join(assignments, "user_id").groupBy("category_id")
    return per_category.agg(F.array(*sums).alias("mass"))


def _assign_nearest_centroids(
    counts: DataFrame, centroids: DataFrame, num_segments: int
) -> tuple[DataFrame, float]:
    """Return each user's nearest segment and the sum of squares explained by the centroids."""
    share_sums = [F.col("mass")[segment] for segment in range(num_segments)]
    sizes, squared_norms = centroids.agg(
        F.array(*map(F.sum, share_sums)), F.array(*(F.sum(x * x) for x in share_sums))
    ).first()

    def compute_distance(segment: int) -> Column:
        """Return the squared distance to a centroid, minus the user vector's squared norm."""
        if not sizes[segment]:
            return F.lit(float("inf"))
        dot_product = F.sum(share_sums[segment] * F.col("click_count")) / F.sum(
            "click_count"
        )
        return (
            squared_norms[segment] / sizes[segment] ** 2
            - dot_product * 2 / sizes[segment]
        )

    nearest_segment = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    assignments = (
        lookup_join(counts, centroids, "category_id")
        .groupBy("user_id")
        .agg(
            F.sum("click_count").alias("clicks"),
            F.array(*map(compute_distance, range(num_segments))).alias("distances"),
        )
        .select("user_id", "clicks", nearest_segment.alias("segment"))
    )
    return assignments, sum(
        squared_norm / size for squared_norm, size in zip(squared_norms, sizes) if size
    )


def recommend_products(
    actions: DataFrame, as_of: date = HOLDOUT_START_DATE, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the top ``n`` products that each user had not clicked before ``as_of``.

    A user is modelled as choosing a category (``shelf``), either one they have browsed or the
    global category of all products, and then a product by its popularity in that category. Only
    each category's top products therefore need scoring: ``n`` plus the number the user has
    already clicked there.
    """
    spark = actions.sparkSession
    clicks = filter_product_clicks(actions).where(F.col("action_day") < F.lit(as_of))
    interactions = clicks.select("user_id", "product_id", "click_category_id")
    with limit_task_size(spark, actions.count()):
        history = materialize(interactions.distinct())
        seen_products = history.select("user_id", "product_id").distinct()
        product_ranks = _rank_products_by_category(history, seen_products)
        affinities = _compute_category_affinities(seen_products, product_ranks)
    num_candidates = F.least(F.col("count") + n, "shelf_size")
    # Candidates outnumber clicks several times over, so count them first to size the tasks.
    with limit_task_size(
        spark, affinities.agg(F.zeroifnull(F.sum(num_candidates))).first()[0]
    ):
        scores = _score_top_products(affinities, num_candidates, product_ranks)
        unseen_products = scores.join(
            seen_products, ["user_id", "product_id"], "left_anti"
        )
        top_products = top_n_per_group(
            unseen_products, ["user_id"], [F.desc("score"), F.asc("product_id")], n
        )
        recommendations = top_products.select("user_id", "rank", "product_id", "score")
        return materialize_and_release(
            recommendations, history, product_ranks, affinities
        )


def _compute_category_affinities(
    seen_products: DataFrame, product_ranks: DataFrame
) -> DataFrame:
    """Return the clicked product ``count`` and affinity ``weight`` per user and category."""
    weight = F.when(F.col("shelf") == _GLOBAL_CATEGORY, GLOBAL_PRIOR_WEIGHT).otherwise(
        F.col("count")
    )
    product_categories = product_ranks.select(
        "product_id", "shelf", "first_place", "shelf_size"
    )
    return materialize(
        lookup_join(seen_products, product_categories, "product_id")
        .groupBy("user_id", "shelf", "first_place", "shelf_size")
        .count()
        .withColumn("weight", weight)
    )


def _score_top_products(
    affinities: DataFrame, num_candidates: Column, product_ranks: DataFrame
) -> DataFrame:
    """Score the top ``num_candidates`` products in each of a user's categories."""
    candidates = explode_range(affinities, num_candidates, "depth").select(
        "user_id", "weight", (F.col("first_place") + F.col("depth") - 1).alias("place")
    )
    # A global candidate is either also a candidate in its own category, or is outranked by too
    # many products to be recommended. Taking the maximum therefore gives the correct score.
    category_score = F.when(
        F.col("shelf") != _GLOBAL_CATEGORY, F.col("weight") * F.col("shelf_share")
    )
    return (
        lookup_join(candidates, product_ranks, "place")
        .groupBy("user_id", "product_id")
        .agg(
            F.max(
                F.zeroifnull(category_score) + GLOBAL_PRIOR_WEIGHT * F.col("shop_share")
            ).alias("score")
        )
    )


def _rank_products_by_category(
    history: DataFrame, seen_products: DataFrame
) -> DataFrame:
    """Rank products by popularity in both their primary category and the global category.

    ``place`` is a single row number that runs across all categories.
    """
    primary_categories = (
        history.groupBy("product_id", "click_category_id")
        .count()
        .groupBy("product_id")
        .agg(
            max_by_weight("click_category_id", "count").cast("string").alias("category")
        )
    )
    categories = F.explode(
        F.array_compact(F.array("category", F.lit(_GLOBAL_CATEGORY)))
    ).alias("shelf")
    popularity = materialize(
        seen_products.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .join(primary_categories, "product_id")
        .select("product_id", "users", categories)
    )
    total_interactions = (
        popularity.where(F.col("shelf") == _GLOBAL_CATEGORY)
        .agg(F.sum("users"))
        .first()[0]
    )
    product_ranks = global_rank(
        popularity, ["shelf", F.desc("users"), "product_id"], "place"
    )
    category_stats = product_ranks.groupBy("shelf").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("shelf_size"),
        F.sum("users").alias("shelf_users"),
    )
    shares = {
        "shelf_share": F.col("users") / F.col("shelf_users"),
        "shop_share": F.col("users") / F.lit(total_interactions),
    }
    return materialize(
        lookup_join(product_ranks, category_stats, "shelf").withColumns(shares)
    )


def user_interest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user with clicks to one of eight segments based on the categories clicked."""
    return cluster_users_by_interest(read_actions(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products for each user."""
    return recommend_products(read_actions(spark, data_dir))
