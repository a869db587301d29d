"""Product analytics: order lines, rankings, basket affinity and co-click neighbors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.ids import concat_ids
from shoptrail.functions.numbers import sum_if
from shoptrail.operators.actions import (
    COUNT_COLUMNS,
    ORDER,
    PAY,
    has_session,
    is_kind,
    action_count_aggs,
    activity_sort_order,
    build_order_baskets,
    explode_product_events,
    read_actions,
    parse_actions,
)
from shoptrail.operators.clicks import count_clicks, click_count_sort_order
from shoptrail.operators.dimensions import with_area
from shoptrail.operators.joins import build_isin_predicate, lookup_join
from shoptrail.operators.pairs import find_overlapping_pairs, get_shared_memberships
from shoptrail.operators.ranking import global_rank, max_by_weight, top_n_per_group
from shoptrail.operators.sequences import with_lead_rows
from shoptrail.operators.steps import (
    PRODUCT_ORDER,
    filter_product_clicks,
    build_product_steps,
)
from shoptrail.session import (
    cached,
    materialize,
    shuffle_partitions,
    task_rows,
    task_count_for_rows,
)
from shoptrail.sources.files import read_table
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS

TOP_AREA_PRODUCTS = 3
MIN_PAIR_BASKETS = 3
NEIGHBOR_REACH = 3
TOP_NEIGHBORS = 5


def explode_product_lines(raw_actions: DataFrame, products: DataFrame) -> DataFrame:
    """Explode orders and payments into one row per product, with the product's seller label."""
    product_ids = F.when(is_kind(ORDER), F.col("order_product_ids")).otherwise(
        F.col("pay_product_ids")
    )
    action_columns = ["user_id", "session_id", "action_time", "action_type"]
    line_items = (
        parse_actions(raw_actions, "action_time")
        .where(is_kind(ORDER) | is_kind(PAY))
        .select(*action_columns, F.posexplode(product_ids).alias("place", "product_id"))
    )
    seller_labels = products.select("product_id", "extend_info")
    return lookup_join(line_items, seller_labels, "product_id", "left").select(
        *action_columns,
        (F.col("place") + 1).alias("line_number"),
        "product_id",
        "extend_info",
    )


def top_products_by_area(
    actions: DataFrame,
    cities: DataFrame,
    products: DataFrame,
    n: int = TOP_AREA_PRODUCTS,
) -> DataFrame:
    """Return the ``n`` most clicked products per area, each with its top city by clicks."""
    area_totals = (
        with_area(
            count_clicks(filter_product_clicks(actions), "city_id", "product_id"),
            cities,
        )
        .groupBy("area", "product_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            max_by_weight("city_id", "click_count").alias("top_city_id"),
            (F.max("click_count") / F.sum("click_count")).alias("top_city_share"),
        )
    )
    top_products = top_n_per_group(
        area_totals, ["area"], click_count_sort_order("product_id"), n
    )
    return top_products.join(products, "product_id", "left").select(
        "area",
        "product_id",
        "product_name",
        "click_count",
        "rank",
        "top_city_id",
        "top_city_share",
    )


def rank_catalog_products(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Rank every catalog product by clicks, then orders, then payments."""
    counts = (
        explode_product_events(actions).groupBy("product_id").agg(*action_count_aggs())
    )
    catalog = products.select("product_id", "extend_info").join(
        counts, "product_id", "left"
    )
    return global_rank(
        catalog.fillna(0, list(COUNT_COLUMNS)), activity_sort_order("product_id")
    )


def compute_pair_affinity(
    actions: DataFrame, min_baskets: int = MIN_PAIR_BASKETS
) -> DataFrame:
    """Compute confidence and lift for product pairs that occur in at least ``min_baskets`` orders.

    Identical baskets are deduplicated into one weighted row before pairs are generated.
    """
    baskets = materialize(
        build_order_baskets(actions, "order_product_ids")
        .groupBy("basket")
        .agg(F.count("*").alias("weight"))
    )
    basket_count = baskets.agg(F.sum("weight")).first()[0]
    basket_hash = F.unhex(F.sha2(concat_ids(F.col("basket"), ","), 256))
    basket_items = baskets.withColumn("group", basket_hash).select(
        F.explode("basket").alias("item"), "group", "weight"
    )
    pairs = find_overlapping_pairs(get_shared_memberships(basket_items), min_baskets)
    pairs = materialize(pairs.toDF("product_a", "product_b", "pair_count"))
    item_counts = materialize(
        basket_items.groupBy("item").agg(F.sum("weight").alias("baskets"))
    )
    for product_column, count_column in (
        ("product_a", "count_a"),
        ("product_b", "count_b"),
    ):
        pairs = lookup_join(
            pairs, item_counts.toDF(product_column, count_column), product_column
        )
    confidence = F.col("pair_count") / F.col("count_a")
    lift_denominator = F.col("count_a").cast("double") * F.col("count_b")
    lift = F.col("pair_count").cast("double") * F.lit(basket_count) / lift_denominator
    pair_columns = ["product_a", "product_b", "pair_count", "count_a", "count_b"]
    return pairs.select(
        *pair_columns, confidence.alias("confidence"), lift.alias("lift")
    )


def _next_product_columns(max_distance: int) -> list[Column]:
    """Return the ``next_*`` product ids, null beyond ``max_distance`` clicks including repeats."""
    product_columns, distance = [], F.lit(1)
    for offset in range(1, max_distance + 1):
        product_columns.append(
            F.when(distance <= max_distance, F.col(f"next_{offset}.product_id"))
        )
        distance = distance + F.col(f"next_{offset}.copies")
    return product_columns


def _find_coclick_pairs(
    steps: DataFrame, max_distance: int, in_chunks: bool = True
) -> DataFrame:
    """Return ``(session_id, low, high)`` for each co-occurrence within ``max_distance`` clicks."""
    fields = ["product_id", "copies"]
    steps_with_leads = with_lead_rows(
        steps, "session_id", PRODUCT_ORDER, fields, max_distance, in_chunks
    )
    # Include self-pairs to get each product's session count in the same pass.
    other_product = F.explode(
        F.array("product_id", *_next_product_columns(max_distance))
    ).alias("other")
    low = F.least("product_id", "other")
    high = F.greatest("product_id", "other")
    return (
        steps_with_leads.select("session_id", "product_id", other_product)
        .where(F.col("other").isNotNull())
        .select("session_id", low.alias("low"), high.alias("high"))
    )


def _split_by_session_size(
    clicks: DataFrame, rows_per_click: int
) -> tuple[DataFrame, DataFrame]:
    """Split clicks into sessions that fit in a task (partitioned by session) and oversized ones."""
    spark = clicks.sparkSession
    # A hash collision only routes sessions to the same side of the split; it never merges them.
    clicks = clicks.withColumn("session_hash", F.xxhash64("session_id"))
    estimated_rows = (F.count("*") * rows_per_click).alias("size")
    fits_in_task = F.col("size") <= task_rows(spark)
    with cached(clicks.groupBy("session_hash").agg(estimated_rows)) as session_sizes:
        task_count = task_count_for_rows(
            spark, session_sizes.agg(sum_if(fits_in_task, "size")).first()[0]
        )
        long_sessions = session_sizes.where(~fits_in_task)
        is_long = build_isin_predicate(long_sessions.select("session_hash"))
        if is_long is None:
            clicks = lookup_join(
                clicks, materialize(long_sessions), "session_hash", "left"
            )
            is_long = F.col("size").isNotNull()
    short_session_clicks = clicks.where(~is_long).repartition(
        max(task_count, shuffle_partitions(spark)), "session_id"
    )
    return short_session_clicks, clicks.where(is_long)


def top_coclick_neighbors(
    actions: DataFrame, max_distance: int = NEIGHBOR_REACH, n: int = TOP_NEIGHBORS
) -> DataFrame:
    """Return each product's top ``n`` neighbors within ``max_distance`` clicks, by session count.

    Sessions that fit in a task are shuffled once; their pairs are deduplicated locally and emitted
    without the session id. Only longer sessions are chunked and need a shuffle to deduplicate.
    """
    clicks = filter_product_clicks(actions).where(has_session())
    short_session_clicks, long_session_clicks = _split_by_session_size(
        clicks, rows_per_click=max_distance + 1
    )
    short_session_pairs = (
        _find_coclick_pairs(
            build_product_steps(short_session_clicks, merge_copies=False),
            max_distance,
            in_chunks=False,
        )
        .groupBy("session_id")
        .agg(F.collect_set(F.struct("low", "high")).alias("pairs"))
        .select(F.inline("pairs"))
    )
    long_session_pairs = (
        _find_coclick_pairs(build_product_steps(long_session_clicks), max_distance)
        .distinct()
        .drop("session_id")
    )
    pair_counts = (
        short_session_pairs.union(long_session_pairs)
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_sessions"))
    )
    neighbor_id = F.when(F.col("product_id") == F.col("low"), F.col("high")).otherwise(
        F.col("low")
    )
    directed_pairs = pair_counts.withColumn(
        "product_id", F.explode(F.array_distinct(F.array("low", "high")))
    )
    is_self_pair = F.col("product_id") == F.col("neighbor_id")
    top_neighbors = top_n_per_group(
        directed_pairs.select(
            "product_id", neighbor_id.alias("neighbor_id"), "shared_sessions"
        ),
        ["product_id"],
        [is_self_pair.desc(), F.desc("shared_sessions"), F.asc("neighbor_id")],
        n + 1,
    )
    product_session_count = F.max("shared_sessions").over(
        Window.partitionBy("product_id")
    )
    return top_neighbors.select(
        "product_id",
        "neighbor_id",
        "shared_sessions",
        (F.col("shared_sessions") / product_session_count).alias("share"),
        (F.col("rank") - 1).alias("rank"),
    ).where(~is_self_pair)


def order_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the product lists of orders and payments to one row per product."""
    return explode_product_lines(
        *(read_table(spark, data_dir, name) for name in (ACTIONS, PRODUCTS))
    )


def area_top3_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked products per area."""
    cities, products = (
        read_table(spark, data_dir, name) for name in (CITIES, PRODUCTS)
    )
    return top_products_by_area(read_actions(spark, data_dir), cities, products)


def product_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full product catalog, ranked by clicks, orders and payments."""
    return rank_catalog_products(
        read_actions(spark, data_dir), read_table(spark, data_dir, PRODUCTS)
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are ordered together, for cross-selling."""
    return compute_pair_affinity(read_actions(spark, data_dir))


def product_coclick_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-click neighbors of each product."""
    return top_coclick_neighbors(read_actions(spark, data_dir))
