"""Centrality, community detection and embeddings on the product transition graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.ids import MISSING_ID
from shoptrail.operators.actions import filter_session_actions, read_actions
from shoptrail.operators.clicks import count_clicks
from shoptrail.operators.graphs import (
    page_rank,
    propagate_labels,
    sharded_graph,
    build_edges_with_self_loops,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import max_by_weight
from shoptrail.operators.steps import filter_product_clicks, count_product_transitions
from shoptrail.session import materialize

PAGERANK_ITERATIONS = 20
COMMUNITY_ITERATIONS = 10
EMBEDDING_ITERATIONS = 5
EMBEDDING_SIZE = 32
MIN_EMBEDDING_CLICKS = 5


def compute_product_pagerank(
    actions: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute each clicked product's PageRank ``score``. The scores sum to 1."""
    transitions = materialize(count_product_transitions(actions))
    return page_rank(transitions, iterations).toDF("product_id", "score")


def detect_product_communities(
    actions: DataFrame, iterations: int = COMMUNITY_ITERATIONS
) -> DataFrame:
    """Return each clicked product's community id and size, using label propagation."""
    transitions = materialize(count_product_transitions(actions))
    labels = propagate_labels(transitions, iterations).toDF(
        "product_id", "community_id"
    )
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return lookup_join(labels, sizes, "community_id")


def _l2_normalize(vector_col: str) -> Column:
    norm = F.sqrt(F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.zip_with(
        vector_col,
        F.array_repeat(norm, F.size(vector_col)),
        lambda x, divisor: x / divisor,
    )


def compute_node_embeddings(
    transitions: DataFrame, embedding_size: int, iterations: int
) -> DataFrame:
    """Return ``(node, embedding)``: unit vectors that are close for similar neighbourhoods.

    Each node starts with a random vector seeded by its id, which is repeatedly replaced by the sum
    of its neighbours' vectors (iterated random projection; Chen et al., 2019). Each neighbour is
    weighted by the fraction of its transitions that lead to the node, so hubs do not collapse the
    embeddings. Unlike word2vec, this never needs the vocabulary or its vectors on one machine.
    """
    dims = range(embedding_size)
    initial_embedding = F.array(
        *(F.xxhash64("node", F.lit(dim)) / 2.0**63 for dim in dims)
    )
    weighted_sum = F.array(
        *(F.sum(F.col("embedding")[dim] * F.col("share")) for dim in dims)
    )

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        sums = messages.groupBy("block", "node", "shards").agg(
            weighted_sum.alias("embedding")
        )
        return sums.drop("block").withColumn("embedding", _l2_normalize("embedding"))

    with sharded_graph(
        build_edges_with_self_loops(transitions, weight=1, undirected=True),
        bundled=True,
    ) as graph:
        return graph.iterate(
            graph.nodes.withColumn("embedding", initial_embedding),
            aggregate_messages,
            iterations,
        )


def compute_product_embeddings(
    actions: DataFrame, min_clicks: int = MIN_EMBEDDING_CLICKS
) -> DataFrame:
    """Compute embeddings from click order alone, for products with at least ``min_clicks``.

    The most frequent category is included only for validating nearest neighbours.
    """
    clicks = filter_session_actions(filter_product_clicks(actions)).fillna(
        {"click_category_id": MISSING_ID}
    )
    products = (
        count_clicks(clicks, "product_id", "click_category_id")
        .groupBy("product_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            max_by_weight("click_category_id", "click_count").alias("main_category_id"),
        )
        .where(F.col("click_count") >= min_clicks)
    )
    transitions = materialize(count_product_transitions(actions))
    embeddings = compute_node_embeddings(
        transitions, EMBEDDING_SIZE, EMBEDDING_ITERATIONS
    )
    return products.join(
        embeddings.withColumnRenamed("node", "product_id"), "product_id"
    )


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the product transition graph."""
    return compute_product_pagerank(read_actions(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the communities of products that shoppers browse together."""
    return detect_product_communities(read_actions(spark, data_dir))


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product embeddings for similarity search."""
    return compute_product_embeddings(read_actions(spark, data_dir))
