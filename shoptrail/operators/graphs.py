"""Iterative graph algorithms over ``(source, target)`` edge tables.

Each iteration is a join and an aggregation. Intermediate results are materialized to shared
storage, so executor loss is cheap and shuffle files are cleaned up before the next iteration.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import ceil_div
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import max_by_weight
from shoptrail.session import (
    cached,
    materialize,
    partition_count_for_rows,
    materialize_and_release,
    task_count_for_rows,
)

_EDGES_PER_SHARD = 10_000
_EDGE_FIELDS = ("shards", "weight", "share")
_LEVELS_PER_TABLE = 8


class ShardedGraph:
    """A weighted graph partitioned once for repeated rounds of message passing.

    Edges stay in their cached partitions and only node values are shuffled. The edges of a
    high-degree node are split into shards, and the node's value is replicated to each shard.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self.nodes = nodes
        self._edges = edges

    def send(self, values: DataFrame) -> DataFrame:
        """Return one message per edge: the target's ``node`` and ``shards``, the source's other
        ``values``, the edge's ``weight``, and its ``share`` of the source's total outgoing weight.
        """
        shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        sources = values.withColumn("shard", shard).withColumnRenamed("node", "source")
        return self._edges.join(
            sources.drop("shards").hint("shuffle_hash"), ["source", "shard"]
        )

    def iterate(
        self,
        values: DataFrame,
        gather: Callable[[DataFrame], DataFrame],
        iterations: int,
    ) -> DataFrame:
        """Repeatedly ``send`` the node values and ``gather`` the messages into new values."""
        to_release = []
        for _ in range(iterations):
            values = materialize_and_release(gather(self.send(values)), *to_release)
            to_release = [values]
        return values.drop("shards")


class BundledGraph(ShardedGraph):
    """A graph layout for wide values, such as vectors, that are too costly to shuffle per edge.

    Targets are hashed into task-sized blocks. A value is shuffled once per block, bundled with its
    edges into that block. Messages include their ``block``; grouping by it needs no extra shuffle.
    """

    def __init__(self, nodes: DataFrame, bundles: DataFrame, num_blocks: int):
        super().__init__(nodes, bundles)
        self._blocks = num_blocks

    def send(self, values: DataFrame) -> DataFrame:
        bundled_messages = super().send(values).repartitionById(self._blocks, "block")
        return (
            bundled_messages.select("*", F.posexplode("_nodes").alias("_edge", "node"))
            .withColumns({name: F.col(name)[F.col("_edge")] for name in _EDGE_FIELDS})
            .drop("_nodes", "_edge")
        )


def _bundle_edges(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Group edges by source, shard and target block, collecting each edge field into an array."""
    block = F.pmod(F.hash("node"), F.lit(num_blocks)).alias("block")
    fields = (f"edges.{name}" for name in _EDGE_FIELDS)
    return (
        edges.groupBy("source", "shard", block)
        .agg(F.collect_list(F.struct("node", *_EDGE_FIELDS)).alias("edges"))
        .select(
            "source", "shard", "block", F.col("edges.node").alias("_nodes"), *fields
        )
    )


@contextmanager
def sharded_graph(
    edges: DataFrame, edges_per_shard: int = _EDGES_PER_SHARD, bundled: bool = False
) -> Iterator[ShardedGraph]:
    """Shard and cache ``(source, target, weight)`` edges. Every node must have a self-loop."""
    nodes = materialize(
        edges.groupBy("source").agg(
            F.sum("weight").alias("out_weight"),
            ceil_div(F.count("*"), edges_per_shard).alias("shards"),
        )
    )
    targets = nodes.select(F.col("source").alias("node"), "shards")
    out_edges = lookup_join(edges, nodes, "source").select(
        "source",
        F.pmod(F.xxhash64("target"), F.col("shards")).alias("shard"),
        F.col("target").alias("node"),
        "weight",
        F.zeroifnull(F.try_divide("weight", "out_weight")).alias("share"),
    )
    sharded_edges = materialize(lookup_join(out_edges, targets, "node"))
    num_partitions = partition_count_for_rows(edges.sparkSession, sharded_edges.count())
    num_blocks = (
        task_count_for_rows(edges.sparkSession, nodes.count()) if bundled else None
    )
    by_source = sharded_edges.repartition(num_partitions, "source", "shard")
    with cached(
        _bundle_edges(by_source, num_blocks) if num_blocks else by_source
    ) as cached_edges:
        # Spark only knows how a cache is partitioned once it has been populated.
        cached_edges.count()
        yield (
            BundledGraph(targets, cached_edges, num_blocks)
            if num_blocks
            else ShardedGraph(targets, cached_edges)
        )


def build_edges_with_self_loops(
    transitions: DataFrame, weight: int, undirected: bool = False
) -> DataFrame:
    """Build edges from transitions with a target, adding a self-loop of ``weight`` per source."""
    edges = transitions.where(F.col("target").isNotNull()).select(
        "source", "target", "weight"
    )
    if undirected:
        edges = edges.union(edges.select("target", "source", "weight"))
    self_loops = (
        transitions.select("source")
        .distinct()
        .select("source", "source", F.lit(weight))
    )
    return edges.union(self_loops)


def page_rank(
    transitions: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after ``iterations``. Dangling nodes distribute score uniformly."""

    def compute_scores(state: DataFrame) -> DataFrame:
        """Add an equal share of the teleport and dangling mass to each node's incoming score."""
        base_score = state.agg((1 - F.sum("arrived")) / F.count("*")).scalar()
        return state.select(
            "node", "shards", (F.col("arrived") + base_score).alias("score")
        )

    incoming = (F.sum(F.col("score") * F.col("share")) * damping).alias("arrived")
    with sharded_graph(build_edges_with_self_loops(transitions, weight=0)) as graph:
        state = graph.nodes.withColumn("arrived", F.lit(0.0))
        for _ in range(iterations):
            messages = graph.send(compute_scores(state))
            state = materialize_and_release(
                messages.groupBy("node", "shards").agg(incoming), state
            )
    return compute_scores(state).drop("shards")


def propagate_labels(transitions: DataFrame, iterations: int) -> DataFrame:
    """Run label propagation by weighted neighbour vote and return ``(node, label)``.

    Each node starts with its id and casts one vote for its own label. Ties go to the smaller label.
    """

    def update_labels(messages: DataFrame) -> DataFrame:
        votes = messages.groupBy("node", "shards", "label").agg(
            F.sum("weight").alias("votes")
        )
        return votes.groupBy("node", "shards").agg(
            max_by_weight("label", "votes").alias("label")
        )

    with sharded_graph(
        build_edges_with_self_loops(transitions, weight=1, undirected=True)
    ) as graph:
        return graph.iterate(
            graph.nodes.withColumn("label", F.col("node")), update_labels, iterations
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for nodes with a neighbour; the component id is its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten a chain
    of any length in a logarithmic number of iterations.
    """
    endpoints = F.greatest("source", "target").alias("node"), F.least(
        "source", "target"
    ).alias("parent")
    links = materialize(
        edges.where(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )
    while not _is_star_forest(links):
        links = materialize_and_release(_large_star(links), links)
        links = materialize_and_release(_small_star(links), links)
    roots = links.select("parent").distinct().select("parent", "parent")
    return links.union(roots).toDF("node", "component")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to the smallest parent of its parent, if there is one."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return (
        lookup_join(links, grandparents, "parent", "left")
        .select("node", F.coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its other parents, to its smallest parent."""
    is_min_parent = F.col("parent") == F.col("least")
    child = F.when(is_min_parent, F.col("node")).otherwise(F.col("parent"))
    return (
        lookup_join(links, _min_parents(links), "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single parent."""
    roles = links.select("node", F.lit(True).alias("is_child")).union(
        links.select("parent", F.lit(False))
    )
    is_unresolved = F.bool_or("is_child") & (F.count("*") > 1)
    return (
        roles.groupBy("node")
        .agg(is_unresolved.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def breadth_first_search(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return ``(node, depth, via)`` for the nodes reachable from ``start_nodes``.

    ``via`` is the node's smallest predecessor at the previous depth.
    """
    null_node = F.lit(None).cast(start_nodes.schema["node"].dataType)
    frontier = materialize(
        start_nodes.select("node", F.lit(0).alias("depth"), null_node.alias("via"))
    )
    levels = [frontier]
    while True:
        visited = reduce(DataFrame.union, levels)
        if len(levels) >= _LEVELS_PER_TABLE:
            levels = [visited := materialize_and_release(visited, *levels[:-1])]
        frontier = materialize(
            edges.join(
                frontier.select(F.col("node").alias("source"), "depth"), "source"
            )
            .groupBy(F.col("target").alias("node"))
            .agg((F.min("depth") + 1).alias("depth"), F.min("source").alias("via"))
            .join(visited, "node", "left_anti")
        )
        if frontier.isEmpty():
            return visited
        levels.append(frontier)
