"""Exact set-similarity joins that find pairs of items with enough groups in common.

A self-join within each group is quadratic in the largest group. These operators first prune most
memberships with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), generate candidate pairs
from the rest, and then verify the candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import ceil_div
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import CHUNK, with_sum_before
from shoptrail.session import materialize, shuffle_partitions

_BLOCK_MEMBERS = 256
_LARGE_SET = 10_000


def join_within_groups(
    probes: DataFrame, members: DataFrame, block_size: int = _BLOCK_MEMBERS
) -> DataFrame:
    """Join ``probes`` to the ``members`` of their ``group``, as the structs ``a`` and ``b``.

    Both sides have ``item``, ``group`` and ``group_size``. The members of a large group are hashed
    into blocks to spread the join across tasks.
    """
    num_blocks = ceil_div(F.col("group_size"), block_size)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    member_block = F.pmod(F.xxhash64("item"), num_blocks).alias("block")
    # The join has a large fan-out, so the partition count must not be derived from the input size.
    left = probes.select(
        "group", all_blocks, F.struct(*probes.columns).alias("a")
    ).repartition(shuffle_partitions(probes.sparkSession), "group", "block")
    right = members.select("group", member_block, F.struct(*members.columns).alias("b"))
    return left.join(right, ["group", "block"]).select("a", "b")


def get_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Filter distinct ``(item, group)`` rows to multi-member groups and add ``group_size``."""
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("group_size"))
    shared = materialize(group_sizes.where(F.col("group_size") > 1))
    return materialize(lookup_join(memberships, shared, "group"))


def find_overlapping_pairs(shared: DataFrame, min_overlap: int) -> DataFrame:
    """Return ``(item_a, item_b, overlap)`` for pairs whose weighted overlap meets ``min_overlap``.

    ``shared`` comes from ``get_shared_memberships`` and has the integer ``weight`` of each group.
    Each item's largest groups are pruned while their cumulative weight is below the minimum.
    A qualifying pair must also share one of the remaining groups, so only those are searched.

    Members flagged in the optional ``settled`` column are already known to belong together.
    They are not paired with each other in that group.
    """
    if "settled" not in shared.columns:
        shared = shared.withColumn("settled", F.lit(False))
    largest_first = [F.desc("group_size"), F.asc("group")]
    cumulative_weight = F.sum("weight").over(Window.partitionBy("item").orderBy("rank"))
    pruned_group = F.when(F.col("so_far") < min_overlap, F.struct("group", "weight"))
    pruned_by_item = materialize(
        top_n_per_group(shared, ["item"], largest_first, min_overlap)
        .withColumn("so_far", cumulative_weight)
        .groupBy("item")
        .agg(
            F.collect_list(pruned_group).alias("aside"), F.max("so_far").alias("so_far")
        )
        .where(F.col("so_far") >= min_overlap)
        .select("item", "aside")
    )
    prefixes = lookup_join(shared, pruned_by_item, "item").where(
        ~F.array_contains(F.col("aside")["group"], F.col("group"))
    )
    pairs = join_within_groups(prefixes.where(~F.col("settled")), prefixes)
    candidates = (
        pairs.where((F.col("a.item") < F.col("b.item")) | F.col("b.settled"))
        .groupBy(
            F.least("a.item", "b.item").alias("item_a"),
            F.greatest("a.item", "b.item").alias("item_b"),
        )
        .agg(F.sum("a.weight").alias("weight"))
    )
    return (
        _add_pruned_groups(materialize(candidates), pruned_by_item, shared)
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("overlap"))
        .where(F.col("overlap") >= min_overlap)
    )


def _add_pruned_groups(
    candidates: DataFrame, pruned_by_item: DataFrame, shared: DataFrame
) -> DataFrame:
    """Add a row for each group that was pruned for one item of a pair and contains the other."""
    pair_items = candidates.select(
        "item_a", "item_b", F.explode(F.array("item_a", "item_b")).alias("item")
    )
    other_item = F.when(F.col("item") == F.col("item_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    common_groups = (
        lookup_join(pair_items, pruned_by_item, "item")
        .select("item_a", "item_b", other_item.alias("item"), F.inline("aside"))
        .join(shared, ["item", "group"], "left_semi")
        .select("item_a", "item_b", "group", "weight")
        .distinct()
    )
    return candidates.unionByName(common_groups.drop("group"))


def find_similar_pairs(memberships: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(item_a, item_b, overlap, similarity)`` for items with similar sets of groups.

    ``memberships`` has distinct ``(item, group)`` rows with the item's ``set_size`` and is read
    several times. Jaccard similarity must be at least ``min_percent`` percent. Qualifying sets
    always share one of their rarest groups, so candidate generation can skip frequent groups.
    """
    shared = get_shared_memberships(memberships).withColumn("draw", F.xxhash64("group"))
    # Rank large sets in chunks: by group size, then by the top bits of the group's hash.
    bucket = F.shiftleft("group_size", 8) + F.shiftright("draw", 56)
    ranked = with_sum_before(
        shared.withColumn(
            CHUNK, F.when(F.col("set_size") > _LARGE_SET, -bucket).otherwise(0)
        ),
        "item",
        [F.desc("group_size"), F.desc("draw"), F.desc("group")],
        "commoner",
        F.lit(1),
    )
    # at_most is an upper bound on the overlap if this group is the rarest one two sets share.
    prefixes = materialize(
        ranked.withColumn("at_most", F.col("commoner") + 1)
        .where(F.col("at_most") * 100 >= F.col("set_size") * min_percent)
        .select("item", "group", "group_size", "set_size", "at_most")
    )

    total_size = F.col("a.set_size") + F.col("b.set_size")
    max_overlap = F.least("a.at_most", "b.at_most")
    candidates = (
        join_within_groups(prefixes, prefixes)
        .where(F.col("a.item") < F.col("b.item"))
        .where(max_overlap * 100 >= (total_size - max_overlap) * min_percent)
        .select("a.item", "b.item", total_size)
        .toDF("item_a", "item_b", "sizes")
        .distinct()
    )
    union_size = F.col("sizes") - F.col("overlap")
    return (
        candidates.join(
            memberships.select(F.col("item").alias("item_a"), "group"), "item_a"
        )
        .join(
            memberships.select(F.col("item").alias("item_b"), "group"),
            ["item_b", "group"],
        )
        .groupBy("item_a", "item_b", "sizes")
        .agg(F.count("*").alias("overlap"))
        .where(F.col("overlap") * 100 >= union_size * min_percent)
        .select(
            "item_a",
            "item_b",
            "overlap",
            (F.col("overlap") / union_size).alias("similarity"),
        )
    )
