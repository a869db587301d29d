"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import session
from shoptrail.config import JobConfig
from shoptrail.operators.actions import read_actions, parse_actions_in_range
from shoptrail.operators.graphs import sharded_graph, build_edges_with_self_loops
from shoptrail.operators.steps import (
    build_page_transitions,
    build_page_steps,
    count_page_transitions,
)
from shoptrail.plans import (
    abuse,
    ads,
    categories,
    pages,
    products,
    search,
    sessions,
    warehouse,
)
from shoptrail.sources.files import exists, table_path
from shoptrail.sources.schemas import ACTIONS
from shoptrail.streaming import ingest


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def test_top_categories_prune_partitions_and_columns(spark, awkward_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1_000)
    config = JobConfig.standalone(spark, awkward_dir)
    warehouse.load_warehouse(spark, config)
    raw_actions = config.warehouse(spark).table(ACTIONS)
    actions = parse_actions_in_range(
        raw_actions, datetime(2024, 3, 5), datetime(2024, 3, 7)
    )
    plan = get_final_plan(
        categories.rank_categories(categories.count_category_actions(actions))
    )
    assert plan.count("FileScan") == 1 and "TakeOrderedAndProject" in plan
    assert re.search(r"PartitionFilters: \[[^]]*action_day#\d+ >= 2024-03-05", plan)
    assert "GreaterThanOrEqual(action_time,2024-03-05 00:00:00)" in plan
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]) == [
        "action_time",
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    ]


def test_top_sessions_apply_window_group_limit_before_shuffle(spark, awkward_dir):
    counts = categories.count_session_clicks(read_actions(spark, awkward_dir))
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(categories.rank_sessions(counts))
    )


def test_page_transitions_scan_once_and_partition_by_session_chunk(spark, awkward_dir):
    plan = get_final_plan(
        count_page_transitions(
            build_page_transitions(build_page_steps(read_actions(spark, awkward_dir)))
        )
    )
    assert plan.count("FileScan") == 1
    assert re.search(r"ReusedExchange .*hashpartitioning\(session_id#\d+, chunk#", plan)


def test_graph_send_shuffles_node_values_but_not_edges(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    transitions = spark.range(90_000).selectExpr(
        "id % 300 AS source", "id div 300 AS target", "1 weight"
    )
    with sharded_graph(build_edges_with_self_loops(transitions, 1)) as graph:
        plan = get_final_plan(graph.send(graph.nodes).select("node"))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(source#\w+, shard#.*ENSURE", plan))
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        abuse.ad_abuse_signals,
        ads.latest_trend_points,
        categories.category_purchase_funnel,
        pages.ordered_page_funnel,
        pages.paths_to_order,
        products.product_coclick_neighbors,
        search.search_reformulations,
        sessions.session_summary,
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, awkward_dir, query):
    plan = query(spark, awkward_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    overrides = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *args: overrides.get(key) or original_get(key, *args),
    )
    materialized = session.materialize(spark.range(3).select(F.rand().alias("drawn")))
    assert all(str(tmp_path) in path for path in materialized.inputFiles())
    assert materialized.collect() == materialized.collect()


def test_only_released_tables_owned_by_this_process_are_deleted(spark, awkward_dir):
    source_df = spark.read.parquet(table_path(awkward_dir, ACTIONS))
    first_df = session.materialize_and_release(source_df, source_df)
    second_df = session.materialize_and_release(first_df, first_df)
    files_exist = [
        exists(spark, df.inputFiles()[0]) for df in (source_df, first_df, second_df)
    ]
    assert files_exist == [True, False, True] and second_df.count() == source_df.count()


def test_replay_leaves_spark_conf_unchanged(spark, awkward_dir):
    original_conf = spark.conf.getAll
    ingest.ad_log_ingest(spark, awkward_dir)
    assert spark.conf.getAll == original_conf


def test_shared_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)
