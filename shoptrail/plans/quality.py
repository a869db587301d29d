"""Data quality rules for validating the action log before relying on its reports."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.config import JobConfig
from shoptrail.functions.ids import MISSING_ID, has_bad_token
from shoptrail.functions.numbers import sum_if
from shoptrail.operators.actions import LIST_COLUMNS, action_time, session_id_or_null
from shoptrail.operators.joins import lookup_join
from shoptrail.session import materialize
from shoptrail.sources.files import write_run_output
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS

DUPLICATE_RULE = "repeated"


def _violation_predicates() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a row violates it."""
    has_valid_time = action_time().isNotNull()
    is_same_day = F.col("action_date").eqNullSafe(F.substring("action_time", 1, 10))
    action_type_flags = [F.col("click_category_id") != MISSING_ID] + [
        F.col(name).isNotNull()
        for name in ("order_category_ids", "pay_category_ids", "search_keyword")
    ]
    has_product_id = F.col("click_product_id") != MISSING_ID
    return {
        "bad_time": ~has_valid_time,
        "other_day": has_valid_time & ~is_same_day,
        "no_session": session_id_or_null().isNull(),
        DUPLICATE_RULE: F.col("copies") > 1,
        "unknown_user": F.col("dangling_user_id").isNotNull(),
        "unknown_city": F.col("dangling_city_id").isNotNull(),
        "unknown_product": has_product_id
        & F.col("dangling_click_product_id").isNotNull(),
        "several_kinds": sum(flag.cast("int") for flag in action_type_flags) > 1,
        "bad_list": reduce(or_, map(has_bad_token, LIST_COLUMNS)),
    }


def _find_orphan_ids(
    raw_actions: DataFrame, dimension_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the log's ``(column, id)`` foreign keys that have no match in ``dimension_ids``.

    Orphan ids are far fewer than valid ids, so wide rows can be joined to them without a shuffle.
    """
    referenced_ids = raw_actions.unpivot(
        [], list(dimension_ids), "column", "id"
    ).distinct()
    valid_ids = reduce(
        DataFrame.union,
        (ids.select(F.lit(name), "*") for name, ids in dimension_ids.items()),
    )
    return materialize(
        referenced_ids.join(
            valid_ids.toDF(*referenced_ids.columns), referenced_ids.columns, "left_anti"
        )
    )


def find_invalid_rows(
    raw_actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return distinct raw rows that violate a rule, with their ``copies`` and ``broken_rules``."""
    dimension_ids = {
        "user_id": users.select("user_id"),
        "click_product_id": products.select("product_id"),
        "city_id": cities.select("city_id"),
    }
    orphan_ids = _find_orphan_ids(raw_actions, dimension_ids)
    distinct_rows = raw_actions.groupBy(*raw_actions.columns).agg(
        F.count("*").alias("copies")
    )
    for column in dimension_ids:
        ids = orphan_ids.where(F.col("column") == column).select("id", F.lit(True))
        distinct_rows = lookup_join(
            distinct_rows, ids.toDF(column, f"dangling_{column}"), column, "left"
        )
    violated_rules = F.concat_ws(
        ",",
        *(
            F.when(predicate, rule)
            for rule, predicate in _violation_predicates().items()
        ),
    )
    return distinct_rows.where(reduce(or_, _violation_predicates().values())).select(
        *raw_actions.columns,
        "copies",
        F.split(violated_rules, ",").alias("broken_rules"),
    )


def count_rule_violations(invalid_rows: DataFrame, total_rows: int) -> DataFrame:
    """Return ``(rule, bad_rows, total_rows)`` per rule. A first occurrence is not a duplicate."""

    def count_bad_rows(rule: str) -> Column:
        row_count = F.col("copies") - 1 if rule == DUPLICATE_RULE else F.col("copies")
        return sum_if(F.array_contains("broken_rules", rule), row_count).alias(rule)

    rules = list(_violation_predicates())
    return (
        invalid_rows.agg(*map(count_bad_rows, rules))
        .unpivot([], rules, "rule", "bad_rows")
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def audit_actions(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write invalid action rows to the ``audit`` folder and return violation counts per rule."""
    raw_actions, *dimensions = (
        config.input_table(spark, name) for name in (ACTIONS, USERS, PRODUCTS, CITIES)
    )
    invalid_rows = write_run_output(
        find_invalid_rows(raw_actions, *dimensions), config.task_folder("audit")
    )
    return count_rule_violations(invalid_rows, raw_actions.count())


def action_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the action rows that violate each data quality rule."""
    return audit_actions(spark, JobConfig.standalone(spark, data_dir))
