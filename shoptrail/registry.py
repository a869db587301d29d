"""Registry of the jobs and named queries available from the command line."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shoptrail import models, plans, streaming
from shoptrail.config import JobConfig
from shoptrail.models import jobs as model_jobs
from shoptrail.models import sketches
from shoptrail.plans import (
    conditions,
    deliveries,
    guests,
    quality,
    reports,
    sessions,
    warehouse,
)
from shoptrail.streaming.job import StreamJob

BATCH_JOBS: dict[str, Callable[[SparkSession, JobConfig], DataFrame]] = {
    "warehouse_load": warehouse.load_warehouse,
    "typed_actions": warehouse.store_typed_actions,
    "action_log_compaction": warehouse.compact_action_log,
    "action_quality_audit": quality.audit_actions,
    "category_top10": reports.publish_top_categories,
    "category_session_top10": reports.publish_top_sessions,
    "page_conversion": reports.publish_page_conversion,
    "nightly_reports": reports.publish_nightly_reports,
    "category_top10_per_condition": conditions.run_saved_category_reports,
    "page_conversion_per_condition": conditions.run_saved_conversion_reports,
    "category_daily_upsert": deliveries.merge_new_deliveries,
    "session_hourly_sample": sessions.export_session_sample,
    "guest_session_stitching": guests.store_stitched_actions,
    "approx_category_overlap": sketches.store_audience_sketches,
    "approx_blacklist_screen": sketches.export_blacklist_filter,
    "product_recommendations": model_jobs.store_recommendations,
    "session_order_propensity": model_jobs.store_order_propensity,
    "keyword_category_model": model_jobs.store_keyword_categories,
    "next_page_model": model_jobs.store_next_pages,
    "ad_click_forecast": model_jobs.store_click_forecast,
}


def _iter_public_definitions() -> Iterator[Any]:
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, value in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(value, "__module__", None) == module_info.name
                ):
                    yield value


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return all concrete streaming job classes, keyed by job name."""
    return {
        value.name: value
        for value in _iter_public_definitions()
        if inspect.isclass(value)
        and issubclass(value, StreamJob)
        and not inspect.isabstract(value)
    }


def discover_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        value.__name__: value
        for value in _iter_public_definitions()
        if inspect.isfunction(value)
        and list(inspect.signature(value).parameters) == ["spark", "data_dir"]
    }
