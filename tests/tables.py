"""Helpers for building small input tables in tests."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.files import table_path
from shoptrail.sources.schemas import ACTIONS, COLUMNS, ddl

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_action(
    session_id: str | None, page_id: int, action_time: str | None, **fields
) -> tuple:
    """Build a raw action row: a page view delivered on its event date, unless overridden by ``fields``."""
    row = {
        "action_date": action_time and action_time[:10],
        "user_id": 1,
        "session_id": session_id,
        "page_id": page_id,
        "action_time": action_time,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
        **fields,
    }
    assert row.keys() <= COLUMNS[ACTIONS].keys()
    return tuple(row.get(column) for column in COLUMNS[ACTIONS])


def make_ad_message(message_id: int, arrival_ms: int, log_line: str | None) -> tuple:
    """Build an ad log row."""
    return message_id, EPOCH + timedelta(milliseconds=arrival_ms), log_line


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(ddl(schema) if schema in COLUMNS else schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; those not in ``tables`` are written empty."""
    for table_name, columns in COLUMNS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()
        )
        pq.write_table(
            _to_arrow_table(tables.get(table_name, []), schema),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def make_derby_jdbc_options() -> dict[str, str]:
    """Return JDBC options for a new in-memory Derby database embedded in the Spark JVM."""
    return {
        "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
    }
