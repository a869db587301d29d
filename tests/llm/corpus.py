"""Test helpers for small document and embedding tables. All texts here are synthetic."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.files import table_path
from tests.tables import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "One  TWO\tthree",
    "nul\x00inside and no\u00a0break\u2003space",
    "İstanbul \u212aelvin ÉCOLE école 😀😀 漢字かな",
    "\ufeffstarts with a mark",
    "y" * 70_000,
    " ".join(f"w{i % 5_003}" for i in range(60_000)),
]

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "size",
        "count",
        "vector",
        "lane",
        "token",
        "weight",
        "period",
        "a.b",
        "a`b",
    ),
    *(
        "_fields",
        "_salt",
        "_key",
        "_lines",
        "_row",
        "_sums",
        "_lane",
        "_Bucket",
        "_text_key",
    ),
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


def documents(
    spark: SparkSession, texts: list[str | None], *extra_rows: tuple
) -> DataFrame:
    """Build a DataFrame of ``texts`` (IDs from 0) plus ``extra_rows`` in up to three partitions."""
    rows = [
        *(make_document(*id_and_text) for id_and_text in enumerate(texts)),
        *extra_rows,
    ]
    return frame(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in (*CONFLICTING_COLUMNS, *output_cols)),
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def read_sample_table(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(sample_dir, table)).to_pylist()


def find_connected_components(n_nodes: int, adjacency: np.ndarray) -> list[int]:
    """Return the minimum node ID in each node's component, given a symmetric adjacency matrix."""
    labels = np.arange(n_nodes)
    while True:
        updated = np.minimum(
            labels, np.where(adjacency, labels, n_nodes).min(1, initial=n_nodes)
        )
        if (updated == labels).all():
            return labels.tolist()
        labels = updated
