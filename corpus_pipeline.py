"""Corpus preprocessing pipeline: filter by language, deduplicate, redact, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.names import named
from shoptrail.llm.bpe import encode_and_decode
from shoptrail.llm.frames import text_or_empty
from shoptrail.llm.jaccard import jaccard_components
from shoptrail.llm.language import UNDETERMINED, identify_languages, train_network
from shoptrail.llm.mixing import mix_sources, compute_tempered_weights
from shoptrail.llm.personal_data import find_personal_data, redact_spans
from shoptrail.llm.queries import read_input, load_standard_vocabulary
from shoptrail.operators.joins import lookup_join
from shoptrail.session import materialize, materialize_and_release

# The predicted language must be at least as probable as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a ``row`` struct that preserves the original columns."""
    return docs.select(*input_cols, F.struct(*map(named, docs.columns)).alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or a low-confidence language prediction.

    The classifier is trained on documents with a ``lang`` label. If none is labeled, all
    documents are dropped.
    """
    predictions = identify_languages(_pack_rows(docs, "text"), train_network(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.where(is_known).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows sharing an id are deduplicated to one. Rows with a null id or no words are never
    treated as duplicates.
    """
    duplicate_ids = materialize(
        jaccard_components(docs)
        .where(F.col("doc_id").isNotNull())
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .where(~F.col("stays") | (F.col("count") > 1))
        .drop("count")
    )
    packed = _pack_rows(docs, "doc_id")
    unique_rows = lookup_join(packed, duplicate_ids, "doc_id", "left_anti")
    repeated_rows = lookup_join(
        packed, duplicate_ids.where("stays"), "doc_id", "left_semi"
    )
    return unique_rows.union(
        repeated_rows.groupBy("doc_id").agg(F.first("row"))
    ).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` on those rows.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    with_spans = find_personal_data(_pack_rows(docs, "text"))
    redacted = with_spans.withColumn(
        "text", redact_spans(F.col("row.text"), F.col("spans"))
    )
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return redacted.select(
        *(
            updated_cols.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, downweighting the large ones, until any source is exhausted.

    Rows are sorted by mix position, so each output file holds a contiguous range with every
    source at its target weight. Null is treated as a source of its own.
    """
    mixed = mix_sources(
        _pack_rows(docs, "doc_id", "source"), compute_tempered_weights(docs)
    )
    return mixed.where("in_mix").orderBy("position").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` and a round-trip flag, treating null text as empty."""
    return encode_and_decode(docs, load_standard_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_target_weights),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir), docs)
    return docs
