"""Queries that run each operator on its full input table with production parameters."""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import flatten_list_array, counts_to_offsets
from shoptrail.llm.bpe import Vocabulary, decode_tokens, encode_texts
from shoptrail.llm.embedding_dedup import near_duplicate_vectors
from shoptrail.llm.jaccard import jaccard_components
from shoptrail.llm.language import identify_languages, train_network
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.lm_scoring import score_texts, train_language_model
from shoptrail.llm.mixing import mix_sources, compute_tempered_weights
from shoptrail.llm.page_diff import extract_main_text
from shoptrail.llm.personal_data import (
    DISCOVERED_KIND,
    VALIDATED_KINDS,
    find_personal_data,
)
from shoptrail.llm.top_k import quantize, top_inner_products
from shoptrail.sources.files import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_held_out(num_folds: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(2).alias("held_out")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 80%."""
    return jaccard_components(
        read_input(spark, data_dir, "documents"), shingle_words=5, percent=80
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_input(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared_lines")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_input(spark, data_dir, "embeddings"), threshold=0.98
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's PII spans, with a digest of the validated spans."""

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
            ),
            ",",
        )

    validated = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, VALIDATED_KINDS),
        F.sha2(format_spans(validated), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_input(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(7), "text"
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on three of four folds."""
    docs = read_input(spark, data_dir, "documents")
    network = train_network(docs.where(~_is_held_out(4)))
    return identify_languages(docs, network).select(
        "doc_id", _is_held_out(4), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by fixed-point inner product for every 50th ID."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), scale=256).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions and locate its standard license phrases."""
    return scan_licenses(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a training order that downweights large sources."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_tempered_weights(docs))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""

    @F.arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        ids, counts = flatten_list_array(token_ids)
        sequences = (
            ids[start:end].astype("<u4")
            for start, end in pairwise(counts_to_offsets(counts))
        )
        return pa.array(
            [hashlib.sha256(seq).hexdigest() for seq in sequences], pa.string()
        )

    vocabulary = load_standard_vocabulary()
    encoded = encode_texts(read_input(spark, data_dir, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
