"""Jobs that run the corpus operators with production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridlake.llm.byte_bpe import ByteBpe, encode_texts
from gridlake.llm.graph_search import find_nearest_neighbours
from gridlake.llm.mixing import compute_sampling_rates, replicate
from gridlake.llm.near_duplicates import cluster_near_duplicates
from gridlake.llm.quality import ImportanceModel, fit_importance_model, resample
from gridlake.llm.repeats import remove_repeats
from gridlake.llm.style_tree import extract_main_text
from gridlake.llm.tables import read_table
from gridlake.llm.url_rules import apply_url_rules
from gridlake.llm.vector_duplicates import cluster_embeddings
from gridlake.llm.vectors import Vectors

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def fit_quality_model(docs_df: DataFrame, data_dir: str) -> ImportanceModel:
    """Fit an importance model on ``docs_df``, targeting the documents labelled high quality."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return fit_importance_model(docs_df, labels_df.filter("quality = 1"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by similarity to the high-quality set and flag whether it is sampled."""
    docs_df = read_table(spark, data_dir, "documents")
    return resample(docs_df, fit_quality_model(docs_df, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs_df = read_table(spark, data_dir, "documents")
    return replicate(docs_df, compute_sampling_rates(docs_df))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    docs_df = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs_df, ByteBpe(), packed=True, offsets=True, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "coalesce(try_element_at(token_ends, -1), 0) AS n_chars_covered",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    rules_df = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; return per-document removal counts and a digest of the rest.

    A repeated passage of over 50 words may be under 400 bytes, so its bytes are counted separately.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), report_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "n_passage_bytes",
    )


def text_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is a multiple of 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries = Vectors.of(embeddings_df.filter("vec_id % 20 = 0"))
    return find_nearest_neighbours(Vectors.of(embeddings_df), queries)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.95, and keep one per connected component."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))
