"""Five-stage pipeline that turns raw documents into shuffled token ids.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its result is materialized as Parquet in the shared directory, so no stage is computed twice.
All stages except the last preserve their input columns, including any extra ones. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridlake.llm.byte_bpe import ByteBpe, encode_texts
from gridlake.llm.jobs import fit_quality_model
from gridlake.llm.mixing import compute_sampling_rates, replicate
from gridlake.llm.near_duplicates import drop_near_duplicates
from gridlake.llm.quality import keep_resampled
from gridlake.llm.repeats import remove_repeats
from gridlake.llm.tables import PassthroughTable, read_table, stored


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, dropping those with null or blank text."""
    return keep_resampled(docs, fit_quality_model(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 51 words and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents with nothing removed are unchanged.
    """
    passthrough = PassthroughTable(docs)
    text_column = passthrough["text"]
    deduped_df = remove_repeats(
        passthrough.table,
        min_words=51,
        id_column=passthrough["doc_id"],
        text_column=text_column,
    )
    n_chars = f"if(n_removed = 0, {passthrough['n_chars']}, length({text_column}))"
    return passthrough.restore(
        deduped_df.filter((col("n_removed") == 0) | col(text_column).rlike(r"\S")),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    passthrough = PassthroughTable(docs)
    columns = {
        "id_column": passthrough["doc_id"],
        "source_column": passthrough["source"],
    }
    return passthrough.restore(
        replicate(passthrough.table, compute_sampling_rates(docs), **columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 of their decoded bytes. Null text has no ids."""
    return encode_texts(docs, ByteBpe(), round_trip=True).selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
