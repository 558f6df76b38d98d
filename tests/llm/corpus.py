"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SYLLABLES = "ba de fi go hu ka le mi no pu ra sé ti vo zü".split()


def make_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_text(seed: int, n_words: int) -> str:
    return " ".join(make_words(seed, n_words))


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, n_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from the rows with at most `n_partitions` partitions."""
    spark_schema = DataType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(n_partitions)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: lit("extra") for name in ("id", "_0", "a.b", *names)})
