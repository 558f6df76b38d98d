"""Embedding validation and conversion to NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from gridlake.functions.expressions import aliased_exprs, quoted
from gridlake.llm.arrays import concat_ranges
from gridlake.llm.tables import stored

IS_VALID_VECTOR = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"


@dataclass(frozen=True, eq=False)
class Vectors:
    """Materialized ``id`` and ``vector`` rows, with their count, max dimension and max absolute value."""

    table: DataFrame
    count: int
    width: int
    magnitude: float

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
    ) -> Vectors:
        """Build from the rows that have an integer id and a finite, non-zero vector.

        Rows are deduplicated by id, keeping the lexicographically largest vector. Shorter vectors
        are treated as zero-padded. Other columns are ignored.
        """
        valid_df = stored(
            df.selectExpr(
                f"bigint({quoted(id_column)}) AS id",
                f"CAST({quoted(vector_column)} AS array<double>) AS vector",
            )
            .filter(f"id IS NOT NULL AND {IS_VALID_VECTOR}")
            .groupBy("id")
            .agg(*aliased_exprs(vector="max(vector)"))
        )
        count, width, magnitude = valid_df.selectExpr(
            "count(*)",
            "max(size(vector))",
            "max(greatest(array_max(vector), -array_min(vector)))",
        ).first()
        return cls(valid_df, count, width or 1, magnitude or 1.0)

    def sample(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample up to ``size`` rows deterministically by id hash and return their ids and matrix."""
        rows = self.table.orderBy(xxhash64("id")).limit(size).toArrow()
        return rows["id"].to_numpy(), to_matrix(rows["vector"], self.width)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    flat_indices = concat_ranges(np.arange(len(matrix)) * matrix.shape[1], lengths)
    matrix.ravel()[flat_indices] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length in float64, rescaling first to avoid overflow and underflow."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
