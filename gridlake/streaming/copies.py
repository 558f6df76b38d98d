"""Deduplication for streams of published record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.functions.fingerprints import row_fingerprint
from gridlake.operators.columns import derive


def deduplicate_stream(df: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Drop duplicate rows and add an ``event_time`` column.

    The state store holds a timestamp and a 16-byte fingerprint per row, regardless of row size.
    By default state never expires and late rows are accepted. Setting ``max_delay``, such as
    ``"60 days"``, adds a watermark that evicts older state and drops rows arriving later than that.
    """
    fingerprint = row_fingerprint(df.columns)
    keyed_df = derive(df, event_time="CAST(published_at AS timestamp)", **fingerprint)
    if not df.isStreaming:
        # Batch input needs no state, and comparing full rows can reuse its partitioning by key.
        return keyed_df.drop(*fingerprint).distinct()
    if max_delay:
        keyed_df = keyed_df.withWatermark("event_time", max_delay)
    return keyed_df.dropDuplicates(["event_time", *fingerprint]).drop(*fingerprint)
