"""Data quality metrics for the results stream, aggregated by publication date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridlake.functions.expressions import aliased_exprs
from gridlake.plans.racing import in_range
from gridlake.sources.catalog import load_table
from gridlake.sources.keyed_table import Batch, KeyedTable
from gridlake.streaming.copies import deduplicate_stream
from gridlake.streaming.replay import replay
from gridlake.workspace import checkpointed, output_folder

DAY = "CAST(published_at AS date)"

# Maps each metric to the SQL predicate for the rows it counts.
QUALITY_CHECKS = {
    "n_no_driver": "driver_name IS NULL",
    "n_no_position": "position IS NULL",
    "n_out_of_range": f"NOT {in_range('position')} OR NOT {in_range('points')}",
    "n_late": f"datediff({DAY}, race_date) > 1",
}


def maintain_daily_health(
    results_df: DataFrame, report_table: KeyedTable
) -> DataStreamWriter:
    """Maintain row, duplicate and failed-check counts per ``published_on`` in ``report_table``.

    The counts come from the stream's checkpointed state and would overwrite those of other writers,
    so a report written manually or from a different checkpoint is rejected.
    """
    arrivals_df = results_df.select(
        *aliased_exprs(published_on=DAY, is_arrival="true", **QUALITY_CHECKS)
    )
    distinct_df = deduplicate_stream(results_df).select(
        *aliased_exprs(published_on=DAY, is_arrival="false")
    )
    daily_counts_df = (
        arrivals_df.unionByName(distinct_df, allowMissingColumns=True)
        .groupBy("published_on")
        .agg(
            *aliased_exprs(
                n_rows="count_if(is_arrival)",
                n_duplicates="count_if(is_arrival) - count_if(NOT is_arrival)",
                **{name: f"count_if({name})" for name in QUALITY_CHECKS},
            )
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch.of_stream(batch_df, batch_id)
        if any(
            committed.writer != batch.writer
            for committed in report_table.last_batches()
        ):
            raise ValueError(
                f"{report_table.folder} holds counts of another writer; use a new folder"
            )
        # Materialize the batch even if it is already committed, or Spark will not save its state.
        report_table.replace(checkpointed(batch_df), batch)

    return daily_counts_df.writeStream.outputMode("update").foreachBatch(process_batch)


def stream_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the results through the data quality checks and return the report."""
    report_table = KeyedTable(
        spark, output_folder(spark, "daily-health"), ["published_on"]
    )
    race_results_df = load_table(spark, data_dir, "race_results")
    replay(
        lambda results_df: maintain_daily_health(results_df, report_table),
        race_results_df,
    )
    return report_table.read()
