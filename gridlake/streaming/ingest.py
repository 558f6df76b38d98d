"""Streaming ingestion of delivered CSV files into the bronze layer."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridlake.functions.expressions import aliased_exprs
from gridlake.sources import files
from gridlake.sources.catalog import load_table
from gridlake.sources.deliveries import QUARANTINE_COLUMNS, records
from gridlake.sources.keyed_table import Batch, KeyedTable
from gridlake.streaming.replay import replay
from gridlake.workspace import checkpointed, output_folder

IS_ACCEPTED = "line_no > 1 AND reason IS NULL"
IS_REJECTED = "line_no > 1 AND reason IS NOT NULL"


def ingest_files(
    deliveries_df: DataFrame, bronze_dir: str, quarantine_dir: str, ledger: KeyedTable
) -> DataStreamWriter:
    """Append each file's records to its dataset folder exactly once and record it in the ledger.

    Cells are stored as strings alongside the file's header; use ``to_typed_columns`` to cast them.
    The ledger, keyed by ``file_id``, tracks which files have been processed. Each batch is written
    to a staging folder, committed to the ledger, and only then published. This keeps the data and
    the ledger consistent after a crash at any point, even on restart from a new checkpoint.
    """
    spark = deliveries_df.sparkSession

    def get_staging_path(folder: str, batch: Batch) -> str:
        return f"{folder}/_staged/{batch.writer}-{batch.number}"

    def write_to_staging(df: DataFrame, folder: str, batch: Batch) -> None:
        df.write.parquet(
            get_staging_path(folder, batch), mode="overwrite", partitionBy="dataset"
        )

    def publish_committed_batches() -> None:
        for folder, batch in product(
            (bronze_dir, quarantine_dir), ledger.last_batches()
        ):
            for name in files.list_names(spark, get_staging_path(folder, batch)):
                if name.startswith("dataset="):
                    files.make_folder(spark, f"{folder}/{name}")
                    target_path = f"{folder}/{name}/batch={batch.writer}-{batch.number}"
                    files.rename(
                        spark, f"{get_staging_path(folder, batch)}/{name}", target_path
                    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch.of_stream(batch_df, batch_id)
        publish_committed_batches()
        if batch in ledger.last_batches():
            return
        processed_ids_df = ledger.lookup(batch_df.select("file_id")).select("file_id")
        new_files_df = batch_df.join(
            processed_ids_df, "file_id", "left_anti"
        ).dropDuplicates(["file_id"])
        lines_df = checkpointed(records(new_files_df, header_lines=True))
        accepted_df = lines_df.filter(IS_ACCEPTED).select(
            "file_id", "line_no", "dataset", "header", "cells"
        )
        write_to_staging(accepted_df, bronze_dir, batch)
        write_to_staging(
            lines_df.filter(IS_REJECTED).select(*QUARANTINE_COLUMNS),
            quarantine_dir,
            batch,
        )
        file_stats_df = lines_df.groupBy("file_id", "dataset").agg(
            *aliased_exprs(
                n_stored=f"count_if({IS_ACCEPTED})",
                n_rejected=f"count_if({IS_REJECTED})",
                n_null_cells=f"sum(if({IS_ACCEPTED}, size(header) - size(array_compact(cells)), 0))",
            )
        )
        ledger.replace(file_stats_df, batch)
        publish_committed_batches()

    return deliveries_df.writeStream.foreachBatch(process_batch)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into the bronze layer and return the ledger."""
    output_dir = output_folder(spark)
    ledger = KeyedTable(spark, f"{output_dir}/ledger", ["file_id"])
    replay(
        lambda deliveries_df: ingest_files(
            deliveries_df, f"{output_dir}/bronze", f"{output_dir}/quarantine", ledger
        ),
        load_table(spark, data_dir, "raw_files"),
    )
    return ledger.read()
