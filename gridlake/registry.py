"""Job discovery and execution by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlake import models, plans, streaming
from gridlake.sources.layer import Layer
from gridlake.workspace import storing_in

Job = Callable[[SparkSession, str], DataFrame]

# These jobs write their own output, so the result does not need to be saved again.
SELF_WRITING_JOBS = ("silver_clean", "gold_master")


def jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions taking ``(spark, data_dir)``, except loaders."""
    registry = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = list(inspect.signature(fn).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if has_job_signature and not name.startswith(("_", "load_")):
                    registry[name] = fn
    return dict(sorted(registry.items()))


def run_job(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a single job on the tables in ``input_dir`` and return its output, read from storage.

    The result is written to ``output_dir`` under the job's name, alongside any other tables and
    models the job saves, so one stage's output directory can be the next stage's input. Raises
    ``MissingTableError`` if a required input table is missing.
    """
    if input_dir.rstrip("/") == output_dir.rstrip("/"):
        raise ValueError("a job must not write into the folder that it reads")
    with storing_in(output_dir):
        result = jobs()[name](spark, input_dir)
    if name in SELF_WRITING_JOBS and file_format == "parquet":
        return result
    return Layer(spark, output_dir).save(name, result, file_format)
