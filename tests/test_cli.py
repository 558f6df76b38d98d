from __future__ import annotations

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from gridlake.cli import main
from gridlake.plans.drivers import driver_win_rates
from gridlake.plans.report import REPORT_TABLES
from gridlake.plans.summaries import driver_averages
from gridlake.registry import jobs
from gridlake.sources.catalog import DATASETS
from gridlake.sources.layer import Layer
from tests.support import assert_same_table


def dataset_options(csv_dir):
    return [f"--{name.replace('_', '-')}={csv_dir}/{name}*.csv" for name in DATASETS]


def test_builds_report_from_csv_and_runs_job_on_silver(
    spark, small_dir, tmp_path, capsys
):
    for name in DATASETS:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pyarrow.csv.write_csv(table, tmp_path / f"{name}.csv")
    root = tmp_path / "lake"
    main(["build", str(root), *dataset_options(tmp_path)])
    assert "is_podium" in capsys.readouterr().out
    report = Layer(spark, str(root / "report"))
    assert all(not report.load(name).isEmpty() for name in REPORT_TABLES)
    assert_same_table(report.load("driver_summary"), driver_averages(spark, small_dir))

    main(["job", "driver_win_rates", str(root / "silver"), "--out", report.folder])
    assert_same_table(
        report.load("driver_win_rates"), driver_win_rates(spark, small_dir)
    )


def test_exits_on_stage_failure(spark, small_dir, tmp_path):
    for file in pd.read_parquet(f"{small_dir}/raw_files.parquet").itertuples():
        for suffix in "ab":
            (tmp_path / f"{file.dataset}-{file.file_id}{suffix}.csv").write_text(
                file.csv_text
            )
    options = [*dataset_options(tmp_path), "--mixed-headers", "--strict"]
    with pytest.raises(SystemExit, match="the gold stage failed: repeated keys"):
        main(["build", f"{tmp_path}/lake", *options])


def test_malformed_file_aborts_build_before_any_write(spark, tmp_path):
    (tmp_path / "race_results.csv").write_text('race_id,driver_name\n1,"Ann\n2,Bo\n')
    with pytest.raises(
        SystemExit, match="bronze stage failed: broken_quoting in .*race_results"
    ):
        main(["build", f"{tmp_path}/lake", *dataset_options(tmp_path)])
    assert not (tmp_path / "lake").exists()


def test_each_stage_runs_standalone_on_upstream_layer(
    spark, small_dir, tmp_path, capsys
):
    layer_dir = small_dir
    for name in ("bronze_ingest", "silver_clean", "gold_master", "schema_profile"):
        main(["job", name, layer_dir, "--out", layer_dir := f"{tmp_path}/{name}"])
    assert (
        f"stored {tmp_path}/gold_master/master_table.parquet" in capsys.readouterr().out
    )
    assert Layer(spark, layer_dir).load("schema_profile").count() >= 82
    with pytest.raises(SystemExit, match="no table race_results"):
        main(["job", "gold_master", layer_dir, "--out", f"{tmp_path}/again"])


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(jobs())
