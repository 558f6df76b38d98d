from __future__ import annotations

from types import SimpleNamespace

import pytest

from gridlake.sources import files
from gridlake.workspace import (
    discarding_scratch,
    output_folder,
    run_concurrently,
    scratch_folder,
    shared_folder,
)


def make_fake_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_folders_are_unique_and_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = scratch_folder(session, "job")
    second_path = scratch_folder(session, "job")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/gridlake/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {}))


def test_local_session_reuses_temporary_folder():
    session = make_fake_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session)


def test_run_concurrently_finishes_remaining_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(6 // n), [0, 2, 3])
    assert sorted(results) == [2, 3]


def test_discarding_scratch_removes_only_its_own_folders_even_on_error(spark):
    def write_part_file(path: str) -> str:
        files.write_text(spark, f"{path}/part", "rows")
        return path

    unscoped_path = scratch_folder(spark, "result")
    with pytest.raises(ZeroDivisionError), discarding_scratch(spark):
        retained_paths = [
            write_part_file(unscoped_path),
            write_part_file(output_folder(spark)),
        ]
        outer_path = write_part_file(scratch_folder(spark, "outer"))
        with discarding_scratch(spark):
            inner_path = write_part_file(scratch_folder(spark, "inner"))
            scratch_folder(spark, "never-written")
        assert files.exists(spark, outer_path) and not files.exists(spark, inner_path)
        raise ZeroDivisionError
    assert not files.exists(spark, outer_path)
    assert all(files.exists(spark, f"{path}/part") for path in retained_paths)
