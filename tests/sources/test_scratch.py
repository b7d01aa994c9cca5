from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tablewright.sources.outputs import (
    OutputFolder,
    has_parameters,
    load_parameters,
    save_parameters,
)
from tablewright.sources.scratch import (
    Workspace,
    checkpoint,
    materialize_table,
    ensure_checkpoint_dir,
    stage_to_parquet,
)


def make_stub_session(master, checkpoint_dir=None):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in stage_to_parquet(spark.range(5)).inputFiles()
    )
    assert OutputFolder(spark).root.startswith(checkpoint_dir)
    checkpointed_df = checkpoint(spark.range(5))
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 5


def test_workspace_deletes_only_its_staged_tables(spark):
    with Workspace(spark) as workspace:
        staged_df = workspace.stage(spark.range(5).repartition(2))
        materialized_df = materialize_table(staged_df.where("id > 2"))
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files) and materialized_df.count() == 2


def test_cluster_session_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "/shared/checkpoints/")
    assert ensure_checkpoint_dir(session) == "/shared/checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "/shared/checkpoints/"
    )


@pytest.mark.parametrize(
    ("in_use", "is_moved"),
    [("file:/shared/a1b2", False), ("file:/elsewhere/a1b2", True)],
)
def test_config_overrides_existing_checkpoint_dir(in_use, is_moved):
    session = make_stub_session("yarn", "file:///shared/")
    session.sparkContext.getCheckpointDir.return_value = in_use
    ensure_checkpoint_dir(session)
    assert session.sparkContext.setCheckpointDir.called == is_moved


def test_checkpoint_dir_config_is_optional_only_in_local_mode():
    assert Path(ensure_checkpoint_dir(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_stub_session("yarn"))


def test_parameters_round_trip_without_deleting_other_files(spark, tmp_path):
    parameters = {"weights": [0.1 + 0.2, 1e-300], "name": "é\n", "unit": None}
    (tmp_path / "notes.txt").touch()
    assert not has_parameters(spark, str(tmp_path))
    save_parameters(spark, parameters, str(tmp_path))
    assert (
        has_parameters(spark, str(tmp_path))
        and load_parameters(spark, str(tmp_path)) == parameters
    )
    assert (tmp_path / "notes.txt").exists()
