"""Tests for the shared checkpoint directory and size-based join strategy selection."""

import threading
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation

from curbline import workspace


def make_stub_session(master: str, conf: dict):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        workspace.new_scratch_path(session, "work") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/work-") and first_path != second_path


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert workspace.get_checkpoint_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(make_stub_session("yarn", {}))


def test_total_is_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_METRICS_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(
        Observation, "get", property(lambda self: threading.Event().wait())
    )
    assert workspace.checkpoint_with_total(spark.range(5), "id")[1] == 10


@pytest.mark.parametrize(
    "limit, strategy", [(200_000, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, capsys, limit, strategy
):
    session = spark.newSession()
    session.conf.set(workspace.BROADCAST_LIMIT_SETTING, limit)
    lookup_df = workspace.prepare_lookup_table(
        session.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    )
    session.range(10**9).join(lookup_df, "id").explain()
    assert strategy in capsys.readouterr().out
