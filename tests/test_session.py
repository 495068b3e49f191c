from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.session import (
    CHECKPOINT_DIR,
    run_concurrently,
    materialize,
    shared_folder,
)
from holdfast.sources.tables import Warehouse


def make_stub_session(master: str, settings: dict) -> SimpleNamespace:
    """Build a minimal SparkSession stub for testing ``shared_folder``."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        shared_folder(make_stub_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(make_stub_session("yarn", {}))


def test_local_session_creates_and_reuses_checkpoint_dir():
    session = make_stub_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session)
    assert Path(shared_folder(session)).is_dir()


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    lineage = materialize(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert Warehouse(spark).path.startswith(shared_folder(spark))
    assert Warehouse(spark).path != Warehouse(spark).path


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
