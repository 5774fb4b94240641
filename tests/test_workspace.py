from types import SimpleNamespace

import pytest

from skerry.concurrency import map_concurrently
from skerry.session import using_settings
from skerry.workspace import scratch_folder, shared_folder


def session_without_checkpoints(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert shared_folder(session) == "hdfs:///work"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_checkpoints(master, {}))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and first.startswith(shared_folder(spark))


def test_using_settings_restores_conf_after_error(spark):
    with pytest.raises(KeyError), using_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.test.new": "1"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.test.new", None) is None


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
