from types import SimpleNamespace

import pytest

from ebbline import workspace
from ebbline.session import map_concurrently
from ebbline.sources import files


def make_fake_cluster_session(conf):
    """Create a fake cluster SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(
        {workspace.CHECKPOINT_DIR_KEY: "hdfs:///scratch"}
    )
    assert workspace.get_shared_dir(session) == "hdfs:///scratch"


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(make_fake_cluster_session({}))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [path] = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def materialize_range(num_rows):
        [path] = workspace.materialize(
            spark.range(num_rows, numPartitions=1)
        ).inputFiles()
        return path

    unscoped_path = materialize_range(1)
    with workspace.scratch_scope(spark):
        scoped_paths = [
            materialize_range(2),
            *map_concurrently(spark, materialize_range, [3]),
        ]
    assert [files.exists(spark, path) for path in (unscoped_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
