from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from seqframe import cluster
from seqframe.sources.paths import HadoopPath


def mock_cluster_session(spark, master, conf, checkpoint_dir=None):
    """Return a mock cluster session that resolves paths through the real SparkSession."""
    session = Mock(conf=conf, _jvm=spark._jvm, _jsparkSession=spark._jsparkSession)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = checkpoint_dir
    return session


@pytest.mark.parametrize(
    ("in_use", "changes"),
    [
        (None, ["/shared"]),
        ("file:/elsewhere/app", ["/shared"]),
        ("file:/shared/app", []),
    ],
)
def test_uses_configured_checkpoint_dir(spark, in_use, changes):
    session = mock_cluster_session(
        spark, "yarn", {cluster.CHECKPOINT_DIR_CONF: "/shared"}, in_use
    )
    cluster.get_shared_dir(session)
    assert [
        call.args[0] for call in session.sparkContext.setCheckpointDir.mock_calls
    ] == changes


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(spark, master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(mock_cluster_session(spark, master, {}))


def test_local_session_defaults_to_temp_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_cluster_session(spark, "local[8]", {})
    cluster.get_shared_dir(session)
    [checkpoint_dir] = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(10, numPartitions=1)
    large_df = spark.range(10**9, numPartitions=1)
    assert cluster.repartition_small_input(
        small_df
    ).rdd.getNumPartitions() == cluster.n_cores(spark)
    assert cluster.repartition_small_input(large_df) is large_df


def test_partition_count_scales_with_workload(spark):
    n_cores = cluster.n_cores(spark)
    repartitioned_df = cluster.repartition_by_workload(
        spark.range(25 * n_cores), lit(1), work_per_task=10
    )
    assert repartitioned_df.rdd.getNumPartitions() == 3 * n_cores


def test_only_temporary_checkpoints_are_deleted(spark):
    retained_df = cluster.checkpoint(spark.range(3))
    checkpoint_dir = HadoopPath(spark, cluster.get_shared_dir(spark))
    before = checkpoint_dir.names()
    with cluster.temporary_checkpoints():
        assert cluster.checkpoint(retained_df.filter("id > 0")).count() == 2
        assert len(checkpoint_dir.names()) == len(before) + 1
    assert checkpoint_dir.names() == before and retained_df.count() == 3
