"""Test store guarantees, the catalog and the database connector."""

from types import SimpleNamespace

import pytest

from labmart.session import new_scratch_path


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(mock_spark, "work").startswith(
        "hdfs:///shared/labmart/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=mock_context, conf={}), "work")
