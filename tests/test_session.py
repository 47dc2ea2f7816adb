"""Where jobs write when the session names no output root."""

from types import SimpleNamespace

import pytest

from cellcast import session


class Conf(dict):
    def set(self, key, value):
        self[key] = value


def fake_session(master, checkpoints):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints)
    return SimpleNamespace(sparkContext=context, conf=Conf())


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[3,4,1024]"])
def test_a_cluster_writes_beside_its_checkpoints(master):
    spark = fake_session(master, "hdfs://store/checkpoints/1")
    assert session.output_root(spark) == "hdfs://store/checkpoints/1/cellcast-output"
    assert session.output_root(spark) == "hdfs://store/checkpoints/1/cellcast-output"


def test_a_named_output_root_is_used():
    spark = fake_session("yarn", "hdfs://store/checkpoints/1")
    spark.conf.set(session.OUTPUT_ROOT_CONF, "hdfs://store/out")
    assert session.output_root(spark) == "hdfs://store/out"
