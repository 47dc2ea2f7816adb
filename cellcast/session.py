"""Session settings and shared folders.

The jobs read two folders from the session rather than choosing them:
``spark.checkpoint.dir`` (where lineage is cut) and ``cellcast.output.root``
(where logs, models and stores are written). On a cluster both must name a
shared file system; without an output root, results go to a folder beside the
session's checkpoints, which every executor can reach. Only a session in a
single process gets fresh scratch folders, so that tests and single-machine
runs work unconfigured.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "cellcast.output.root"

# Settings the jobs are written for; builder() applies them to new sessions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def builder(master: str = "local[*]", shuffle_partitions: int = 8) -> SparkSession.Builder:
    b = SparkSession.builder.master(master).appName("cellcast")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))


def _is_local(spark: SparkSession) -> bool:
    """Whether all tasks run in this process; a local-cluster has executors with folders of their own."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a scratch folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        conf = _scratch("cellcast-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """The folder jobs write their results under (``cellcast.output.root``)."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    root = _scratch("cellcast-out-") if _is_local(spark) else f"{checkpoint_dir(spark).rstrip('/')}/cellcast-output"
    spark.conf.set(OUTPUT_ROOT_CONF, root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame that many later jobs read, in the checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a cache or a
    local checkpoint, and stops later fits from replaying the feature plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
