"""Where jobs keep state: the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Jobs that write tables, checkpoints, streaming state or models keep them below this
    folder, which every executor can reach; a machine-local temporary folder would not
    survive the loss of an executor. Only a session on a local master, where one machine does
    everything, gets a fresh temporary folder when none is set.
    """
    context = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not d and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vaultlens-checkpoints-"))
        d = context.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return d.rstrip("/")
