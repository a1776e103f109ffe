"""Shared working folders for intermediate and output tables.

Jobs that write (reports, staged copies, catalog tables, stream state) put their
files under the folder the cluster names in ``spark.checkpoint.dir``. That folder
is shared storage on a cluster, so any executor can read what another wrote and a
lost executor does not lose data. Each call takes a fresh sub-folder, so queries
can run repeatedly and in any order without clobbering one another.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is set, local mode gets a fresh temporary folder; on a cluster this
    raises, because a machine-local folder is not visible to other executors.
    """
    try:
        sc = spark.sparkContext
    except PySparkException:
        # A Spark Connect session has no SparkContext; the server's setting applies.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a shared folder")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # Local mode runs on one machine, so a local folder is shared by all tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablelens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a shared folder "
        "(for example an HDFS or object-store path) before running jobs that write"
    )


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path below the checkpoint folder."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe unique name such as ``label_1a2b3c4d``."""
    return f"{label}_{uuid.uuid4().hex[:8]}"
