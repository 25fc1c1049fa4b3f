"""Where jobs keep their working files.

Jobs that write intermediate or output tables place them under the shared folder
that the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one is given a fresh temporary folder; on a cluster the
    setting is required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        root = tempfile.mkdtemp(prefix="staffwise-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "staffwise", f"{job}-{uuid.uuid4().hex[:12]}")
