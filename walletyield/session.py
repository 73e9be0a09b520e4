"""Session helpers: where jobs put intermediate tables.

Jobs that must cut lineage (to overwrite a table they also read, or to fix a
result before publishing it) write a staged copy under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Each staged copy gets a
fresh sub-folder, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a temporary folder; on a cluster that would not be shared, so it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="walletyield-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder for ``purpose``."""
    return f"{checkpoint_root(spark)}/walletyield/{purpose}-{uuid.uuid4().hex}"
