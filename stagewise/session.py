"""Where jobs keep files they create: the cluster's shared checkpoint folder.

Targets, quarantines, exports and stream checkpoints live under the folder
the cluster names in ``spark.checkpoint.dir``.  Each job run takes a fresh
sub-folder, so reruns never collide.  Only a local-mode session without
that setting gets a private temporary folder, which is then recorded as the
session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            d = None
    if not d:
        d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="stagewise-")
    sc.setCheckpointDir(d)
    return d


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{shared_dir(spark)}/stagewise/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new table or database name for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
