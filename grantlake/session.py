"""Where jobs keep their working data.

Iterative operators cut lineage with reliable checkpoints, and jobs write
their tables under a run folder. Both live in the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared folder for checkpoints and work tables."""


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring it from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not _is_local(spark):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
        conf = tempfile.mkdtemp(prefix="grantlake-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    shared_folder(spark)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's tables, under the shared folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_folder(spark)
    return f"{base.rstrip('/')}/grantlake-{purpose}-{uuid.uuid4().hex[:12]}"
