"""Publishing a set of tables together, or not at all.

Each run writes its tables into a fresh snapshot folder under a root; only
after every table is written does a small pointer file (``_CURRENT``) switch
to the new snapshot. Readers always follow the pointer, so they see either
the previous complete set or the new complete set, never a mix. A rerun
writes a new snapshot and replaces the previous one by moving the pointer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantlake.session import ensure_checkpoint_dir, new_run_folder
from grantlake.sinks.files import read_text, write_text

POINTER = "_CURRENT"


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return its row count, observed during the write.

    A ``_SUCCESS`` file in the folder says that the write has ended.
    """
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared folder and read it back.

    Whoever uses the result several times computes it once, and Spark plans
    with its real size.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_result(df: DataFrame) -> DataFrame:
    """A bounded, ordered result computed once; its rows keep their order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.coalesce(1).checkpoint(eager=True)


def new_snapshot(root: str) -> str:
    """A fresh snapshot folder name under ``root``."""
    return f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, snapshot: str) -> None:
    """Make ``snapshot`` the current one under ``root``."""
    write_text(spark, f"{root.rstrip('/')}/{POINTER}", snapshot)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """The published snapshot folder under ``root`` (None before the first publish)."""
    text = read_text(spark, f"{root.rstrip('/')}/{POINTER}")
    return text.strip() if text else None


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` of the current snapshot under ``root``.

    Pass the table's ``schema`` to read an empty or partitioned table without
    schema inference.
    """
    snap = current_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{snap}/{name}")
