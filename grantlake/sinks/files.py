"""Small file-system helpers over Hadoop's FileSystem API.

Using Hadoop's API (through the session's JVM) keeps the helpers valid for
any storage the cluster can reach, not only local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` through a temporary name and a rename."""
    fs, final = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # One overwriting rename, so that a reader finds either the old or the new text.
    overwrite = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    options[0] = overwrite
    target = fs.makeQualified(final)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    context.rename(fs.makeQualified(tmp), target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of ``path``, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def finished_folders(spark: SparkSession, table: str) -> list[str]:
    """Names of the folders directly under ``table`` that a Spark job has written to the end."""
    fs, pattern = _fs(spark, f"{table}/*/_SUCCESS")
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(pattern) or [])


def move_single_part(spark: SparkSession, folder: str, suffix: str, target: str) -> bool:
    """Move the one ``part-*`` file of a Spark output ``folder`` to ``target``.

    Returns False when the folder holds no part file. The folder, created by
    the caller's own write just before, is removed afterwards.
    """
    fs, dir_path = _fs(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(dir_path) if s.getPath().getName().startswith("part-")]
    parts = [p for p in parts if p.getName().endswith(suffix)] or parts
    _, final = _fs(spark, target)
    if fs.exists(final):
        fs.delete(final, False)
    moved = False
    if parts:
        fs.rename(parts[0], final)
        moved = True
    fs.delete(dir_path, True)
    return moved
