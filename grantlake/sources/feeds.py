"""Raw patent feeds: declared schemas and readers.

A feed is a table landed from a tab-separated file: nullable strings exactly as
the file carried them, plus ``line_no``, the row's 1-based position in its file.
"First row" always means smallest ``line_no``.

Feeds are read by column name against a declared all-string schema. Extra
columns are ignored; an absent optional column reads as null; an absent
required column raises :class:`MissingFeedColumn` naming it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from grantlake.functions.nulls import NULL_TOKENS

PATENT_FEED = "patent_feed"
INVENTOR_FEED = "inventor_feed"
ASSIGNEE_FEED = "assignee_feed"
LOCATION_FEED = "location_feed"

# Column names of each feed, in file order, after line_no.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    PATENT_FEED: (
        "patent_id",
        "patent_type",
        "patent_date",
        "patent_title",
        "patent_abstract",
        "wipo_kind",
        "num_claims",
        "withdrawn",
        "filename",
    ),
    INVENTOR_FEED: (
        "patent_id",
        "inventor_sequence",
        "inventor_id",
        "disambig_inventor_name_first",
        "disambig_inventor_name_last",
        "gender_code",
        "location_id",
    ),
    ASSIGNEE_FEED: (
        "patent_id",
        "assignee_sequence",
        "assignee_id",
        "raw_assignee_individual_name_first",
        "raw_assignee_individual_name_last",
        "raw_assignee_organization",
        "assignee_type",
        "location_id",
    ),
    LOCATION_FEED: (
        "location_id",
        "disambig_city",
        "disambig_state",
        "disambig_country",
        "latitude",
        "longitude",
    ),
}

# Columns without which a feed cannot be loaded at all.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    PATENT_FEED: ("patent_id", "patent_date"),
    INVENTOR_FEED: ("patent_id", "inventor_id"),
    ASSIGNEE_FEED: ("patent_id", "assignee_id"),
    LOCATION_FEED: ("location_id",),
}


class MissingFeedColumn(ValueError):
    """A feed lacks a column the load cannot do without."""


class MissingFeed(FileNotFoundError):
    """A feed file or folder does not exist."""


def feed_schema(feed: str, with_line_no: bool = True) -> StructType:
    """Declared schema of ``feed``: ``line_no`` bigint, then nullable strings."""
    fields = [StructField(c, StringType(), True) for c in FEED_COLUMNS[feed]]
    if with_line_no:
        fields.insert(0, StructField("line_no", LongType(), False))
    return StructType(fields)


def conform(df: DataFrame, feed: str) -> DataFrame:
    """Project ``df`` onto the declared schema of ``feed`` by column name.

    Extra columns are dropped, absent optional columns become null strings,
    and absent required columns (or ``line_no``) raise MissingFeedColumn.
    Non-string source columns are cast to string; ``line_no`` to bigint.
    """
    present = set(df.columns)
    for required in ("line_no",) + REQUIRED_COLUMNS[feed]:
        if required not in present:
            raise MissingFeedColumn(f"{feed} has no column '{required}'")
    # One SQL projection (a single call into the JVM) rather than one
    # Column object per field.
    exprs = ["CAST(line_no AS BIGINT) AS line_no"]
    for name in FEED_COLUMNS[feed]:
        source = f"`{name}`" if name in present else "NULL"
        exprs.append(f"CAST({source} AS STRING) AS `{name}`")
    return df.selectExpr(*exprs)


def feed_path(feeds_dir: str, feed: str) -> str:
    """Location of ``feed`` inside ``feeds_dir`` (a Parquet file or folder)."""
    return f"{feeds_dir.rstrip('/')}/{feed}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.removeprefix("file:"))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_feed(
    spark: SparkSession,
    feeds_dir: str,
    feed: str,
    *,
    skip_missing: bool = False,
) -> DataFrame:
    """Read one raw feed as stored, conformed to its declared schema.

    Null tokens are *not* applied here; see :func:`clean_feed`. With
    ``skip_missing`` an absent feed reads as an empty table instead of raising.
    """
    path = feed_path(feeds_dir, feed)
    if not _exists(spark, path):
        if skip_missing:
            return spark.createDataFrame([], feed_schema(feed))
        raise MissingFeed(f"feed {feed} not found at {path}")
    return conform(spark.read.parquet(path), feed)


def clean_feed(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn every null token of a conformed feed into a real null.

    Built as one SQL projection (a single call into the JVM). The ``IN`` list
    is planned as a hash-set lookup, so each field costs one probe per row.
    """
    listed = ", ".join(sql_string(t) for t in tokens)
    exprs = []
    for f in df.schema.fields:
        name = f"`{f.name}`"
        if isinstance(f.dataType, StringType):
            exprs.append(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Feeds:
    """The four raw feeds, conformed and with null tokens applied."""

    patents: DataFrame
    inventors: DataFrame
    assignees: DataFrame
    locations: DataFrame | None = None


def read_feeds(
    spark: SparkSession,
    feeds_dir: str,
    *,
    skip_missing: bool = False,
    with_locations: bool = False,
    tokens: tuple[str, ...] = NULL_TOKENS,
) -> Feeds:
    """Read the patent, inventor and assignee feeds (and optionally locations)."""

    def one(feed: str) -> DataFrame:
        raw = read_feed(spark, feeds_dir, feed, skip_missing=skip_missing)
        return clean_feed(raw, tokens)

    return Feeds(
        patents=one(PATENT_FEED),
        inventors=one(INVENTOR_FEED),
        assignees=one(ASSIGNEE_FEED),
        locations=one(LOCATION_FEED) if with_locations else None,
    )
