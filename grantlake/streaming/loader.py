"""Keeping the model current while the feeds stream in.

The feeds arrive as Parquet files in one folder per feed, in line-number
order. They are read with Structured Streaming (``readStream``), mapped onto
one common row shape and unioned, so each micro-batch may hold rows of any
feed in any mix. ``foreachBatch`` merges every micro-batch into append-only
keyed tables (see :mod:`grantlake.operators.merge`):

* entity rows are inserted only for unseen keys (first row wins, because
  rows arrive in line order and each batch keeps its smallest line per key);
* link rows whose patent or entity has not arrived yet wait in a pending
  table and are matched again on every later batch;
* per-year, per-company and per-inventor counts of the rows that a batch newly
  inserts are appended, and summed when they are read.

Every write is keyed by the micro-batch id, so a batch re-run after a failure
replaces its own partial output; the stream's checkpoint records which
batches are done, so a restarted query resumes without loss or double counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.names import full_name
from grantlake.functions.nulls import NULL_TOKENS
from grantlake.model import COMPANIES, INVENTORS, MAX_NAME_LENGTH, PATENT_COMPANIES, PATENT_INVENTORS, PATENTS
from grantlake.operators.dedup import first_row_by_key
from grantlake.operators.merge import KeyedStore, new_keys_only
from grantlake.plans.load import clean_patents, valid_key
from grantlake.sources.feeds import ASSIGNEE_FEED, INVENTOR_FEED, PATENT_FEED, feed_schema

ENVELOPE = ["feed", "line_no", "patent_id", "entity_id", "a", "b"]

_SHAPES = {
    PATENT_FEED: ("patent_id", None, "patent_title", "patent_date"),
    INVENTOR_FEED: ("patent_id", "inventor_id", "disambig_inventor_name_first", "disambig_inventor_name_last"),
    ASSIGNEE_FEED: ("patent_id", "assignee_id", "raw_assignee_organization", None),
}

YEAR_COUNTS = "year_counts"
COMPANY_COUNTS = "company_counts"
INVENTOR_COUNTS = "inventor_counts"


def feed_stream(spark: SparkSession, feed: str, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """One feed folder as a stream in the common row shape, null tokens applied."""
    reader = spark.readStream.schema(feed_schema(feed))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(folder)
    pid, eid, a, b = _SHAPES[feed]
    shaped = raw.select(
        F.lit(feed).alias("feed"),
        "line_no",
        F.col(pid).alias("patent_id"),
        (F.col(eid) if eid else F.lit(None).cast("string")).alias("entity_id"),
        F.col(a).alias("a"),
        (F.col(b) if b else F.lit(None).cast("string")).alias("b"),
    )
    return shaped.replace(list(NULL_TOKENS), None, subset=["patent_id", "entity_id", "a", "b"])


@dataclass
class StreamTables:
    """Which derived count tables a stream keeps current."""

    year_counts: bool = False
    company_counts: bool = False
    inventor_counts: bool = False


class StreamMerger:
    """The ``foreachBatch`` function: merges one micro-batch into the store."""

    def __init__(self, store_root: str, derived: StreamTables):
        self.store_root = store_root
        self.derived = derived

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = KeyedStore(spark, self.store_root)
        batch = batch.persist()
        try:
            new_patents = self._patents(store, batch, batch_id)
            self._entities(store, batch, batch_id)
            inv_new = self._links(store, batch, batch_id, INVENTOR_FEED, PATENT_INVENTORS, INVENTORS, "inventor_id")
            com_new = self._links(store, batch, batch_id, ASSIGNEE_FEED, PATENT_COMPANIES, COMPANIES, "company_id")
            if self.derived.year_counts:
                self._add_counts(store, YEAR_COUNTS, batch_id, new_patents.filter("year > 0"), ["year"])
            if self.derived.company_counts:
                self._add_counts(store, COMPANY_COUNTS, batch_id, com_new, ["company_id"])
            if self.derived.inventor_counts:
                self._add_counts(store, INVENTOR_COUNTS, batch_id, inv_new, ["inventor_id"])
        finally:
            batch.unpersist()

    @staticmethod
    def _patents(store: KeyedStore, batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.filter(F.col("feed") == PATENT_FEED).select(
            "line_no", "patent_id", F.col("a").alias("patent_title"), F.col("b").alias("patent_date")
        )
        first = first_row_by_key(rows.filter(valid_key("patent_id")), ["patent_id"], ["patent_title", "patent_date"])
        store.insert_if_absent(PATENTS, batch_id, clean_patents(first), ["patent_id"])
        return store.read_batches(PATENTS, [batch_id])

    @staticmethod
    def _entities(store: KeyedStore, batch: DataFrame, batch_id: int) -> None:
        for feed, table, key, name in (
            (INVENTOR_FEED, INVENTORS, "inventor_id", full_name("a", "b")),
            (ASSIGNEE_FEED, COMPANIES, "company_id", F.coalesce(F.col("a"), F.lit(""))),
        ):
            rows = batch.filter((F.col("feed") == feed) & valid_key("entity_id")).select(
                "line_no", F.col("entity_id").alias(key), name.alias("name")
            )
            first = first_row_by_key(rows, [key], ["name"]).select(
                key, "name", (F.length("name") <= MAX_NAME_LENGTH).alias("loaded")
            )
            if table == INVENTORS:
                first = first.select(key, "name", F.lit("").alias("country"), "loaded")
            store.insert_if_absent(table, batch_id, first, [key])

    @staticmethod
    def _links(
        store: KeyedStore, batch: DataFrame, batch_id: int, feed: str, table: str, parents: str, key: str
    ) -> DataFrame:
        """Match this batch's and all pending links; return the rows newly inserted."""
        fresh = (
            batch.filter((F.col("feed") == feed) & valid_key("patent_id") & valid_key("entity_id"))
            .select("patent_id", F.col("entity_id").alias(key))
        )
        pending_table = f"pending_{table}"
        pending = _latest_version(store, pending_table, batch_id)
        candidates = fresh if pending is None else fresh.unionByName(pending)
        candidates = candidates.distinct().persist()
        patents = store.stored(PATENTS)
        entities = store.stored(parents)
        if patents is None or entities is None:
            matched = candidates.limit(0)
        else:
            matched = candidates.join(patents.select("patent_id"), "patent_id", "left_semi").join(
                entities.filter("loaded").select(key), key, "left_semi"
            )
        store.insert_if_absent(table, batch_id, matched, ["patent_id", key])
        waiting = new_keys_only(candidates, matched, ["patent_id", key])
        if entities is not None:
            # Links of a rejected entity can never match; they are dropped, not held.
            rejected = entities.filter(~F.col("loaded")).select(key)
            waiting = waiting.join(rejected, key, "left_anti")
        store.write_batch(pending_table, batch_id, waiting)
        candidates.unpersist()
        return store.read_batches(table, [batch_id])

    @staticmethod
    def _add_counts(store: KeyedStore, table: str, batch_id: int, new_rows: DataFrame, keys: Sequence[str]) -> None:
        """Append how many rows per key this batch has inserted."""
        store.write_batch(table, batch_id, new_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("patent_count")))


def _latest_version(store: KeyedStore, table: str, before: int) -> DataFrame | None:
    """The newest version (highest batch id below ``before``) of a versioned table."""
    versions = store.batches(table, before)
    return store.read_batches(table, versions[-1:]) if versions else None


def run_feed_stream(
    spark: SparkSession,
    sources: dict[str, str],
    store_root: str,
    derived: StreamTables | None = None,
    max_files_per_trigger: int | None = 1,
    checkpoint: str | None = None,
) -> None:
    """Process every file now in the ``sources`` folders, then stop.

    ``sources`` maps feed names (patent_feed, inventor_feed, assignee_feed) to
    folders. Uses the ``availableNow`` trigger, so a scheduler can rerun it as
    files keep arriving; the checkpoint makes each rerun resume where the last
    one stopped. A micro-batch takes ``max_files_per_trigger`` files of each
    feed, or with None all that have arrived.
    """
    streams = [feed_stream(spark, feed, folder, max_files_per_trigger) for feed, folder in sources.items()]
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s)
    query = (
        unioned.writeStream.foreachBatch(StreamMerger(store_root, derived or StreamTables()))
        .option("checkpointLocation", checkpoint or f"{store_root.rstrip('/')}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored(spark: SparkSession, store_root: str, table: str) -> DataFrame | None:
    """A model table kept by the stream (rejected entities left out)."""
    df = KeyedStore(spark, store_root).stored(table)
    if df is not None and "loaded" in df.columns:
        df = df.filter("loaded").drop("loaded")
    return df


def total_counts(spark: SparkSession, store_root: str, table: str, key: str) -> DataFrame | None:
    """(key, patent_count): the counts of all batches in a count table, summed."""
    counts = KeyedStore(spark, store_root).stored(table)
    return None if counts is None else counts.groupBy(key).agg(F.sum("patent_count").alias("patent_count"))
