"""The streaming loader against the batch load, with links before parents."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantlake.model import MODEL_TABLES
from grantlake.plans import analytics
from grantlake.plans.load import build_model
from grantlake.sources.feeds import read_feed, read_feeds
from grantlake.streaming import views
from grantlake.streaming.loader import StreamTables, run_feed_stream, stored
from tests.handmade import write_feeds


def stage(spark, feeds_dir, folder, feed, bounds):
    """Write ``feed`` as consecutive line ranges, one file each, in order."""
    raw = read_feed(spark, feeds_dir, feed)
    for k, (lo, hi) in enumerate(bounds):
        part = raw.filter((F.col("line_no") > lo) & (F.col("line_no") <= hi))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{feed}/chunk={k:03d}")
    return f"{folder}/{feed}"


def test_stream_matches_batch_and_restarts(spark, tmp_path):
    feeds_dir = write_feeds(spark, str(tmp_path / "feeds"))
    src = str(tmp_path / "src")
    store = str(tmp_path / "store")
    derived = StreamTables(year_counts=True, company_counts=True, inventor_counts=True)
    # Links arrive first: the patent file comes only after the other feeds.
    sources = {
        "inventor_feed": stage(spark, feeds_dir, src, "inventor_feed", [(0, 5), (5, 10)]),
        "assignee_feed": stage(spark, feeds_dir, src, "assignee_feed", [(0, 6)]),
        "patent_feed": stage(spark, feeds_dir, src, "patent_feed", [(0, 2)]),
    }
    run_feed_stream(spark, sources, store, derived)
    partial = dict(tuple(r) for r in views.model_counts(spark, store).collect())
    assert partial["patents"] == 2
    # More patent rows arrive; the restarted stream resumes from its checkpoint.
    stage(spark, feeds_dir, src, "patent_feed", [(0, 2), (2, 5), (5, 8)])
    run_feed_stream(spark, sources, store, derived)
    model = build_model(read_feeds(spark, feeds_dir), detect_skew=False)
    for table in MODEL_TABLES:
        expected = model.tables()[table]
        got = stored(spark, store, table).select(*expected.columns)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty(), table
    assert views.yearly_trends(spark, store).collect() == analytics.yearly_trends(model).collect()
    assert views.top_companies(spark, store).collect() == analytics.top_companies(model).collect()
    counts = {r["inventor_id"]: r["patent_count"] for r in views.inventor_counts(spark, store).collect()}
    assert counts == {"I1": 3, "I2": 2, "I3": 2, "I4": 1}
