"""grantlake: patent-grant analytics on Apache Spark.

The library turns raw patent feeds (granted patents, inventors named on them,
owners named on them, and places) into a clean relational model of five tables,
and computes leaderboards, shares, trends, rankings, network measures and
reports over that model as Spark DataFrames.

Layout:

* ``sources``   - reading feeds (Parquet, zipped tab-separated text, JDBC)
* ``functions`` - column expressions (null tokens, dates, names, rounding, ranks)
* ``operators`` - reusable DataFrame operators (first-row dedup, skew-aware
  joins, top-k per group, global ranks, graph iterations, sketches, merges)
* ``plans``     - the model load and every analysis, report and job
* ``sinks``     - CSV, JSON, Parquet snapshot and JDBC writers
* ``streaming`` - Structured Streaming loaders that keep the model current
* ``queries``   - one function per named query, taking (spark, feeds_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
