"""Sketch-based and statistical analyses: distinct counts, heavy hitters,
quantiles, stratified samples and a linear trend forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.model import Model
from grantlake.operators.topk import top_k_per_group
from grantlake.plans import analytics


def approx_distinct_inventors_per_year(model: Model, log_entries: int = 14) -> DataFrame:
    """Estimated distinct active inventors per dated year, from one theta sketch a year.

    A sketch keeps up to 2 ** ``log_entries`` hashes: smaller years come out
    exact, larger ones within about 1.5%.
    """
    dated = model.patent_inventors.join(model.dated_patents().select("patent_id", "year"), "patent_id")
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("inventor_id", log_entries))
    return dated.groupBy("year").agg(estimate.cast("long").alias("est_inventors"))


def approx_top_companies(model: Model, support: float = 0.01) -> DataFrame:
    """Companies owning at least ``support`` of all company links.

    One pass of Spark's frequent-items sketch over the company column finds a
    bounded candidate set (at most 2 / support ids, a superset of the heavy
    hitters); those candidates are then counted exactly and kept when they
    reach the threshold.
    """
    links = model.patent_companies.select("company_id")
    candidates = links.stat.freqItems(["company_id"], support / 2).first()
    ids = [c for c in ((candidates[0] or []) if candidates else []) if c is not None]
    spark = links.sparkSession
    cand = spark.createDataFrame([(c,) for c in ids], "company_id string")
    total = links.agg(F.count(F.lit(1)).alias("_l"))
    counts = links.join(F.broadcast(cand), "company_id", "left_semi").groupBy("company_id").agg(
        F.count(F.lit(1)).alias("est_patent_count")
    )
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("est_patent_count") >= F.lit(support) * F.col("_l"))
        .select("company_id", "est_patent_count")
        .orderBy(F.desc("est_patent_count"), "company_id")
    )


def approx_team_size_quantiles(model: Model, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of team size over patents with at least one inventor."""
    sizes = model.patent_inventors.groupBy("patent_id").agg(F.count(F.lit(1)).alias("team_size"))
    qs = sizes.agg(F.percentile_approx("team_size", list(quantiles), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias("team_size"))
    return qs.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").alias("quantile"), F.col("_p.team_size").cast("long").alias("team_size")
    )


def sample_patents_by_year(model: Model, n: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``n`` patents per dated year, uniformly without replacement.

    Each patent gets a seeded hash of its id as its random key; the ``n``
    smallest keys per year are the sample (a salted two-stage top-k, so a
    large year is never sorted in one task). The same seed gives the same
    sample; every year keeps exactly min(n, its patents).
    """
    dated = model.dated_patents().select("patent_id", "year", "title")
    keyed = dated.withColumn("_key", F.xxhash64(F.lit(seed), F.col("patent_id")))
    top = top_k_per_group(keyed, ["year"], [F.asc("_key"), F.asc("patent_id")], n, ["patent_id"])
    return top.select("patent_id", "year", "title")


def patent_count_forecast(model: Model, training_years: int = 10, horizon: int = 3) -> DataFrame:
    """Straight-line forecast of yearly grants for the next ``horizon`` years.

    Fitted by ordinary least squares (``regr_slope``/``regr_intercept``) on the
    last ``training_years`` years present, leaving out the latest (often
    incomplete) year. No rows with fewer than two training years.
    """
    counts = analytics.year_counts(model)
    latest = counts.agg(F.max("year").alias("_latest"))
    recent = counts.crossJoin(latest).filter(F.col("year") < F.col("_latest"))
    train = recent.orderBy(F.desc("year")).limit(training_years)
    fit = train.agg(
        F.regr_slope(F.col("patent_count").cast("double"), F.col("year").cast("double")).alias("_b"),
        F.regr_intercept(F.col("patent_count").cast("double"), F.col("year").cast("double")).alias("_a"),
        F.count(F.lit(1)).alias("_m"),
    ).crossJoin(latest)
    years = fit.filter(F.col("_m") >= 2).select(
        "_a", "_b", F.explode(F.sequence(F.col("_latest") + 1, F.col("_latest") + horizon)).alias("year")
    )
    return years.select(
        F.col("year").cast("int").alias("year"), (F.col("_a") + F.col("_b") * F.col("year")).alias("predicted_count")
    )
