"""Data-quality audits of the raw feeds and the loaded model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.dates import ISO_DATE_LAYOUT, strict_iso_date
from grantlake.functions.names import full_name
from grantlake.functions.nulls import is_present
from grantlake.model import MAX_KEY_LENGTH, MAX_NAME_LENGTH, Model
from grantlake.plans.load import load_companies, load_inventors
from grantlake.plans.model_sql import with_model
from grantlake.sources.feeds import ASSIGNEE_FEED, INVENTOR_FEED, Feeds


def unlinked_patents(model: Model) -> DataFrame:
    """Patents with neither an inventor link nor a company link."""
    return (
        model.patents.join(model.patent_inventors.select("patent_id"), "patent_id", "left_anti")
        .join(model.patent_companies.select("patent_id"), "patent_id", "left_anti")
        .select("patent_id", "title", "year")
    )


def orphan_links(feeds: Feeds, model: Model) -> DataFrame:
    """Link-feed rows whose present patent id is not a loaded patent, per feed and id."""
    patents = model.patents.select("patent_id", F.lit(True).alias("loaded"), F.lit(0).alias("inventors"), F.lit(0).alias("assignees"))

    def named(feed: DataFrame, inventors: int, assignees: int) -> DataFrame:
        ids = feed.filter(F.col("patent_id").isNotNull())
        return ids.select("patent_id", F.lit(False).alias("loaded"), F.lit(inventors).alias("inventors"), F.lit(assignees).alias("assignees"))

    # One aggregation counts and tests the ids, so a task holds one table of ids and sorts nothing.
    rows = patents.union(named(feeds.inventors, 1, 0)).union(named(feeds.assignees, 0, 1))
    counts = rows.groupBy("patent_id").agg(
        F.max("loaded").alias("loaded"), F.sum("inventors").alias(INVENTOR_FEED), F.sum("assignees").alias(ASSIGNEE_FEED)
    )
    orphans = counts.filter("NOT loaded").unpivot("patent_id", [INVENTOR_FEED, ASSIGNEE_FEED], "feed", "row_count")
    return orphans.filter("row_count > 0").select("feed", "patent_id", "row_count")


def conflicting_patent_rows(raw_patent_feed: DataFrame) -> DataFrame:
    """Patent ids delivered with at least two differing versions.

    ``raw_patent_feed`` is the feed as written (null tokens not applied). Rows
    whose id is a null token are skipped; a version is the tuple of every
    column but ``line_no``, as written.
    """
    rows = raw_patent_feed.filter(is_present("patent_id"))
    version_cols = [c for c in raw_patent_feed.columns if c != "line_no"]
    version = F.struct(*[F.col(c) for c in version_cols])
    return (
        rows.groupBy("patent_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(version).alias("version_count"),
            F.min(F.struct("line_no", "patent_title")).alias("_first"),
        )
        .filter(F.col("version_count") >= 2)
        .select(
            "patent_id",
            "row_count",
            "version_count",
            F.col("_first.line_no").alias("first_line_no"),
            F.col("_first.patent_title").alias("kept_title"),
        )
    )


def _name_variants(rows: DataFrame, key: str, kept: DataFrame, kept_key: str) -> DataFrame:
    stats = rows.groupBy(key).agg(
        F.count_distinct("_name").alias("variant_count"), F.count(F.lit(1)).alias("row_count")
    )
    multi = stats.filter(F.col("variant_count") >= 2)
    names = kept.select(F.col(kept_key).alias(key), F.col("name").alias("kept_name"))
    return multi.join(names, key, "left").select(key, "variant_count", "row_count", "kept_name")


def company_name_variants(assignee_feed: DataFrame) -> DataFrame:
    """Assignee ids whose organization name is spelled in more than one way."""
    rows = assignee_feed.filter(F.col("assignee_id").isNotNull()).withColumn("_name", F.col("raw_assignee_organization"))
    return _name_variants(rows, "assignee_id", load_companies(assignee_feed), "company_id")


def inventor_name_variants(inventor_feed: DataFrame) -> DataFrame:
    """Inventor ids whose built name is spelled in more than one way."""
    rows = inventor_feed.filter(F.col("inventor_id").isNotNull()).withColumn(
        "_name", full_name("disambig_inventor_name_first", "disambig_inventor_name_last")
    )
    return _name_variants(rows, "inventor_id", load_inventors(inventor_feed), "inventor_id")


def duplicate_feed_rows(raw_feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, rows that exactly repeat an earlier row, distinct rows.

    Compared as written (before null tokens), on every column but ``line_no``.
    """
    parts = []
    for name, df in raw_feeds.items():
        cols = [c for c in df.columns if c != "line_no"]
        total = df.agg(F.count(F.lit(1)).alias("row_count"))
        distinct = df.select(*cols).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(
            total.crossJoin(distinct).select(
                F.lit(name).alias("feed"),
                "row_count",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                "distinct_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_dates_report(patent_feed: DataFrame) -> DataFrame:
    """Rows with a present id and date that is not a valid ``yyyy-MM-dd`` date."""
    rows = patent_feed.filter(
        F.col("patent_id").isNotNull() & F.col("patent_date").isNotNull() & strict_iso_date("patent_date").isNull()
    )
    kind = F.when(F.col("patent_date").rlike(ISO_DATE_LAYOUT), F.lit("calendar")).otherwise(F.lit("layout"))
    return rows.select("line_no", "patent_id", "patent_date", kind.alias("kind"))


def _size_distribution(patents: DataFrame, links: DataFrame, size_col: str) -> DataFrame:
    per_patent = links.groupBy("patent_id").agg(F.count(F.lit(1)).alias(size_col))
    sizes = patents.select("patent_id").join(per_patent, "patent_id", "left").select(
        F.coalesce(size_col, F.lit(0)).cast("long").alias(size_col)
    )
    return sizes.groupBy(size_col).agg(F.count(F.lit(1)).alias("patent_count"))


def team_size_distribution(model: Model) -> DataFrame:
    """Patents per number of linked inventors, including 0."""
    return _size_distribution(model.patents, model.patent_inventors, "team_size")


def assignees_per_patent_distribution(model: Model) -> DataFrame:
    """Patents per number of linked companies, including 0."""
    return _size_distribution(model.patents, model.patent_companies, "owner_count")


INTEGRITY_CHECKS: tuple[str, ...] = (
    "patents_duplicate_key",
    "inventors_duplicate_key",
    "companies_duplicate_key",
    "patent_inventors_duplicate_key",
    "patent_companies_duplicate_key",
    "patent_inventors_orphan_patent",
    "patent_inventors_orphan_inventor",
    "patent_companies_orphan_patent",
    "patent_companies_orphan_company",
    "null_key",
    "over_length",
)


class IntegrityError(RuntimeError):
    """The model violates a key, link or length rule."""


def check_model_integrity(spark: SparkSession, model: Model) -> DataFrame:
    """One row per check with the number of offending rows (all 0 when correct)."""

    def dup(df: DataFrame, keys: list[str]) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        return g.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("v"))

    def orphan(links: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        return links.join(parent.select(key), key, "left_anti").agg(F.count(F.lit(1)).alias("v"))

    def count_where(df: DataFrame, cond) -> DataFrame:
        return df.agg(F.count_if(cond).cast("long").alias("v"))

    def too_long(col: str, limit: int):
        return F.coalesce(F.length(col) > limit, F.lit(False))

    p, i, c, pi, pc = model.patents, model.inventors, model.companies, model.patent_inventors, model.patent_companies
    null_parts = [
        count_where(p, F.col("patent_id").isNull()),
        count_where(i, F.col("inventor_id").isNull()),
        count_where(c, F.col("company_id").isNull()),
        count_where(pi, F.col("patent_id").isNull() | F.col("inventor_id").isNull()),
        count_where(pc, F.col("patent_id").isNull() | F.col("company_id").isNull()),
    ]
    long_parts = [
        count_where(p, too_long("patent_id", MAX_KEY_LENGTH)),
        count_where(i, too_long("inventor_id", MAX_KEY_LENGTH) | too_long("name", MAX_NAME_LENGTH)),
        count_where(c, too_long("company_id", MAX_KEY_LENGTH) | too_long("name", MAX_NAME_LENGTH)),
        count_where(pi, too_long("patent_id", MAX_KEY_LENGTH) | too_long("inventor_id", MAX_KEY_LENGTH)),
        count_where(pc, too_long("patent_id", MAX_KEY_LENGTH) | too_long("company_id", MAX_KEY_LENGTH)),
    ]

    def total(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.agg(F.sum("v").cast("long").alias("v"))

    checks = [
        dup(p, ["patent_id"]),
        dup(i, ["inventor_id"]),
        dup(c, ["company_id"]),
        dup(pi, ["patent_id", "inventor_id"]),
        dup(pc, ["patent_id", "company_id"]),
        orphan(pi, p, "patent_id"),
        orphan(pi, i, "inventor_id"),
        orphan(pc, p, "patent_id"),
        orphan(pc, c, "company_id"),
        total(null_parts),
        total(long_parts),
    ]
    out = None
    for name, df in zip(INTEGRITY_CHECKS, checks):
        row = df.select(F.lit(name).alias("check_name"), F.col("v").cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def assert_integrity(report: DataFrame) -> None:
    """Raise IntegrityError when any check of ``report`` has violations.

    ``report`` has eleven rows, so collecting it is bounded.
    """
    bad = [(r["check_name"], r["violations"]) for r in report.collect() if r["violations"]]
    if bad:
        raise IntegrityError(f"model integrity violated: {bad}")


# ------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB), used by the tests.

UNLINKED_PATENTS_SQL = with_model("""
SELECT patent_id, title, year FROM patents
WHERE patent_id NOT IN (SELECT patent_id FROM patent_inventors)
  AND patent_id NOT IN (SELECT patent_id FROM patent_companies)
""")

ORPHAN_LINKS_SQL = with_model("""
SELECT 'inventor_feed' AS feed, patent_id, count(*) AS row_count FROM inf
WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents) GROUP BY patent_id
UNION ALL
SELECT 'assignee_feed', patent_id, count(*) FROM af
WHERE patent_id IS NOT NULL AND patent_id NOT IN (SELECT patent_id FROM patents) GROUP BY patent_id
""")

CONFLICTING_PATENT_ROWS_SQL = with_model("""
, r AS (SELECT * FROM patent_feed WHERE line_no IN (SELECT line_no FROM pf WHERE patent_id IS NOT NULL)),
g AS (SELECT patent_id, count(*) AS row_count,
             count(DISTINCT (patent_type, patent_date, patent_title, patent_abstract, wipo_kind,
                             num_claims, withdrawn, filename)) AS version_count,
             min(line_no) AS first_line_no FROM r GROUP BY patent_id)
SELECT g.patent_id, g.row_count, g.version_count, g.first_line_no, r.patent_title AS kept_title
FROM g JOIN r ON r.line_no = g.first_line_no WHERE g.version_count >= 2
""")

COMPANY_NAME_VARIANTS_SQL = with_model("""
, s AS (SELECT assignee_id, count(DISTINCT raw_assignee_organization) AS variant_count, count(*) AS row_count
        FROM af WHERE assignee_id IS NOT NULL GROUP BY ALL)
SELECT s.assignee_id, s.variant_count, s.row_count, c.name AS kept_name
FROM s LEFT JOIN companies c ON c.company_id = s.assignee_id WHERE s.variant_count >= 2
""")

INVENTOR_NAME_VARIANTS_SQL = with_model("""
, s AS (SELECT inventor_id,
               count(DISTINCT concat_ws(' ', disambig_inventor_name_first, disambig_inventor_name_last)) AS variant_count,
               count(*) AS row_count
        FROM inf WHERE inventor_id IS NOT NULL GROUP BY ALL)
SELECT s.inventor_id, s.variant_count, s.row_count, i.name AS kept_name
FROM s LEFT JOIN inventors i USING (inventor_id) WHERE s.variant_count >= 2
""")

INVALID_DATES_REPORT_SQL = with_model("""
SELECT line_no, patent_id, patent_date,
       CASE WHEN regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'calendar' ELSE 'layout' END AS kind
FROM pf WHERE patent_id IS NOT NULL AND patent_date IS NOT NULL
  AND (NOT regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(patent_date, '%Y-%m-%d') IS NULL)
""")

TEAM_SIZE_DISTRIBUTION_SQL = with_model("""
, s AS (SELECT p.patent_id, count(pi.inventor_id) AS team_size FROM patents p
        LEFT JOIN patent_inventors pi USING (patent_id) GROUP BY p.patent_id)
SELECT team_size, count(*) AS patent_count FROM s GROUP BY team_size
""")

ASSIGNEES_PER_PATENT_DISTRIBUTION_SQL = with_model("""
, s AS (SELECT p.patent_id, count(pc.company_id) AS owner_count FROM patents p
        LEFT JOIN patent_companies pc USING (patent_id) GROUP BY p.patent_id)
SELECT owner_count, count(*) AS patent_count FROM s GROUP BY owner_count
""")

DUPLICATE_FEED_ROWS_SQL = """
SELECT 'patent_feed' AS feed, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM patent_feed)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM patent_feed)) AS distinct_rows
FROM patent_feed
UNION ALL
SELECT 'inventor_feed', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM inventor_feed)),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM inventor_feed))
FROM inventor_feed
UNION ALL
SELECT 'assignee_feed', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM assignee_feed)),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM assignee_feed))
FROM assignee_feed
UNION ALL
SELECT 'location_feed', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM location_feed)),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM location_feed))
FROM location_feed
"""
