"""Building the relational model from the raw feeds.

Every step is a declarative DataFrame plan:

* entity tables keep the **first row** (smallest ``line_no``) of each key,
  found by a partial aggregation, never by an order-dependent ``dropDuplicates``;
* link tables are distinct pairs kept only when both ends exist, checked with
  semi-joins (the inventor and company side split for hot keys);
* every row the load drops for a defect is listed in a rejects table with
  one reason.

Inputs are :class:`grantlake.sources.feeds.Feeds` with null tokens applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.dates import first_fitting_date, year_or_zero
from grantlake.functions.names import full_name
from grantlake.functions.nulls import NULL_TOKENS
from grantlake.model import MAX_KEY_LENGTH, MAX_NAME_LENGTH, Model
from grantlake.operators.dedup import first_row_by_key
from grantlake.operators.skew import SPREAD
from grantlake.plans.model_sql import normalized_feed_sql, with_model
from grantlake.sinks.snapshots import stored_once
from grantlake.sources.feeds import ASSIGNEE_FEED, FEED_COLUMNS, INVENTOR_FEED, PATENT_FEED, Feeds, read_feeds


@dataclass(frozen=True)
class LoadOptions:
    """How a load reads dates and names.

    A date is read by the first of ``date_layouts`` that fits it exactly.
    ``missing_name`` stands in for each missing part of an inventor's name; by
    default a missing part is left out.
    """

    date_layouts: tuple[str, ...] = ("yyyy-MM-dd",)
    missing_name: str | None = None


DEFAULT_OPTIONS = LoadOptions()


def _inventor_name(options: LoadOptions) -> Column:
    return full_name("disambig_inventor_name_first", "disambig_inventor_name_last", options.missing_name)


def valid_key(col: str) -> Column:
    """A key that is present and at most MAX_KEY_LENGTH characters long."""
    return F.col(col).isNotNull() & (F.length(F.col(col)) <= MAX_KEY_LENGTH)


# ---------------------------------------------------------------- patents


def first_patent_rows(patent_feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each patent id's first feed row, for ids the load keeps."""
    rows = patent_feed.filter(valid_key("patent_id"))
    return first_row_by_key(rows, ["patent_id"], list(columns))


def clean_patents(first_rows: DataFrame, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """First patent rows -> ``patents`` (title default, strict date, year or 0)."""
    filing_date = first_fitting_date("patent_date", options.date_layouts)
    return first_rows.select(
        "patent_id",
        F.coalesce(F.col("patent_title"), F.lit("")).alias("title"),
        F.lit("").alias("abstract"),
        filing_date.alias("filing_date"),
        year_or_zero(filing_date).alias("year"),
    )


def load_patents(patent_feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """``patents``: one row per valid patent id, values from its first row."""
    return clean_patents(first_patent_rows(patent_feed, ["patent_title", "patent_date"]), options)


# -------------------------------------------------------------- inventors


def inventor_first_rows(inventor_feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Each valid inventor id with its first row's ordinal and built name.

    The patent id of the row does not matter: inventors are loaded even when
    their patents are missing.
    """
    rows = inventor_feed.filter(valid_key("inventor_id"))
    first = first_row_by_key(
        rows,
        ["inventor_id"],
        ["disambig_inventor_name_first", "disambig_inventor_name_last", "location_id"],
    )
    return first.select(
        "inventor_id",
        "line_no",
        _inventor_name(options).alias("name"),
        "location_id",
    )


def location_countries(location_feed: DataFrame) -> DataFrame:
    """(location_id, country): the country of each place's first feed row."""
    first = first_row_by_key(location_feed.filter(F.col("location_id").isNotNull()), ["location_id"], ["disambig_country"])
    return first.select("location_id", F.col("disambig_country").alias("country"))


def load_inventors(
    inventor_feed: DataFrame, location_feed: DataFrame | None = None, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """``inventors``: one row per valid inventor id whose first-row name fits.

    ``country`` is blank by default. Given ``location_feed``, it is the country
    of the place named on the inventor's first row (null when that place is
    missing, unknown or has no country). The place table is joined without a
    hint, so Spark broadcasts it only when its measured size allows.
    """
    first = inventor_first_rows(inventor_feed, options).filter(F.length("name") <= MAX_NAME_LENGTH)
    if location_feed is None:
        return first.select("inventor_id", "name", F.lit("").alias("country"))
    places = location_countries(location_feed)
    return first.join(places, "location_id", "left").select("inventor_id", "name", "country")


# -------------------------------------------------------------- companies


def company_first_rows(assignee_feed: DataFrame) -> DataFrame:
    """Each valid assignee id with its first row's ordinal and raw name ('' if missing)."""
    rows = assignee_feed.filter(valid_key("assignee_id"))
    first = first_row_by_key(rows, ["assignee_id"], ["raw_assignee_organization", "location_id"])
    return first.select(
        F.col("assignee_id").alias("company_id"),
        "line_no",
        F.coalesce(F.col("raw_assignee_organization"), F.lit("")).alias("name"),
        "location_id",
    )


def load_companies(assignee_feed: DataFrame) -> DataFrame:
    """``companies``: one row per valid assignee id whose first-row name fits."""
    first = company_first_rows(assignee_feed)
    return first.filter(F.length("name") <= MAX_NAME_LENGTH).select("company_id", "name")


# ------------------------------------------------------------ few entities


def _first_rows_for(feed: DataFrame, key: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` (one per ``key``) with ``columns`` of the key's first feed row.

    Only the feed rows of these keys are aggregated. When ``rows`` is a short
    leaderboard, Spark sends it to the tasks that read the feed.
    """
    return first_row_by_key(feed.join(rows, key), rows.columns, columns)


def find_inventors(inventor_feed: DataFrame, rows: DataFrame, location_feed: DataFrame | None = None) -> DataFrame:
    """``rows`` of loaded inventors with the name and country that :func:`load_inventors` gives them."""
    parts = ["disambig_inventor_name_first", "disambig_inventor_name_last"]
    columns = parts if location_feed is None else [*parts, "location_id"]
    first = _first_rows_for(inventor_feed, "inventor_id", rows, columns).withColumn("name", full_name(*parts))
    if location_feed is None:
        return first.select(*rows.columns, "name", F.lit("").alias("country"))
    return first.join(location_countries(location_feed), "location_id", "left").select(*rows.columns, "name", "country")


def find_companies(assignee_feed: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of loaded companies with the name that :func:`load_companies` gives them."""
    feed = assignee_feed.withColumnRenamed("assignee_id", "company_id")
    first = _first_rows_for(feed, "company_id", rows, ["raw_assignee_organization"])
    return first.select(*rows.columns, F.coalesce("raw_assignee_organization", F.lit("")).alias("name"))


# ------------------------------------------------------------------ links


def link_candidates(feed: DataFrame, entity_col: str, out_col: str) -> DataFrame:
    """(patent_id, entity) pairs from rows whose two keys are valid (may repeat)."""
    return feed.filter(valid_key("patent_id") & valid_key(entity_col)).select(
        "patent_id", F.col(entity_col).alias(out_col)
    )


def keep_loaded(pairs: DataFrame, patents: DataFrame, rejected: DataFrame, entity_col: str) -> DataFrame:
    """Distinct pairs whose patent was loaded and whose entity was not rejected.

    For pairs taken from the same feed as the entity table, every valid
    entity id is loaded unless its first-row name was too long, so "entity
    exists" is "entity not rejected".

    Rejected entities leave first. They are few, so each is repeated for SPREAD
    numbers and the pairs of one entity are spread over as many tasks. The semi-join then partitions the rows by
    patent id, which also serves the ``distinct``, and the result stays spread
    by patent: whoever counts links per entity gets partial counts before the
    next shuffle, however many links one entity has.
    """
    spread = pairs.withColumn("_number", F.pmod(F.hash("patent_id"), F.lit(SPREAD)))
    repeated = rejected.select(entity_col, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_number"))
    loaded = spread.join(repeated, [entity_col, "_number"], "left_anti")
    # Patent ids are unique and short: a hashed table of them spares sorting the pairs.
    ids = patents.select("patent_id").hint("shuffle_hash")
    return loaded.join(ids, "patent_id", "left_semi").select("patent_id", entity_col).distinct()


def _first_name_too_long(feed: DataFrame, key: str, name: Column) -> DataFrame:
    """Valid ids whose first row has an over-long ``name``, with its line; aggregates line numbers only."""
    too_long = F.when(F.length(name) > MAX_NAME_LENGTH, F.col("line_no"))
    firsts = feed.filter(valid_key(key)).groupBy(key).agg(F.min("line_no").alias("first_line"), F.min(too_long).alias("long"))
    return firsts.filter("first_line = long").select(key, "first_line")


def rejected_inventors(inventor_feed: DataFrame, options: LoadOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Valid inventor ids left out because their first-row name is too long."""
    return _first_name_too_long(inventor_feed, "inventor_id", _inventor_name(options))


def rejected_companies(assignee_feed: DataFrame) -> DataFrame:
    """Valid assignee ids left out because their first-row name is too long."""
    found = _first_name_too_long(assignee_feed, "assignee_id", F.col("raw_assignee_organization"))
    return found.withColumnRenamed("assignee_id", "company_id")


@dataclass(frozen=True)
class Rejected:
    """Entities left out for an over-long name: their id and ``first_line``, the line of their first row."""

    inventors: DataFrame
    companies: DataFrame


def find_rejected(feeds: Feeds, options: LoadOptions = DEFAULT_OPTIONS) -> Rejected:
    """The rejected entities, written to the shared folder.

    Over-long names are rare. The ids that have one on any row are found first,
    so that only their rows are grouped. As Spark sees the real size of the
    result, it sends a short one to the tasks that read the feeds, and neither
    ids nor links are shuffled to leave rejected entities out.
    """

    def find(feed: DataFrame, key: str, name: Column) -> DataFrame:
        long_named = feed.filter(valid_key(key) & (F.length(name) > MAX_NAME_LENGTH)).select(key).distinct()
        rows = feed.join(stored_once(long_named, "long-names"), key, "left_semi")
        return stored_once(_first_name_too_long(rows, key, name), "rejected")

    companies = find(feeds.assignees, "assignee_id", F.col("raw_assignee_organization"))
    return Rejected(
        find(feeds.inventors, "inventor_id", _inventor_name(options)),
        companies.withColumnRenamed("assignee_id", "company_id"),
    )


def load_patent_inventors(inventor_feed: DataFrame, patents: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """``patent_inventors``: distinct pairs whose patent and inventor were loaded."""
    pairs = link_candidates(inventor_feed, "inventor_id", "inventor_id")
    return keep_loaded(pairs, patents, rejected or rejected_inventors(inventor_feed), "inventor_id")


def load_patent_companies(assignee_feed: DataFrame, patents: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """``patent_companies``: distinct pairs whose patent and company were loaded."""
    pairs = link_candidates(assignee_feed, "assignee_id", "company_id")
    return keep_loaded(pairs, patents, rejected or rejected_companies(assignee_feed), "company_id")


# ------------------------------------------------------------------ model


def build_model(feeds: Feeds, *, detect_skew: bool = True, country_from_locations: bool = False) -> Model:
    """The five model tables over ``feeds``, as lazy DataFrames.

    With ``country_from_locations`` the inventors' country comes from the
    location feed (which ``feeds`` must then carry) instead of the blank default.
    """
    patents = load_patents(feeds.patents)
    places = feeds.locations if country_from_locations else None
    return Model(
        patents=patents,
        inventors=load_inventors(feeds.inventors, places),
        companies=load_companies(feeds.assignees),
        patent_inventors=load_patent_inventors(feeds.inventors, patents),
        patent_companies=load_patent_companies(feeds.assignees, patents),
        inventor_keys=feeds.inventors.select("inventor_id") if detect_skew else None,
        company_keys=feeds.assignees.select(F.col("assignee_id").alias("company_id")) if detect_skew else None,
        find_inventors=lambda rows: find_inventors(feeds.inventors, rows, places),
        find_companies=lambda rows: find_companies(feeds.assignees, rows),
    )


def model_with_stored_links(feeds: Feeds) -> Model:
    """The model over ``feeds`` with both link tables written once, for jobs that run several analyses."""
    model, rejected = build_model(feeds), find_rejected(feeds)
    inventors = load_patent_inventors(feeds.inventors, model.patents, rejected.inventors)
    companies = load_patent_companies(feeds.assignees, model.patents, rejected.companies)
    return replace(
        model, patent_inventors=stored_once(inventors, "links"), patent_companies=stored_once(companies, "links")
    )


def model_from_feeds(
    spark: SparkSession, feeds_dir: str, *, country_from_locations: bool = False, **read_options
) -> Model:
    """Read the feeds in ``feeds_dir`` and build the model over them."""
    feeds = read_feeds(spark, feeds_dir, with_locations=country_from_locations, **read_options)
    return build_model(feeds, country_from_locations=country_from_locations)


# ---------------------------------------------------------------- rejects


def _first_reason(*cases: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in cases:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _link_rejects(
    feed: DataFrame,
    feed_name: str,
    entity_col: str,
    patents: DataFrame,
    rejected: DataFrame,
    orphan_entity: str,
) -> DataFrame:
    """Reasons for the rows of a link feed (inventor or assignee feed).

    A valid entity id is left unloaded only when its first-row name is too
    long, so rows are joined with just those rejected entities rather than with
    every entity, which would shuffle the largest feed by a skewed key. What
    holds whether or not the patent exists is decided before the join with
    patents, so only line numbers and patent ids are shuffled.
    """
    ids = patents.select("patent_id", F.lit(True).alias("_patent_ok")).hint("shuffle_hash")
    rows = feed.select("line_no", "patent_id", entity_col).join(rejected, entity_col, "left")
    present = F.col("patent_id").isNotNull() & F.col(entity_col).isNotNull()
    long_key = (F.length("patent_id") > MAX_KEY_LENGTH) | (F.length(entity_col) > MAX_KEY_LENGTH)
    sure = _first_reason(
        (~present, "missing_key"),
        (long_key, "key_too_long"),
        (F.col("line_no") == F.col("first_line"), "name_too_long"),
    )
    last = _first_reason((F.col("first_line").isNotNull(), orphan_entity))
    rows = rows.select("line_no", "patent_id", sure.alias("_sure"), last.alias("_last")).join(ids, "patent_id", "left")
    reason = F.coalesce("_sure", _first_reason((F.col("_patent_ok").isNull(), "orphan_patent")), "_last")
    return rows.select(F.lit(feed_name).alias("feed"), "line_no", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def quarantine_rejects(
    feeds: Feeds,
    model: Model | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    rejected: Rejected | None = None,
) -> DataFrame:
    """Every feed row the load drops for a defect, with the first reason that applies.

    Reasons: missing_key, key_too_long, name_too_long (first row of an entity
    whose built name is too long), orphan_patent, orphan_inventor and
    orphan_company. Repeats and later rows of a loaded key are not rejects.
    ``rejected`` is what :func:`find_rejected` gives, if the caller has it.
    """
    rejected = rejected or find_rejected(feeds, options)
    patents = model.patents if model is not None else load_patents(feeds.patents)
    p = feeds.patents
    patent_rejects = p.select(
        F.lit(PATENT_FEED).alias("feed"),
        "line_no",
        _first_reason(
            (F.col("patent_id").isNull(), "missing_key"),
            (F.length("patent_id") > MAX_KEY_LENGTH, "key_too_long"),
        ).alias("reason"),
    ).filter(F.col("reason").isNotNull())
    inventor_rejects = _link_rejects(
        feeds.inventors,
        INVENTOR_FEED,
        "inventor_id",
        patents,
        rejected.inventors,
        "orphan_inventor",
    )
    company_rejects = _link_rejects(
        feeds.assignees,
        ASSIGNEE_FEED,
        "assignee_id",
        patents,
        rejected.companies.withColumnRenamed("company_id", "assignee_id"),
        "orphan_company",
    )
    return patent_rejects.unionByName(inventor_rejects).unionByName(company_rejects)


# ------------------------------------------------------------------------
# Expected load results stated as SQL (DuckDB), used by the tests.

LOAD_PATENTS_SQL = with_model("SELECT * FROM patents")
LOAD_INVENTORS_SQL = with_model("SELECT * FROM inventors")
LOAD_COMPANIES_SQL = with_model("SELECT * FROM companies")
LOAD_PATENT_INVENTORS_SQL = with_model("SELECT * FROM patent_inventors")
LOAD_PATENT_COMPANIES_SQL = with_model("SELECT * FROM patent_companies")

NORMALIZE_NULL_TOKENS_SQL = normalized_feed_sql("patent_feed", ["line_no"] + list(FEED_COLUMNS["patent_feed"]))

_LINK_REASONS = """
SELECT '{feed}' AS feed, f.line_no,
  CASE WHEN f.patent_id IS NULL OR f.{id} IS NULL THEN 'missing_key'
       WHEN length(f.patent_id) > 100 OR length(f.{id}) > 100 THEN 'key_too_long'
       WHEN f.line_no = e.line_no AND length(e.name) > 255 THEN 'name_too_long'
       WHEN f.patent_id NOT IN (SELECT patent_id FROM patents) THEN 'orphan_patent'
       WHEN f.{id} NOT IN (SELECT {key} FROM {entities}) THEN '{orphan}' END AS reason
FROM {rows} f LEFT JOIN {first} e ON e.{key} = f.{id}
"""

_REJECTS_CTE = (
    """
, r AS (
SELECT 'patent_feed' AS feed, line_no,
  CASE WHEN patent_id IS NULL THEN 'missing_key' WHEN length(patent_id) > 100 THEN 'key_too_long' END AS reason
FROM pf
UNION ALL"""
    + _LINK_REASONS.format(
        feed="inventor_feed", id="inventor_id", key="inventor_id", entities="inventors",
        orphan="orphan_inventor", rows="inf", first="ifirst",
    )
    + "UNION ALL"
    + _LINK_REASONS.format(
        feed="assignee_feed", id="assignee_id", key="company_id", entities="companies",
        orphan="orphan_company", rows="af", first="cfirst",
    )
    + ")\n"
)

QUARANTINE_REJECTS_SQL = with_model(_REJECTS_CTE + "SELECT feed, line_no, reason FROM r WHERE reason IS NOT NULL")

MODEL_COUNTS_BODY = """
SELECT 'patents' AS table_name, count(*) AS row_count FROM patents
UNION ALL SELECT 'inventors', count(*) FROM inventors
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'patent_inventors', count(*) FROM patent_inventors
UNION ALL SELECT 'patent_companies', count(*) FROM patent_companies
"""

ETL_FULL_LOAD_SQL = with_model(
    _REJECTS_CTE + MODEL_COUNTS_BODY + "UNION ALL SELECT 'rejects', count(*) FROM r WHERE reason IS NOT NULL\n"
)
