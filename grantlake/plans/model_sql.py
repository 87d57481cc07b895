"""The model load stated as SQL (DuckDB dialect).

``MODEL_SQL`` is a ``WITH`` prelude defining the five model tables over the raw
feeds registered as views ``patent_feed``, ``inventor_feed``,
``assignee_feed`` and ``location_feed``. Query SQL constants append their
``SELECT`` to it. The SQL is an independent statement of the load rules used
to test the Spark plans; it is not executed by the library.
"""

from __future__ import annotations

from grantlake.functions.nulls import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nz(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def _clean(feed: str, cols: list[str]) -> str:
    return f"SELECT line_no, {', '.join(_nz(c) for c in cols)} FROM {feed}"


_PF_COLS = ["patent_id", "patent_type", "patent_date", "patent_title", "num_claims", "withdrawn", "filename"]
_IF_COLS = ["patent_id", "inventor_id", "disambig_inventor_name_first", "disambig_inventor_name_last", "location_id"]
_AF_COLS = ["patent_id", "assignee_id", "raw_assignee_organization", "location_id"]
_LF = _clean("location_feed", ["location_id", "disambig_country"])


MODEL_SQL = f"""
WITH pf AS ({_clean("patent_feed", _PF_COLS)}),
inf AS ({_clean("inventor_feed", _IF_COLS)}),
af AS ({_clean("assignee_feed", _AF_COLS)}),
lf AS ({_LF}),
pfirst AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patent_id ORDER BY line_no) AS rn
    FROM pf WHERE patent_id IS NOT NULL AND length(patent_id) <= 100) WHERE rn = 1),
patents AS (
  SELECT patent_id, coalesce(patent_title, '') AS title, '' AS abstract, filing_date,
         CAST(coalesce(year(filing_date), 0) AS INTEGER) AS year
  FROM (SELECT *, CASE WHEN regexp_full_match(patent_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       THEN CAST(try_strptime(patent_date, '%Y-%m-%d') AS DATE) END AS filing_date
        FROM pfirst)),
ifirst AS (
  SELECT inventor_id, line_no, location_id,
         concat_ws(' ', disambig_inventor_name_first, disambig_inventor_name_last) AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY inventor_id ORDER BY line_no) AS rn
        FROM inf WHERE inventor_id IS NOT NULL AND length(inventor_id) <= 100) WHERE rn = 1),
inventors AS (SELECT inventor_id, name, '' AS country FROM ifirst WHERE length(name) <= 255),
lfirst AS (
  SELECT location_id, disambig_country AS country FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY line_no) AS rn
    FROM lf WHERE location_id IS NOT NULL) WHERE rn = 1),
located AS (
  SELECT i.inventor_id, l.country FROM ifirst i LEFT JOIN lfirst l ON l.location_id = i.location_id
  WHERE length(i.name) <= 255),
cfirst AS (
  SELECT assignee_id AS company_id, line_no, coalesce(raw_assignee_organization, '') AS name, location_id
  FROM (SELECT *, row_number() OVER (PARTITION BY assignee_id ORDER BY line_no) AS rn
        FROM af WHERE assignee_id IS NOT NULL AND length(assignee_id) <= 100) WHERE rn = 1),
companies AS (SELECT company_id, name FROM cfirst WHERE length(name) <= 255),
patent_inventors AS (
  SELECT DISTINCT f.patent_id, f.inventor_id FROM inf f
  JOIN patents p ON p.patent_id = f.patent_id
  JOIN inventors i ON i.inventor_id = f.inventor_id),
patent_companies AS (
  SELECT DISTINCT f.patent_id, f.assignee_id AS company_id FROM af f
  JOIN patents p ON p.patent_id = f.patent_id
  JOIN companies c ON c.company_id = f.assignee_id)
"""


def pct_sql(n: str, d: str, scale: int = 20000) -> str:
    """Exact half-away-from-zero 2-place percentage of integers in DuckDB."""
    return f"(sign({n}) * ((({scale} * abs({n}) + {d}) // (2 * {d}))))::DOUBLE / 100"


def with_model(body: str) -> str:
    """A full statement: the model prelude followed by ``body`` (a SELECT)."""
    return MODEL_SQL + body


def normalized_feed_sql(feed: str, columns: list[str]) -> str:
    """A feed with every null token of its string columns turned into null."""
    exprs = [c if c == "line_no" else _nz(c) for c in columns]
    return f"SELECT {', '.join(exprs)} FROM {feed}"
