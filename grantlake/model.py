"""The relational patent model: five tables and their declared schemas.

``patents``, ``inventors`` and ``companies`` are entity tables with one string
key each; ``patent_inventors`` and ``patent_companies`` are many-to-many link
tables whose pairs are unique and whose ends always exist in the entity tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

MAX_KEY_LENGTH = 100
MAX_NAME_LENGTH = 255

PATENTS = "patents"
INVENTORS = "inventors"
COMPANIES = "companies"
PATENT_INVENTORS = "patent_inventors"
PATENT_COMPANIES = "patent_companies"
REJECTS = "rejects"

MODEL_TABLES: tuple[str, ...] = (PATENTS, INVENTORS, COMPANIES, PATENT_INVENTORS, PATENT_COMPANIES)


def _s(name: str, nullable: bool = True) -> StructField:
    return StructField(name, StringType(), nullable)


SCHEMAS: dict[str, StructType] = {
    PATENTS: StructType(
        [
            _s("patent_id", False),
            _s("title"),
            _s("abstract"),
            StructField("filing_date", DateType(), True),
            StructField("year", IntegerType(), True),
        ]
    ),
    INVENTORS: StructType([_s("inventor_id", False), _s("name"), _s("country")]),
    COMPANIES: StructType([_s("company_id", False), _s("name")]),
    PATENT_INVENTORS: StructType([_s("patent_id", False), _s("inventor_id", False)]),
    PATENT_COMPANIES: StructType([_s("patent_id", False), _s("company_id", False)]),
}

KEYS: dict[str, tuple[str, ...]] = {
    PATENTS: ("patent_id",),
    INVENTORS: ("inventor_id",),
    COMPANIES: ("company_id",),
    PATENT_INVENTORS: ("patent_id", "inventor_id"),
    PATENT_COMPANIES: ("patent_id", "company_id"),
}

# Column types used when the model is created in a relational database.
SQL_COLUMN_TYPES: dict[str, str] = {
    PATENTS: "patent_id VARCHAR(100), title VARCHAR(32000), abstract VARCHAR(32000), filing_date DATE, year INTEGER",
    INVENTORS: "inventor_id VARCHAR(100), name VARCHAR(255), country VARCHAR(100)",
    COMPANIES: "company_id VARCHAR(100), name VARCHAR(255)",
    PATENT_INVENTORS: "patent_id VARCHAR(100), inventor_id VARCHAR(100)",
    PATENT_COMPANIES: "patent_id VARCHAR(100), company_id VARCHAR(100)",
}


@dataclass(frozen=True)
class Model:
    """The five model tables as DataFrames."""

    patents: DataFrame
    inventors: DataFrame
    companies: DataFrame
    patent_inventors: DataFrame
    patent_companies: DataFrame
    # Raw key columns the hot keys are found from (``inventor_id`` and
    # ``company_id``); None disables hot-key splitting.
    inventor_keys: DataFrame | None = None
    company_keys: DataFrame | None = None
    # Look up names for given rows straight from the feeds, without building the whole entity table.
    find_inventors: Callable[[DataFrame], DataFrame] | None = None
    find_companies: Callable[[DataFrame], DataFrame] | None = None
    _hot: dict = field(default_factory=dict, repr=False, compare=False)

    def _hot_keys(self, name: str, source: DataFrame | None, column: str) -> tuple[str, ...]:
        if source is None:
            return ()
        if name not in self._hot:
            from grantlake.operators.skew import detect_hot_keys

            self._hot[name] = detect_hot_keys(source, column)
        return self._hot[name]

    @property
    def hot_inventors(self) -> tuple[str, ...]:
        """Inventor ids holding a large share of link rows (found once, on demand).

        Joins on inventor id are split on these so a hot key never lands in
        one task. At most a bounded number of ids (see ``detect_hot_keys``).
        """
        return self._hot_keys("inventors", self.inventor_keys, "inventor_id")

    @property
    def hot_companies(self) -> tuple[str, ...]:
        """Company ids holding a large share of link rows (found once, on demand)."""
        return self._hot_keys("companies", self.company_keys, "company_id")

    def with_inventors(self, rows: DataFrame) -> DataFrame:
        """``rows``, a few loaded inventors each once by ``inventor_id``, with their name and country."""
        return self.find_inventors(rows) if self.find_inventors else rows.join(self.inventors, "inventor_id")

    def with_companies(self, rows: DataFrame) -> DataFrame:
        """``rows``, a few loaded companies each once by ``company_id``, with their name."""
        return self.find_companies(rows) if self.find_companies else rows.join(self.companies, "company_id")

    def tables(self) -> dict[str, DataFrame]:
        return {
            PATENTS: self.patents,
            INVENTORS: self.inventors,
            COMPANIES: self.companies,
            PATENT_INVENTORS: self.patent_inventors,
            PATENT_COMPANIES: self.patent_companies,
        }

    def dated_patents(self) -> DataFrame:
        """Patents with a known grant year (year > 0)."""
        return self.patents.filter("year > 0")
