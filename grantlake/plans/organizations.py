"""Resolving raw assignee records into organizations.

The owner feed is not disambiguated: one organization appears under several
assignee ids and many spellings (case, trailing spaces, accents written
decomposed, with or without a legal suffix). Each spelling is reduced to a
matching key; ids and keys then form a bipartite graph (an id links to the
keys of its spellings) whose connected components are the organizations.
Components are found with the same distributed label propagation as the
collaboration clusters, so no organization is ever gathered on one machine.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from grantlake.operators.graph import bipartite_components

# Legal-form words dropped from the end of a name before matching.
LEGAL_SUFFIXES = (
    "ab", "ag", "as", "bv", "co", "company", "corp", "corporation", "gmbh", "holdings", "inc",
    "incorporated", "kabushiki kaisha", "kg", "kk", "limited", "llc", "llp", "ltd", "nv", "oy",
    "plc", "sa", "sarl", "sas", "spa", "srl",
)


# Scripts in which a mark on a letter is an accent; elsewhere it makes another letter or syllable.
ACCENTED_SCRIPTS = ("LATIN ", "GREEK ", "CYRILLIC ")


def without_accents(text: str) -> str:
    """The text without accents and compatibility forms; marks of other scripts stay."""
    if text.isascii():
        return text
    kept, accented = [], False
    for ch in unicodedata.normalize("NFKD", text):
        if not unicodedata.category(ch).startswith("M"):
            accented = unicodedata.name(ch, "").startswith(ACCENTED_SCRIPTS)
        elif accented:
            continue
        kept.append(ch)
    return unicodedata.normalize("NFC", "".join(kept))


@pandas_udf(StringType())
def strip_accents(names: pd.Series) -> pd.Series:
    return names.map(without_accents, na_action="ignore")


def name_key(name_col: str) -> F.Column:
    """Matching key of an organization name: letters and digits of any script without accents, case or legal suffix."""
    base = F.lower(strip_accents(F.col(name_col)))
    base = F.regexp_replace(base, r"[^\p{L}\p{M}\p{N}]+", " ")
    base = F.trim(F.regexp_replace(base, r"\s+", " "))
    suffixes = "|".join(s.replace(" ", r"\s") for s in sorted(LEGAL_SUFFIXES, key=len, reverse=True))
    for _ in range(2):
        base = F.trim(F.regexp_replace(base, rf"(\s(?:{suffixes}))+$", ""))
    # A name of symbols alone is its own key.
    return F.when(base == "", F.lower(F.trim(name_col))).otherwise(base)


def resolve_assignees(assignee_feed: DataFrame) -> DataFrame:
    """One row per assignee id with an organization name: its organization.

    Columns: assignee_id, organization_id (smallest assignee id of the
    organization), organization_name (its most frequent spelling, ties to
    the smallest), name_key, organization_size (assignee ids in it),
    spelling_count (distinct spellings in it).
    """
    rows = assignee_feed.filter(
        F.col("assignee_id").isNotNull() & F.col("raw_assignee_organization").isNotNull()
    ).select("assignee_id", F.col("raw_assignee_organization").alias("spelling"))
    # Each spelling of an id is reduced once, however many rows have it.
    rows = rows.groupBy("assignee_id", "spelling").agg(F.count("*").alias("rows"))
    keyed = rows.withColumn("name_key", name_key("spelling")).filter(F.col("name_key") != "")
    edges = keyed.select("name_key", "assignee_id").distinct()
    components = bipartite_components(edges, "assignee_id", "name_key").select(
        "assignee_id", F.col("component_id").alias("organization_id"), F.col("component_size").alias("organization_size")
    )
    spellings = keyed.join(components.select("assignee_id", "organization_id"), "assignee_id")
    counts = spellings.groupBy("organization_id", "spelling").agg(F.sum("rows").alias("_n"))
    best = counts.groupBy("organization_id").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("spelling"))).alias("_best"),
        F.count(F.lit(1)).alias("spelling_count"),
    )
    key_of_id = keyed.groupBy("assignee_id").agg(F.min("name_key").alias("name_key"))
    return (
        components.join(best, "organization_id")
        .join(key_of_id, "assignee_id")
        .select(
            "assignee_id",
            "organization_id",
            F.col("_best.spelling").alias("organization_name"),
            "name_key",
            "organization_size",
            "spelling_count",
        )
    )


def organization_patent_counts(resolved: DataFrame, patent_companies: DataFrame) -> DataFrame:
    """Distinct patents per resolved organization, beside its raw-id count.

    A leaderboard by raw assignee id splits one organization over its ids and
    spellings; counting distinct patents per resolved organization merges
    them (a patent owned through two ids of one organization counts once).
    Columns: organization_id, organization_name, assignee_ids, patent_count.
    """
    orgs = resolved.select(
        F.col("assignee_id").alias("company_id"), "organization_id", "organization_name", "organization_size"
    )
    owned = patent_companies.join(orgs, "company_id")
    counts = (
        owned.select("organization_id", "patent_id")
        .distinct()
        .groupBy("organization_id")
        .agg(F.count(F.lit(1)).alias("patent_count"))
    )
    names = orgs.select("organization_id", "organization_name", F.col("organization_size").alias("assignee_ids")).distinct()
    return names.join(counts, "organization_id").select(
        "organization_id", "organization_name", "assignee_ids", "patent_count"
    )
