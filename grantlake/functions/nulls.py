"""Missing-value handling for raw feed fields.

Raw feeds spell "no value" in many ways. Every string field that is null or
exactly equals one of the tokens below is treated as missing. Matching is exact:
case matters and white space is not trimmed, so ``'Na'`` or ``' NA'`` are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null tokens: the empty string plus the default missing-value spellings of
# common TSV readers. These exact values must be honoured for identical loads.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nullify_tokens(col: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Return ``col`` with every null token replaced by a real null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def is_present(col: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when ``col`` holds a value that is neither null nor a null token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(list(tokens))
