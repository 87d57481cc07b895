"""Date parsing for raw feed text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits that each part of a date layout stands for.
DATE_PARTS = {"yyyy": "[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
ISO_DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
RELEASE_FILE_LAYOUT = r"^ipg([0-9]{2})([0-9]{2})([0-9]{2})\.xml\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_iso_date(col: Column | str) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and names a real calendar date.

    Anything else (other layouts, padding, impossible days such as
    ``2019-02-30`` or ``0000-00-00``) gives null instead of an error, so the
    expression is safe under ANSI mode.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_LAYOUT), F.try_to_date(c, "yyyy-MM-dd"))


def exact_date(col: Column | str, layout: str) -> Column:
    """Parse text that fits ``layout`` from end to end and names a real calendar date; else null.

    A layout is made of ``yyyy``, ``MM`` and ``dd`` and the characters between them.
    """
    parts = re.split("(yyyy|MM|dd)", layout)
    pattern = "".join(DATE_PARTS.get(part) or re.escape(part) for part in parts)
    c = _c(col)
    return F.when(c.rlike(rf"^{pattern}\z"), F.try_to_date(c, layout))


def first_fitting_date(col: Column | str, layouts: Sequence[str]) -> Column:
    """The date by the first of ``layouts`` that reads the text; null if none does."""
    return F.coalesce(*(exact_date(col, layout) for layout in layouts))


def year_or_zero(date_col: Column | str) -> Column:
    """Calendar year of a date as int, or 0 when the date is null."""
    return F.coalesce(F.year(_c(date_col)), F.lit(0)).cast("int")


def release_date(filename: Column | str) -> Column:
    """Release date encoded in a weekly file name ``ipgYYMMDD.xml``.

    Two-digit years of 25 or less are 20YY, larger ones 19YY. Names of any
    other form, or naming an impossible date, give null.
    """
    c = _c(filename)
    yy = F.regexp_extract(c, RELEASE_FILE_LAYOUT, 1)
    mm = F.regexp_extract(c, RELEASE_FILE_LAYOUT, 2)
    dd = F.regexp_extract(c, RELEASE_FILE_LAYOUT, 3)
    century = F.when(yy.cast("int") <= 25, F.lit("20")).otherwise(F.lit("19"))
    text = F.concat(century, yy, F.lit("-"), mm, F.lit("-"), dd)
    return F.when(c.rlike(RELEASE_FILE_LAYOUT), F.try_to_date(text, "yyyy-MM-dd"))
