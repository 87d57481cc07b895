"""Name building for people named in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str, missing: str | None = None) -> Column:
    """First name, one space, last name.

    A missing part is left out together with its space; both missing give
    ``''``. Given ``missing``, that text stands in for each missing part instead.
    No trimming, case change or Unicode normalisation is applied.
    """
    f = F.col(first) if isinstance(first, str) else first
    l = F.col(last) if isinstance(last, str) else last
    if missing is not None:
        f, l = F.coalesce(f, F.lit(missing)), F.coalesce(l, F.lit(missing))
    return F.concat_ws(" ", f, l)
