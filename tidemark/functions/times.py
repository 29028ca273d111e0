"""Calendar helpers that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(seconds: Column | str) -> Column:
    """The UTC date of epoch seconds."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(col / 86_400).cast("int"))
