"""Record encodings: JSON values of typed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON options that keep null fields as JSON null instead of dropping them.
KEEP_NULLS = {"ignoreNullFields": "false"}


def json_of(*cols: str | Column) -> Column:
    """A JSON object of the given columns; null values stay as JSON null."""
    return F.to_json(F.struct(*cols), KEEP_NULLS)


def parse_json(value: Column | str, schema: str) -> Column:
    """Parse a JSON value against an explicit DDL schema."""
    col = F.col(value) if isinstance(value, str) else value
    return F.from_json(col, schema)


def floor_to(col: Column | str, size: int) -> Column:
    """Epoch-aligned start of the ``size``-wide window holding ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return c - F.pmod(c, F.lit(size))
