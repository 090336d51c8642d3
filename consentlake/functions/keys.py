"""Key and presence tests.

Keys match case-insensitively but are never trimmed, and a NULL key never
matches. "Blank" means the value written as text is exactly the empty string;
a typed number never writes as blank, so the test only matters for text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lowered(col: Column | str) -> Column:
    """Case-folded join key; white space is kept as delivered."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def written_blank(col: Column | str) -> Column:
    """True where the value, written as text, is exactly '' (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string") == F.lit("")


def has_value(col: Column | str) -> Column:
    """Neither NULL nor blank: the consent test. Never NULL itself."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & F.coalesce(~written_blank(c), F.lit(False))


def is_missing(col: Column | str) -> Column:
    """NULL or blank: the exact complement of :func:`has_value`."""
    return ~has_value(col)
