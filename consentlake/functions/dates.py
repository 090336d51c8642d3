"""Dates as people write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def written_date(text: Column) -> Column:
    """The date that a text written YYYY-MM-DD or MM/DD/YYYY names; NULL for anything else, such as 30 February."""
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    turned = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.concat_ws("-", F.right(text, F.lit(4)), F.left(text, F.lit(2)), F.substring(text, 4, 2)))
    return F.coalesce(iso, turned).try_cast("date")
