"""Reading the loosely formatted appointment dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date layouts found in visit extracts: ISO, slashed ISO, and day-first dotted.
DATE_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
)


def parse_loose_date(c: Column) -> Column:
    """Date value of ``c`` when it has one of the known layouts and names a real
    calendar day; null otherwise (empty text, other text, null)."""
    out = F.lit(None).cast("date")
    for pattern, fmt in reversed(DATE_LAYOUTS):
        out = F.when(c.rlike(pattern), F.to_date(F.try_to_timestamp(c, F.lit(fmt)))).otherwise(out)
    return out
