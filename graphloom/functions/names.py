"""Name rules for identifier columns.

A column's *stem* is its lower-cased name without a one-letter prefix such as
``o_`` (``o_custkey`` gives ``custkey``).  A column is *key-like* when its stem is
``id`` or ends in ``_id`` or ``key``.  These rules only look at catalog names,
so they are evaluated on the driver over the (small) schema catalog.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX = re.compile(r"^[a-z]_(.+)$")

# Column names that carry free text and never form part of a graph.
IGNORED_COLUMN_NAMES = ("comment", "comments", "note", "notes", "remark", "remarks")

# Relationship names too generic to tell a reader anything.
GENERIC_RELATIONSHIP_NAMES = ("related_to", "has", "is", "linked_to", "connected_to")


def stem(name: str, table: str | None = None) -> str:
    low = name.lower()
    m = _PREFIX.match(low)
    s = m.group(1) if m else low
    if s == "id" and table:
        return f"{table.lower()}_id"
    return s


def is_key_like(name: str) -> bool:
    s = stem(name)
    return s == "id" or s.endswith("_id") or s.endswith("key")


def stem_col(c: Column) -> Column:
    """Column version of :func:`stem` (without the bare ``id`` rule)."""
    low = F.lower(c)
    return F.when(low.rlike(r"^[a-z]_.+$"), F.substring(low, 3, 1 << 20)).otherwise(low)

