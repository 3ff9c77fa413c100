"""Ordering of source lines.

"Later" means a larger ``(extract_ts, extract_file, line_no)``.  Re-delivered
copies of a line are identical, so they never tie with different values.  For
tables without provenance the caller names its own ordering columns.
"""

from __future__ import annotations

LINE_ORDER: tuple[str, ...] = ("extract_ts", "extract_file", "line_no")
LINE_ID: tuple[str, ...] = ("extract_file", "line_no")

