"""Text comparison as the store does it.

Names and titles compare ignoring case and accents, while white space and
punctuation count.  Spark's ICU collation ``UNICODE_CI_AI`` is exactly that
comparison, and it stays inside whole-stage codegen; grouping, joining and
``contains``/``startswith`` on a collated column all honour it.  Results are
always returned as plain (binary) strings: a group of spellings is labelled by
its smallest spelling in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def folded(col: str | Column) -> Column:
    """``col`` under the case- and accent-insensitive collation."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, CASE_ACCENT_INSENSITIVE)


def lower_label(col: str | Column) -> Column:
    """A stored label compared ignoring case (white space counts)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def kind_label(col: str | Column) -> Column:
    """A till scan kind as the jobs read it: trimmed and lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def as_text(col: str | Column) -> Column:
    """An id rendered in decimal for violation keys."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
