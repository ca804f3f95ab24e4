"""Text cleaning shared by request screening and coupon checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
