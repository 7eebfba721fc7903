"""Text helpers: white-space stripping, case folding and lengths as the table rules count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white-space character)."""
    return F.regexp_replace(col, r"(?U)\A\s+|\s+\z", "")


def fold(col: Column) -> Column:
    """Folded form for loose matching: white space stripped at both ends, then lower-cased character by
    character. ``lower`` maps two letters by their context or to two characters; those are mapped first."""
    return F.lower(F.translate(strip_ws(col), "İΣ", "iσ"))


def rule_length(col: Column) -> Column:
    """Length in code points after trailing U+0020 spaces are removed (what VARCHAR(n) limits)."""
    return F.length(F.rtrim(col)).cast("bigint")


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space."""
    return col.rlike(r"(?U)\A\s*\z")
