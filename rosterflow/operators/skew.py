"""Joins against a table with one row per key, where few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000
LEAST_HOT_ROWS = 100


def join_unique(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has at most one row per ``key``.

    Keys with more than a thousandth of all rows are joined by broadcast, so their rows stay where they are.
    There are fewer than a thousand of them, whatever the size of the tables. ``rows`` is read more than
    once: pass a written table.
    """
    least = max(rows.count() // HOT_SHARE, LEAST_HOT_ROWS)
    hot = rows.groupBy(*key).count().where(F.col("count") > least).select(*key).collect()
    if not hot:
        return rows.join(lookup, key)
    hot = F.broadcast(rows.sparkSession.createDataFrame(hot, rows.select(*key).schema))
    return (rows.join(hot, key, "left_anti").join(lookup, key)
            .unionByName(rows.join(F.broadcast(lookup.join(hot, key, "left_semi")), key)))
