"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the Greenwald-Khanna
sketch behind ``percentile_approx``; both are partial aggregates whose buffers have a fixed size,
so they scale with the number of groups, not rows.

Heavy hitters come from the frequent-items sketch behind ``approx_top_k``, which tracks a fixed number
of values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group_cols: list[str], col: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group (HyperLogLog++, relative sd ``rsd``)."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def approx_percentiles(df: DataFrame, group_col: str, col: str, percents: list[int],
                       accuracy: int = 10000) -> DataFrame:
    """Per group: row count ``n`` and ``p<p>`` estimates with rank error about n / ``accuracy``."""
    pcts = F.percentile_approx(col, [p / 100 for p in percents], accuracy)
    res = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("n"), pcts.alias("_p"))
    return res.select(group_col, "n", *[F.col("_p")[i].alias(f"p{p}") for i, p in enumerate(percents)])


def heavy_hitters(df: DataFrame, col: str, support: float = 0.02, error: float = 0.005,
                  tracked: int = 10_000) -> DataFrame:
    """Values holding at least ``support`` of the non-null rows, with estimated counts.

    One pass with Spark's frequent-items sketch of at most ``tracked`` values. Every value at or above
    ``support`` is reported and none below ``support - error``. Output: (value, est_count, total).
    """
    most = math.ceil(1 / (support - error))  # no more values can be that frequent
    value = F.col(col).cast("string")
    top = df.where(value.isNotNull()).agg(F.call_function("approx_top_k", value, F.lit(most), F.lit(tracked)).alias("top"),
                                          F.count(F.lit(1)).alias("total"))
    return (top.select(F.explode("top").alias("t"), "total")
            .select(F.col("t.item").alias("value"), F.col("t.count").cast("double").alias("est_count"), "total")
            .where(F.col("est_count") >= F.lit(support - error) * F.col("total")))
