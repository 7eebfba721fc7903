"""Bounded-memory estimates over the catalog records and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import fetchlog, sketches
from rosterflow.sources.tables import read_table


def approx_distinct_characters_per_pantheon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct English character names per pantheon (HyperLogLog++, ~1% error)."""
    entries = read_table(spark, data_dir, "catalog_entries").where(F.col("pantheon_EN").isNotNull())
    est = sketches.approx_distinct(entries, ["pantheon_EN"], "god_name_EN")
    return est.select("pantheon_EN", F.col("estimate").alias("distinct_names"))


def approx_distinct_client_addrs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per day, with the exact number of log lines."""
    rows = read_table(spark, data_dir, "fetch_attempts").select(
        F.to_date("requested_at").alias("day"), "client_addr")
    return rows.groupBy("day").agg(
        F.approx_count_distinct("client_addr", 0.01).cast("double").alias("addrs"),
        F.count(F.lit(1)).alias("attempts"))


def approx_fetch_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50, p95 and p99 fetch duration per endpoint over distinct attempts."""
    attempts = fetchlog.distinct_attempts(read_table(spark, data_dir, "fetch_attempts"), ["source_id", "duration_ms"])
    res = sketches.approx_percentiles(attempts, "source_id", "duration_ms", [50, 95, 99])
    return res.select("source_id", F.col("n").cast("bigint").alias("attempts"),
                      *[F.col(c).cast("int").alias(c) for c in ("p50", "p95", "p99")])


def approx_top_pantheons(spark: SparkSession, data_dir: str, support: float = 0.02,
                         error: float = 0.005) -> DataFrame:
    """Pantheons holding at least ``support`` of all records, found in one bounded-memory pass."""
    entries = read_table(spark, data_dir, "catalog_entries").select("pantheon_EN")
    hh = sketches.heavy_hitters(entries, "pantheon_EN", support, error)
    return hh.select(F.col("value").alias("pantheon_EN"), "est_count")
