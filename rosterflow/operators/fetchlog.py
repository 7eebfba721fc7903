"""Operators over the HTTP fetch log: daily success, failing days, durations and client addresses.

The log repeats about one line in a hundred; jobs that count attempts remove copies first (a
shuffle on the attempt id and the few columns a report reads, which spreads a hot endpoint over all
tasks) and then aggregate per endpoint with map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.ip import ip_family


def distinct_attempts(attempts: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each logged attempt once (exact repeated lines dropped), projected to ``cols``.

    Log lines with the same attempt_id are copies, so the attempt id plus the columns a report
    reads identify an attempt: only those columns are shuffled, not URLs and address strings.
    """
    if cols is None:
        return attempts.dropDuplicates()
    return attempts.select("attempt_id", *[c for c in cols if c != "attempt_id"]).distinct()


def succeeded(status: F.Column) -> F.Column:
    """A successful fetch: HTTP 2xx or 304 (not modified)."""
    return F.coalesce(status.between(200, 299) | (status == 304), F.lit(False))


def fetch_success_daily(attempts: DataFrame) -> DataFrame:
    """Per (source_id, day): attempts, succeeded, failed, timed out, retries and bytes."""
    rows = distinct_attempts(attempts, ["source_id", "requested_at", "http_status", "attempt", "response_bytes"]).select(
        "source_id", F.to_date("requested_at").alias("day"), "http_status", "attempt", "response_bytes")
    ok = succeeded(F.col("http_status"))
    timed_out = F.col("http_status").isNull()
    return rows.groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, 1)).alias("succeeded"),
        F.count(F.when(~ok & ~timed_out, 1)).alias("failed"),
        F.count(F.when(timed_out, 1)).alias("timed_out"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
        F.coalesce(F.sum(F.when(ok, F.col("response_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def failed_source_days(attempts: DataFrame, sources: DataFrame) -> DataFrame:
    """Enabled sources tried on a day with no successful answer that day.

    (source_id, day, attempts, last_status): distinct attempt ids, and the status of the latest
    attempt that day (ties: larger attempt_id).
    """
    enabled = sources.where(F.col("enabled")).select("source_id")
    rows = attempts.select("source_id", "attempt_id", "requested_at", "http_status",
                           F.to_date("requested_at").alias("day"))
    latest = F.struct(F.col("requested_at"), F.col("attempt_id"), F.col("http_status").alias("s"))
    per_day = rows.groupBy("source_id", "day").agg(
        F.countDistinct("attempt_id").alias("attempts"),
        F.max(succeeded(F.col("http_status")).cast("int")).alias("_any_ok"),
        F.max(latest).alias("_latest"),
    )
    return (per_day.where(F.col("_any_ok") == 0)
            .join(enabled, "source_id", "left_semi")
            .select("source_id", "day", "attempts", F.col("_latest.s").alias("last_status")))


def exact_percentiles(values: DataFrame, group_col: str, value_col: str,
                      percents: list[int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at 1-based rank ceil(p * n / 100).

    Rows are first counted per (group, value) with map-side partial counts, then a running sum
    over each group's distinct values finds the ranks. The window holds one row per distinct value
    of a group, so a group with a tenth of all rows still costs only its number of distinct values.
    Output: group, n, one column ``p<p>`` per percent, and ``max``.
    """
    counts = values.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(group_col).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(group_col)
    ranked = counts.select(group_col, value_col,
                           F.sum("_c").over(w_run).alias("_cum"),
                           F.sum("_c").over(w_all).alias("_n"))
    aggs = [F.first("_n").alias("n")]
    for p in percents:
        target = F.ceil(F.col("_n") * F.lit(p) / F.lit(100))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value_col))).alias(f"p{p}"))
    aggs.append(F.max(value_col).alias("max"))
    return ranked.groupBy(group_col).agg(*aggs)


def duration_percentiles(attempts: DataFrame) -> DataFrame:
    """Exact p50, p95, p99 and max of duration_ms per source over distinct attempts."""
    res = exact_percentiles(distinct_attempts(attempts, ["source_id", "duration_ms"]),
                            "source_id", "duration_ms", [50, 95, 99])
    return res.select("source_id", F.col("n").cast("bigint").alias("attempts"),
                      F.col("p50").cast("int").alias("p50"), F.col("p95").cast("int").alias("p95"),
                      F.col("p99").cast("int").alias("p99"), F.col("max").cast("int").alias("max_ms"))


def ip_validity_by_source(attempts: DataFrame) -> DataFrame:
    """Distinct attempts per (source_id, month, address family of client_addr)."""
    rows = distinct_attempts(attempts, ["source_id", "requested_at", "client_addr"]).select(
        "source_id", F.trunc("requested_at", "month").alias("month"),
        ip_family(F.col("client_addr")).alias("family"))
    return rows.groupBy("source_id", "month", "family").agg(F.count(F.lit(1)).alias("attempts"))
