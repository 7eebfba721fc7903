"""Reports over the fetch log, the endpoint list and their references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.ip import ip_label, is_ipv4, is_ipv6
from rosterflow.operators import fetchlog, payloads, snapshots
from rosterflow.sources.tables import read_table


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_attempts")


# --- IP addresses -----------------------------------------------------------------------------

def ipv4_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each logged client address is a strict dotted IPv4 address."""
    return _attempts(spark, data_dir).select("attempt_id", "client_addr",
                                             is_ipv4(F.col("client_addr")).alias("is_ipv4"))


IPV4_CHECK_SQL = r"""
SELECT attempt_id, client_addr, coalesce(regexp_full_match(client_addr,
  '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}'), false) AS is_ipv4
FROM fetch_attempts
"""


def ipv6_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each logged client address is a full eight-group IPv6 address."""
    return _attempts(spark, data_dir).select("attempt_id", "client_addr",
                                             is_ipv6(F.col("client_addr")).alias("is_ipv6"))


IPV6_CHECK_SQL = r"""
SELECT attempt_id, client_addr,
  coalesce(regexp_full_match(client_addr, '[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}'), false) AS is_ipv6
FROM fetch_attempts
"""


def ip_validity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """'valid' or 'invalid' for every logged client and server address (strict rules)."""
    return _attempts(spark, data_dir).select(
        "attempt_id", "client_addr", "server_addr",
        ip_label(F.col("client_addr")).alias("client_label"),
        ip_label(F.col("server_addr")).alias("server_label"))


_V4 = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}"
_V6 = r"[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}"

IP_VALIDITY_LABELS_SQL = f"""
SELECT attempt_id, client_addr, server_addr,
  CASE WHEN coalesce(regexp_full_match(client_addr, '{_V4}') OR regexp_full_match(client_addr, '{_V6}'), false)
       THEN 'valid' ELSE 'invalid' END AS client_label,
  CASE WHEN coalesce(regexp_full_match(server_addr, '{_V4}') OR regexp_full_match(server_addr, '{_V6}'), false)
       THEN 'valid' ELSE 'invalid' END AS server_label
FROM fetch_attempts
"""


def ip_validity_labels_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client address labels under the lenient IPv6 group rule (signs, 0x, underscores, padding)."""
    return _attempts(spark, data_dir).select(
        "attempt_id", "client_addr", ip_label(F.col("client_addr"), lenient=True).alias("label"))


IP_VALIDITY_LABELS_LENIENT_SQL = r"""
SELECT attempt_id, client_addr,
  CASE WHEN coalesce(regexp_full_match(client_addr, '""" + _V4 + r"""'), false)
         OR coalesce(len(string_split(client_addr, ':')) = 8 AND list_bool_and(list_transform(
              string_split(client_addr, ':'),
              lambda g: length(g) <= 4 AND regexp_full_match(g,
                '[ \t\n\r\x0B\f]*\+?(0[xX]_?)?[0-9A-Fa-f](_?[0-9A-Fa-f])*[ \t\n\r\x0B\f]*|[ \t\n\r\x0B\f]+-0+[ \t\n\r\x0B\f]*'))),
              false)
       THEN 'valid' ELSE 'invalid' END AS label
FROM fetch_attempts
"""


def ip_validity_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fetch attempts per endpoint, month and client address family."""
    return fetchlog.ip_validity_by_source(_attempts(spark, data_dir))


IP_VALIDITY_BY_SOURCE_SQL = f"""
SELECT source_id, month, family, count(*) AS attempts FROM (
  SELECT source_id, CAST(date_trunc('month', requested_at) AS DATE) AS month,
    CASE WHEN coalesce(regexp_full_match(client_addr, '{_V4}'), false) THEN 'ipv4'
         WHEN coalesce(regexp_full_match(client_addr, '{_V6}'), false) THEN 'ipv6'
         ELSE 'invalid' END AS family
  FROM (SELECT DISTINCT * FROM fetch_attempts))
GROUP BY ALL
"""


# --- fetch outcomes ---------------------------------------------------------------------------

def fetch_success_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and day: attempts, successes, failures, timeouts, retries and bytes."""
    return fetchlog.fetch_success_daily(_attempts(spark, data_dir))


FETCH_SUCCESS_DAILY_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
b AS (SELECT source_id, CAST(requested_at AS DATE) AS day, http_status, attempt, response_bytes,
             coalesce(http_status BETWEEN 200 AND 299 OR http_status = 304, false) AS ok FROM a)
SELECT source_id, day, count(*) AS attempts, count(*) FILTER (WHERE ok) AS succeeded,
       count(*) FILTER (WHERE NOT ok AND http_status IS NOT NULL) AS failed,
       count(*) FILTER (WHERE http_status IS NULL) AS timed_out,
       count(*) FILTER (WHERE attempt > 1) AS retries,
       coalesce(sum(response_bytes) FILTER (WHERE ok), 0) AS bytes
FROM b GROUP BY source_id, day
"""


def failed_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled endpoints tried on a day without any successful answer that day."""
    return fetchlog.failed_source_days(_attempts(spark, data_dir), read_table(spark, data_dir, "api_sources"))


FAILED_SOURCE_DAYS_SQL = """
WITH b AS (SELECT *, CAST(requested_at AS DATE) AS day,
                  coalesce(http_status BETWEEN 200 AND 299 OR http_status = 304, false) AS ok
           FROM fetch_attempts
           WHERE source_id IN (SELECT source_id FROM api_sources WHERE enabled))
SELECT source_id, day, count(DISTINCT attempt_id) AS attempts,
       first(http_status ORDER BY requested_at DESC, attempt_id DESC) AS last_status
FROM b GROUP BY source_id, day HAVING NOT bool_or(ok)
"""


def fetch_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 95th and 99th percentile and maximum fetch duration per endpoint."""
    return fetchlog.duration_percentiles(_attempts(spark, data_dir))


FETCH_DURATION_PERCENTILES_SQL = """
WITH a AS (SELECT source_id, duration_ms FROM (SELECT DISTINCT * FROM fetch_attempts)),
r AS (SELECT source_id, duration_ms,
             row_number() OVER (PARTITION BY source_id ORDER BY duration_ms) AS rn,
             count(*) OVER (PARTITION BY source_id) AS n FROM a)
SELECT source_id, max(n) AS attempts,
       max(duration_ms) FILTER (WHERE rn = ceil(n * 50 / 100)) AS p50,
       max(duration_ms) FILTER (WHERE rn = ceil(n * 95 / 100)) AS p95,
       max(duration_ms) FILTER (WHERE rn = ceil(n * 99 / 100)) AS p99,
       max(duration_ms) AS max_ms
FROM r GROUP BY source_id
"""


# --- endpoints --------------------------------------------------------------------------------

def normalized_url(url: F.Column) -> F.Column:
    """A URL with surrounding white space removed and its scheme (before '://') lower-cased."""
    trimmed = F.regexp_replace(url, r"(?U)\A\s+|\s+\z", "")
    scheme = F.regexp_extract(trimmed, r"\A([^:/]*)://", 1)
    rest = trimmed.substr(F.length(scheme) + 1, F.length(trimmed))
    return F.when(scheme != "", F.concat(F.lower(scheme), rest)).otherwise(trimmed)


def source_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint URLs registered under several source ids once written alike."""
    sources = read_table(spark, data_dir, "api_sources")
    norm = sources.select(normalized_url(F.col("url")).alias("url"), "source_id")
    return (norm.groupBy("url")
            .agg(F.countDistinct("source_id").alias("sources"),
                 F.array_sort(F.collect_set("source_id")).alias("source_ids"))
            .where(F.col("sources") >= 2))


SOURCE_URL_CONFLICTS_SQL = r"""
WITH t AS (SELECT source_id, regexp_replace(url, '^\s+|\s+$', '', 'g') AS u FROM api_sources),
s AS (SELECT source_id, u, regexp_extract(u, '^([^:/]*)://', 1) AS scheme FROM t),
n AS (SELECT source_id, CASE WHEN scheme <> '' THEN lower(scheme) || substr(u, length(scheme) + 1) ELSE u END AS url
      FROM s)
SELECT url, count(DISTINCT source_id) AS sources, list_sort(list(DISTINCT source_id)) AS source_ids
FROM n GROUP BY url HAVING count(DISTINCT source_id) >= 2
"""


def orphan_source_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, fetch attempts and landed records whose endpoint is not registered."""
    known = read_table(spark, data_dir, "api_sources").select("source_id")
    parts = []
    for table, ts in (("api_responses", "fetched_at"), ("fetch_attempts", "requested_at"),
                      ("catalog_entries", "ingested_at")):
        rows = read_table(spark, data_dir, table).select("source_id", F.col(ts).alias("ts"))
        parts.append(rows.join(known, "source_id", "left_anti")
                     .groupBy("source_id").agg(F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_seen"))
                     .select(F.lit(table).alias("table_name"), "source_id", "rows", "first_seen"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ORPHAN_SOURCE_REFERENCES_SQL = """
SELECT 'api_responses' AS table_name, source_id, count(*) AS rows, min(fetched_at) AS first_seen
FROM api_responses WHERE source_id NOT IN (SELECT source_id FROM api_sources) GROUP BY source_id
UNION ALL
SELECT 'fetch_attempts', source_id, count(*), min(requested_at)
FROM fetch_attempts WHERE source_id NOT IN (SELECT source_id FROM api_sources) GROUP BY source_id
UNION ALL
SELECT 'catalog_entries', source_id, count(*), min(ingested_at)
FROM catalog_entries WHERE source_id NOT IN (SELECT source_id FROM api_sources) GROUP BY source_id
"""


def source_freshness(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Per enabled endpoint: last snapshot day, last good fetch and days stale at ``as_of``."""
    enabled = read_table(spark, data_dir, "api_sources").where(F.col("enabled")).select("source_id")
    last_snapshot = snapshots.latest_days(read_table(spark, data_dir, "catalog_entries").select(
        "source_id", "snapshot_day")).withColumnRenamed("snapshot_day", "last_snapshot")
    good = payloads.record_counts(read_table(spark, data_dir, "api_responses")).where(F.col("records") > 0)
    last_good = good.groupBy("source_id").agg(F.max("fetched_at").alias("last_good_fetch"))
    return (enabled.join(last_snapshot, "source_id", "left").join(last_good, "source_id", "left")
            .select("source_id", "last_snapshot", "last_good_fetch",
                    F.datediff(F.lit(as_of).cast("date"), F.col("last_snapshot")).cast("int").alias("stale_days")))


def endpoint_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and day: fetch outcomes next to the records landed for that snapshot day.

    A day with fetches but no landed rows (or landed rows but no logged fetch) shows at once. Both
    sides are aggregated per (source_id, day) before the full outer join, so the join is between
    two tables of one row per endpoint-day.
    """
    fetches = fetchlog.fetch_success_daily(_attempts(spark, data_dir)).select(
        "source_id", "day", "attempts", "succeeded", "failed", "timed_out")
    landed = (snapshots.distinct_records(read_table(spark, data_dir, "catalog_entries"), [])
              .groupBy("source_id", F.col("snapshot_day").alias("day"))
              .agg(F.count(F.lit(1)).alias("records")))
    both = fetches.join(landed, ["source_id", "day"], "full_outer")
    return both.select(
        "source_id", "day",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("attempts", "succeeded", "failed", "timed_out",
                                                                     "records")],
        (F.coalesce("records", F.lit(0)) > 0).alias("landed"))


ENDPOINT_HEALTH_DAILY_SQL = """
WITH f AS (""" + FETCH_SUCCESS_DAILY_SQL + """),
l AS (SELECT source_id, snapshot_day AS day, count(*) AS records
      FROM (SELECT DISTINCT * FROM catalog_entries) GROUP BY ALL)
SELECT coalesce(f.source_id, l.source_id) AS source_id, coalesce(f.day, l.day) AS day,
       coalesce(f.attempts, 0) AS attempts, coalesce(f.succeeded, 0) AS succeeded,
       coalesce(f.failed, 0) AS failed, coalesce(f.timed_out, 0) AS timed_out,
       coalesce(l.records, 0) AS records, coalesce(l.records, 0) > 0 AS landed
FROM f FULL OUTER JOIN l ON f.source_id = l.source_id AND f.day = l.day
"""


def fetch_retry_plan(spark: SparkSession, data_dir: str, base_minutes: int = 1,
                     max_minutes: int = 1440) -> DataFrame:
    """Enabled endpoints whose latest attempt failed, and when to try them next.

    Per endpoint: the latest attempt (ties: larger attempt_id), the failures logged after its last
    success (all of its attempts if it never succeeded), and ``retry_at``: the latest attempt plus
    an exponential back-off of ``base_minutes * 2^(failures - 1)`` minutes, capped at
    ``max_minutes``. Everything is a per-endpoint aggregate over distinct attempts, so a busy
    endpoint costs map-side partial aggregates only.
    """
    sources = read_table(spark, data_dir, "api_sources").where(F.col("enabled")).select("source_id")
    attempts = fetchlog.distinct_attempts(_attempts(spark, data_dir), ["source_id", "requested_at", "http_status"])
    ok = fetchlog.succeeded(F.col("http_status"))
    per_source = attempts.groupBy("source_id").agg(
        F.max(F.struct("requested_at", "attempt_id", "http_status")).alias("_last"),
        F.max(F.when(ok, F.col("requested_at"))).alias("last_success_at"))
    failing = per_source.where(~fetchlog.succeeded(F.col("_last.http_status")))
    since = (attempts.join(failing.select("source_id", "last_success_at"), "source_id")
             .where(F.col("last_success_at").isNull() | (F.col("requested_at") > F.col("last_success_at")))
             .groupBy("source_id").agg(F.count(F.lit(1)).alias("failures")))
    backoff = F.least(F.lit(base_minutes) * F.pow(F.lit(2), F.col("failures") - 1), F.lit(max_minutes))
    return (failing.join(since, "source_id").join(sources, "source_id", "left_semi")
            .select("source_id", F.col("_last.requested_at").alias("last_attempt_at"),
                    F.col("_last.http_status").alias("last_status"), "last_success_at",
                    F.col("failures").cast("bigint").alias("failures"),
                    (F.col("_last.requested_at") + F.make_dt_interval(mins=backoff.cast("int"))).alias("retry_at")))


FETCH_RETRY_PLAN_SQL = """
WITH a AS (SELECT DISTINCT attempt_id, source_id, requested_at, http_status FROM fetch_attempts),
s AS (SELECT source_id,
             max(requested_at) FILTER (WHERE coalesce(http_status BETWEEN 200 AND 299 OR http_status = 304, false))
               AS last_success_at,
             max((requested_at, attempt_id)) AS last_key
      FROM a GROUP BY source_id),
l AS (SELECT s.source_id, s.last_success_at, a.requested_at AS last_attempt_at, a.http_status AS last_status
      FROM s JOIN a ON a.source_id = s.source_id AND a.requested_at = s.last_key[1] AND a.attempt_id = s.last_key[2]
      WHERE NOT coalesce(a.http_status BETWEEN 200 AND 299 OR a.http_status = 304, false)),
f AS (SELECT l.source_id, count(*) AS failures FROM l JOIN a ON a.source_id = l.source_id
      WHERE l.last_success_at IS NULL OR a.requested_at > l.last_success_at GROUP BY l.source_id)
SELECT l.source_id, last_attempt_at, last_status, last_success_at, failures,
       last_attempt_at + to_minutes(CAST(least(pow(2, failures - 1), 1440) AS BIGINT)) AS retry_at
FROM l JOIN f USING (source_id)
WHERE l.source_id IN (SELECT source_id FROM api_sources WHERE enabled)
"""
