"""Streaming jobs run over a data folder's tables read as streams of arriving files.

Stateful jobs size their state-store partitions with ``state_partitions`` (default: twice the
session's cores), which the query keeps for its lifetime once it has first started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rosterflow.plans.table_rules import catalog_contract
from rosterflow.schemas import ENTRY_KEY, ENTRY_SCHEMA, FETCH_ATTEMPT_SCHEMA, RESPONSE_SCHEMA
from rosterflow.session import new_work_dir
from rosterflow.sources.tables import table_stream_path
from rosterflow.streaming import jobs as J


def _source(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    return J.read_stream(spark, table_stream_path(data_dir, name), schema, max_files_per_trigger)


def stream_pantheon_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None, state_partitions: int | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running record counts per English pantheon while landed records stream in."""
    base = work_dir or new_work_dir(spark, "stream_pantheon_counts")
    stream = _source(spark, data_dir, "catalog_entries", ENTRY_SCHEMA, max_files_per_trigger)
    with J.state_partitions(spark, state_partitions or J.default_state_partitions(spark)):
        J.running_value_counts(stream, "pantheon_EN", f"{base}/counts", f"{base}/checkpoint")
    return J.read_upsert_log(spark, f"{base}/counts", ["pantheon_EN"])


STREAM_PANTHEON_COUNTS_SQL = """
SELECT pantheon_EN, count(*) AS count FROM catalog_entries WHERE pantheon_EN IS NOT NULL GROUP BY 1
"""

DEDUPE_COLUMNS = ["source_id", "snapshot_day", "element_pos", "id", "god_name_EN", "pantheon_EN", "role_EN",
                  "ingested_at"]


def stream_dedupe_entries(spark: SparkSession, data_dir: str, work_dir: str | None = None, state_partitions: int | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records with re-delivered copies dropped as they stream in."""
    base = work_dir or new_work_dir(spark, "stream_dedupe")
    stream = _source(spark, data_dir, "catalog_entries", ENTRY_SCHEMA, max_files_per_trigger)
    with J.state_partitions(spark, state_partitions or J.default_state_partitions(spark)):
        J.dedupe_stream(stream, ENTRY_KEY, DEDUPE_COLUMNS, f"{base}/records", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/records").select(*DEDUPE_COLUMNS)


STREAM_DEDUPE_ENTRIES_SQL = f"SELECT DISTINCT {', '.join(DEDUPE_COLUMNS)} FROM catalog_entries"


def stream_fetch_failures_hourly(spark: SparkSession, data_dir: str, work_dir: str | None = None, state_partitions: int | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Attempts and failures per endpoint and clock hour from the fetch log as it streams in."""
    base = work_dir or new_work_dir(spark, "stream_fetch_failures")
    with J.state_partitions(spark, state_partitions or J.default_state_partitions(spark)):
        J.hourly_failures(lambda: _source(spark, data_dir, "fetch_attempts", FETCH_ATTEMPT_SCHEMA,
                                          max_files_per_trigger),
                          f"{base}/windows", f"{base}/checkpoint")
    return J.read_hourly_failures(spark, f"{base}/windows")


STREAM_FETCH_FAILURES_HOURLY_SQL = """
SELECT source_id, date_trunc('hour', requested_at) AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE NOT coalesce(http_status BETWEEN 200 AND 299 OR http_status = 304, false))
         AS failures
FROM (SELECT DISTINCT * FROM fetch_attempts) GROUP BY 1, 2
"""

STREAM_RECORD_COLUMNS = ["response_id", "element_pos", "source_id", "id", "name", "pantheon_EN", "god_name_EN",
                         "role_EN", "card", "free", "new"]
STREAM_RECORD_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("response_id", T.LongType()), ("element_pos", T.IntegerType()), ("source_id", T.LongType()),
    ("id", T.LongType())] + [(c, T.StringType()) for c in STREAM_RECORD_COLUMNS[4:]]])


def stream_responses_to_table(spark: SparkSession, data_dir: str, work_dir: str | None = None, state_partitions: int | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Good records of arriving response bodies appended to the landing table, exactly once."""
    base = work_dir or new_work_dir(spark, "stream_responses")
    stream = _source(spark, data_dir, "api_responses", RESPONSE_SCHEMA, max_files_per_trigger)
    with J.state_partitions(spark, state_partitions or J.default_state_partitions(spark)):
        J.responses_to_table(stream, f"{base}/records", f"{base}/quarantine", f"{base}/checkpoint",
                             STREAM_RECORD_COLUMNS)
    return J.read_batches(spark, f"{base}/records", STREAM_RECORD_SCHEMA)


STREAM_VIOLATION_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("snapshot_day", T.DateType()),
    T.StructField("element_pos", T.IntegerType()), T.StructField("reasons", T.ArrayType(T.StringType()))])


def stream_rule_violations(spark: SparkSession, data_dir: str, work_dir: str | None = None, state_partitions: int | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Required-field and length checks on records as they stream in; the quarantine table."""
    base = work_dir or new_work_dir(spark, "stream_rules")
    contract = catalog_contract(spark, data_dir)
    stream = _source(spark, data_dir, "catalog_entries", ENTRY_SCHEMA, max_files_per_trigger)
    with J.state_partitions(spark, state_partitions or J.default_state_partitions(spark)):
        J.rule_violations(stream, contract, f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint",
                          ["source_id", "snapshot_day", "element_pos"])
    return J.read_batches(spark, f"{base}/quarantine", STREAM_VIOLATION_SCHEMA)
