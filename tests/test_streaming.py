import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterflow.plans import stream_jobs as SJ
from rosterflow.plans import table_rules as TR
from rosterflow.session import new_work_dir
from tests.oracle import assert_same_rows

CASES = [
    (SJ.stream_pantheon_counts, SJ.STREAM_PANTHEON_COUNTS_SQL),
    (SJ.stream_dedupe_entries, SJ.STREAM_DEDUPE_ENTRIES_SQL),
    (SJ.stream_fetch_failures_hourly, SJ.STREAM_FETCH_FAILURES_HOURLY_SQL),
    (SJ.stream_rule_violations, TR.STREAM_RULE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_result_matches_batch_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def _split_into_arrivals(spark, data_dir, table, parts):
    """Contiguous chunks of a table in table order, to be written as successive arrivals."""
    folder = new_work_dir(spark, "arrivals")
    tbl = pq.read_table(f"{data_dir}/{table}.parquet")
    bounds = [tbl.num_rows * i // parts for i in range(parts + 1)]
    return folder, [tbl.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


@pytest.mark.parametrize("job,table,sql", [
    (SJ.stream_pantheon_counts, "catalog_entries", SJ.STREAM_PANTHEON_COUNTS_SQL),
    (SJ.stream_dedupe_entries, "catalog_entries", SJ.STREAM_DEDUPE_ENTRIES_SQL),
    (SJ.stream_fetch_failures_hourly, "fetch_attempts", SJ.STREAM_FETCH_FAILURES_HOURLY_SQL),
], ids=["counts", "dedupe", "hourly"])
def test_restart_neither_loses_nor_repeats(spark, sf001, job, table, sql):
    folder, chunks = _split_into_arrivals(spark, sf001, table, 3)
    target = f"{folder}/{table}.parquet"
    work = new_work_dir(spark, "restart")
    for chunk in chunks:
        # Each chunk arrives as new files; the job is stopped and restarted in between.
        os.makedirs(target, exist_ok=True)
        pq.write_table(chunk, f"{target}/part-{len(os.listdir(target))}.parquet")
        result = job(spark, folder, work_dir=work, max_files_per_trigger=1)
    assert_same_rows(result, sf001, sql)
    again = job(spark, folder, work_dir=work)
    assert_same_rows(again, sf001, sql)
    assert result.count() == again.count()


def test_dedupe_drops_copies_across_batches(spark):
    # Made-up records: the same key arrives in two separate batches.
    folder = new_work_dir(spark, "copies")
    work = new_work_dir(spark, "copies_work")
    base = spark.createDataFrame(
        [(1, "2026-01-01", 0, 7, "A", "P", "R", "2026-01-01 10:00:00")],
        "source_id long, snapshot_day string, element_pos int, id long, god_name_EN string, "
        "pantheon_EN string, role_EN string, ingested_at string")
    full = base.select(
        "source_id", F.col("snapshot_day").cast("date").alias("snapshot_day"), "element_pos", "id",
        F.lit("n").alias("name"), F.lit(None).cast("string").alias("title"), F.lit("").alias("free"),
        F.lit("").alias("new"), F.lit("p").alias("pantheon"), F.lit(None).cast("string").alias("pros"),
        F.lit(None).cast("string").alias("type"), F.lit("r").alias("role"), F.lit("c").alias("card"),
        "pantheon_EN", "god_name_EN", "role_EN", F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))
    for _ in range(2):
        full.write.mode("append").parquet(f"{folder}/catalog_entries.parquet")
        out = SJ.stream_dedupe_entries(spark, folder, work_dir=work, max_files_per_trigger=1)
    assert out.count() == 1


def test_hourly_windows_are_finalized_once(spark, sf001):
    work = new_work_dir(spark, "hourly_final")
    result = SJ.stream_fetch_failures_hourly(spark, sf001, work_dir=work, max_files_per_trigger=1)
    final = spark.read.parquet(f"{work}/windows/final")
    assert final.count() > 0
    assert final.groupBy("source_id", "window_start").count().where("count > 1").count() == 0
    assert result.groupBy("source_id", "window_start").count().where("count > 1").count() == 0


def test_staged_batch_is_read_from_files(spark, tmp_path):
    from rosterflow.streaming.jobs import staged_batch

    for _ in range(2):  # a replay replaces the batch
        staged = staged_batch(spark.range(5), str(tmp_path), 3)
        assert staged.count() == 5 and "batch_id=3" in staged.inputFiles()[0]
