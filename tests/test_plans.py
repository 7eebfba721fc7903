"""The physical plans have the shape the jobs are designed for."""

from rosterflow.operators import contract as R
from rosterflow.operators.profiling import count_values
from rosterflow.plans import catalog_reports as C
from rosterflow.plans import fetch_reports as FR


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_value_counts_prune_scan_and_aggregate_partially(spark, sf001):
    entries = spark.read.parquet(f"{sf001}/catalog_entries.parquet")
    plan = _plan(count_values(entries, "pantheon_EN"))
    assert "ReadSchema: struct<pantheon_EN:string>" in plan
    assert "partial_count" in plan
    assert "isnotnull(pantheon_EN" in plan and "PushedFilters: [IsNotNull(pantheon_EN)]" in plan


def test_ip_labels_stay_in_the_jvm(spark, sf001):
    plan = _plan(FR.ip_validity_labels(spark, sf001)) + _plan(FR.ip_validity_labels_lenient(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<attempt_id:bigint,client_addr:string,server_addr:string>" in plan


def test_latest_snapshot_uses_a_semi_join(spark, sf001):
    plan = _plan(C.top_pantheons_per_source(spark, sf001))
    assert "LeftSemi" in plan


def test_missing_ids_are_range_sorted_not_gathered(spark, sf001):
    df = spark.read.parquet(f"{sf001}/catalog_entries.parquet").select("source_id", "snapshot_day", "element_pos", "id")
    ordered = df.where("id IS NULL").orderBy("source_id", "snapshot_day", "element_pos")
    assert "rangepartitioning" in _plan(ordered)
    out = R.assign_ids(df, "id", ["source_id", "snapshot_day", "element_pos"])
    assert "BroadcastHashJoin" in _plan(out) or "BroadcastExchange" in _plan(out)
