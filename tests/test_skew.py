"""Results stay exact when one key holds a third of all rows.

The tables are made up by the test: one endpoint, one snapshot day, one pantheon and one English
name each take a third of the rows.
"""

from collections import Counter

from pyspark.sql import functions as F

from rosterflow.operators import contract as R
from rosterflow.operators import profiling, snapshots
from rosterflow.operators.identity import connected_components
from rosterflow.plans.table_rules import catalog_contract

N = 3000


def _rows():
    rows = []
    for i in range(N):
        hot = i % 3 == 0
        rows.append({
            "source_id": 1 if hot else 2 + i % 7,
            "snapshot_day": "2026-03-01" if hot else f"2026-03-{2 + i % 20:02d}",
            "element_pos": i,
            "id": 42 if hot and i % 2 == 0 else i,
            "pantheon_EN": "Solvarin" if hot else f"P{i % 11}",
            "god_name_EN": "Hub" if hot else f"G{i % 400}",
        })
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame([tuple(r.values()) for r in rows],
                               "source_id long, snapshot_day string, element_pos int, id long, "
                               "pantheon_EN string, god_name_EN string")
    return df.withColumn("snapshot_day", F.col("snapshot_day").cast("date")).repartition(8)


def test_counts_latest_snapshot_and_keys_under_skew(spark, sf0001):
    rows = _rows()
    df = _frame(spark, rows)
    got = {r.value: r["count"] for r in profiling.value_counts(df, "pantheon_EN").collect()}
    assert got == Counter(r["pantheon_EN"] for r in rows)

    latest = {}
    for r in rows:
        latest[r["source_id"]] = max(latest.get(r["source_id"], ""), r["snapshot_day"])
    want_latest = sum(1 for r in rows if r["snapshot_day"] == latest[r["source_id"]])
    assert snapshots.latest_snapshot_rows(df).count() == want_latest

    contract = catalog_contract(spark, sf0001)
    keys = {(r.source_id, str(r.snapshot_day), r.id): r["count"]
            for r in R.check_primary_key(df.withColumn("name", F.lit("n")), contract).collect()}
    per_key = Counter((r["source_id"], r["snapshot_day"], r["id"]) for r in rows)
    assert keys == {k: c for k, c in per_key.items() if c > 1}


def test_only_rows_that_may_share_an_id_are_moved(spark, sf0001):
    """Even when no side of a join is small enough to broadcast."""
    df = spark.range(4000, numPartitions=4).select(
        F.lit(1).alias("source_id"), F.lit("2026-03-01").cast("date").alias("snapshot_day"), F.spark_partition_id().alias("part"),
        F.when(F.col("id") % 1000 == 999, F.lit(None)).when(F.col("id") % 100 == 0, F.lit(0)).otherwise(F.col("id")).alias("id"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flagged = R.bad_key_flag(df, catalog_contract(spark, sf0001))
        got = flagged.withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert Counter((r.id, r._key_bad) for r in got if r._key_bad) == {(0, True): 40, (None, True): 4}
    assert len(got) == 4000 and sum(r.part != r.now for r in got if r.id != 0) < 10


def test_identity_clusters_with_a_hub_name(spark):
    rows = _rows()
    df = _frame(spark, rows)
    comps = {(r.source_id, r.id): (r.rep.source_id, r.rep.id, r.size)
             for r in connected_components(df.select("source_id", "id", F.lower("god_name_EN").alias("k")),
                                           ["source_id", "id"], "k").collect()}
    hub_nodes = {(r["source_id"], r["id"]) for r in rows if r["god_name_EN"] == "Hub"}
    rep = min(hub_nodes)
    assert all(comps[n] == (rep[0], rep[1], len(hub_nodes)) for n in hub_nodes)
    assert len(comps) == len({(r["source_id"], r["id"]) for r in rows})
