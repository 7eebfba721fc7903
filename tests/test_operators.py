from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.operators import contract as R
from rosterflow.operators import profiling
from rosterflow.plans.table_rules import catalog_contract


def test_defaults_fill_absent_and_null_columns(spark, sf0001):
    contract = catalog_contract(spark, sf0001)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "true")], "id long, free string")
    rows = R.apply_defaults(df, contract).orderBy("id").collect()
    assert [(r.free, r.new) for r in rows] == [("", ""), ("", ""), ("true", "")]


def test_assign_ids_gap_free_over_partitions(spark):
    rows = [(k, None if k % 3 == 0 else 100 + k) for k in range(60)]
    df = spark.createDataFrame(rows, "k long, id long").repartition(7)
    out = {r.k: r.id for r in R.assign_ids(df, "id", ["k"]).collect()}
    nulls = sorted(k for k, i in rows if i is None)
    assert [out[k] for k in nulls] == list(range(160, 160 + len(nulls)))
    assert all(out[k] == i for k, i in rows if i is not None)


def test_assign_ids_start_at_one_without_supplied_ids(spark):
    df = spark.createDataFrame([(k, None) for k in range(5)], "k long, id long")
    assert sorted(r.id for r in R.assign_ids(df, "id", ["k"]).collect()) == [1, 2, 3, 4, 5]


def test_checks_on_damaged_records(spark, sf0001):
    # Made-up records with one fault each.
    contract = catalog_contract(spark, sf0001)
    base = dict(id=1, name="n", title=None, free="", new="", pantheon="p", pros=None, type=None, role="r",
                card="c", pantheon_EN="P", god_name_EN="G", role_EN="R")
    recs = [dict(base, id=1), dict(base, id=2, name=None), dict(base, id=3, free="true"),
            dict(base, id=4, new="Y  "), dict(base, id=5, god_name_EN="é" * 255), dict(base, id=6),
            dict(base, id=6), dict(base, id=None), dict(base, id=7, role_EN="")]
    cols = list(base)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in recs],
                               ", ".join(f"{c} {'long' if c == 'id' else 'string'}" for c in cols))
    df = df.withColumn("source_id", F.lit(1)).withColumn("snapshot_day", F.current_date())
    req = [(r.id, r.column_name) for r in R.check_required(df, contract, ["id"]).collect()]
    assert req == [(2, "name")]
    lens = [(r.id, r.column_name, r.length) for r in R.check_max_length(df, contract, ["id"]).collect()]
    assert lens == [(3, "free", 4)]
    keys = {(r.id, r["count"]) for r in R.check_primary_key(df, contract).collect()}
    assert keys == {(None, 1), (6, 2)}
    reasons = {r.id: r.reasons for r in R.row_reasons(df, contract).collect()}
    assert reasons[2] == ["required:name"] and reasons[3] == ["max_length:free"]
    assert reasons[6] == ["primary_key:id"] and reasons[None] == ["primary_key:id"]
    assert reasons[4] == [] and reasons[5] == [] and reasons[7] == []


def test_first_record_of_empty_table_gives_no_rows(spark, sf0001):
    labels = spark.read.parquet(f"{sf0001}/column_rules.parquet").select("column_name", "ordinal", "label")
    empty = spark.read.parquet(f"{sf0001}/catalog_entries.parquet").limit(0)
    assert profiling.first_record_fields(empty, ["source_id"], labels).count() == 0


def test_top_k_keeps_positions(spark, sf0001):
    entries = spark.read.parquet(f"{sf0001}/catalog_entries.parquet")
    out = profiling.frequency_report(entries, ["pantheon_EN", "role_EN"], top_k=2).collect()
    assert sorted((r.column_name, r.position) for r in out) == [
        ("pantheon_EN", 1), ("pantheon_EN", 2), ("role_EN", 1), ("role_EN", 2)]


values = st.lists(st.one_of(st.none(), st.sampled_from(["", "a", "A", " a", "b", "é", "a,b"])), max_size=40)


@settings(max_examples=15, deadline=None)
@given(values, st.integers(min_value=1, max_value=5))
def test_value_counts_sum_and_partitioning(spark, vals, parts):
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    one = {(r.value, r["count"], r.position) for r in profiling.value_counts(df, "v").collect()}
    many = {(r.value, r["count"], r.position) for r in profiling.value_counts(df.repartition(parts), "v").collect()}
    assert one == many
    assert sum(c for _, c, _ in one) == sum(v is not None for v in vals)
    want = Counter(v for v in vals if v is not None)
    assert {(v, c) for v, c, _ in one} == set(want.items())


def test_distributed_positions_match_window_ranks(spark):
    rows = [(c, v, n) for c in ("a", "b") for v, n in zip("pqrstuvwxyz", [5, 3, 3, 9, 1, 1, 1, 7, 2, 2, 8])]
    df = spark.createDataFrame(rows, "column_name string, value string, count long").repartition(3)
    order = [F.col("count").desc(), F.col("value").asc()]
    got = {(r.column_name, r.value): r.position
           for r in profiling.distributed_positions(df, ["column_name"], order).collect()}
    want = {(r.column_name, r.value): r.position for r in profiling.rank_counts(df, ["column_name"]).collect()}
    assert got == want and sorted(got.values()) == sorted(list(range(1, 12)) * 2)


def test_jdbc_column_types_follow_rules(spark, sf0001):
    types = R.jdbc_column_types(catalog_contract(spark, sf0001))
    assert "name VARCHAR(255)" in types and "card VARCHAR(2048)" in types and "free VARCHAR(1)" in types
    assert "title" not in types and "id " not in types


def test_snapshot_rules_count_copies_once(spark):
    rule = dict(spark_type="string", default_value=None, label="")
    contract = R.TableContract("t", (R.ColumnRule("id", 1, required=False, max_length=None, is_key=True, **rule),
                                     R.ColumnRule("name", 2, required=True, max_length=2, is_key=False, **rule)))
    rows = [(1, 1, 0, 7, "a"), (1, 1, 0, 7, "a"), (1, 2, 0, 7, "a"), (1, 2, 1, 7, "a"), (1, 3, 0, 7, None), (1, 3, 1, 8, "abc")]
    df = spark.createDataFrame(rows, "source_id long, snapshot_day int, element_pos int, id long, name string")
    got = {r.snapshot_day: r.rules for r in R.snapshot_rules(df, contract, df.columns).collect()}
    assert got == {1: [], 2: ["primary_key:id"], 3: ["max_length:name", "required:name"]}
