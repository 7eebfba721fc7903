import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from rosterflow.operators import versions as V
from rosterflow.plans import history_jobs as H
from rosterflow.schemas import ENTRY_COLUMNS, ENTRY_SCHEMA, STRING_FIELDS
from tests.oracle import assert_same_rows
from tests.payload_reference import elements, record

REQUIRED = ["name", "pantheon", "role", "card", "pantheon_EN", "god_name_EN", "role_EN"]


def _entry(**values):
    return tuple(values.get(c) for c in ENTRY_COLUMNS)


def _day(n):
    return dt.date(2026, 3, n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(H.character_versions(spark, data_dir), data_dir, H.CHARACTER_VERSIONS_SQL)


def test_versions_rebuild_every_snapshot(spark, sf0001):
    entries = pd.read_parquet(f"{sf0001}/catalog_entries.parquet")
    snapshots = defaultdict(dict)
    for r in entries.sort_values("element_pos", ascending=False).itertuples():
        snapshots[r.source_id, r.snapshot_day][r.id] = tuple(getattr(r, f) for f in STRING_FIELDS)
    versions = H.character_versions(spark, sf0001).collect()
    for (source, day), rows in snapshots.items():
        valid = [v for v in versions if v.source_id == source and v.valid_from <= day and (v.valid_to is None or v.valid_to > day)]
        want = {int(i): f for i, f in rows.items() if not pd.isna(i)}
        assert len(valid) == len(want)
        assert {v.id: tuple(v[f] for f in STRING_FIELDS) for v in valid} == {
            i: tuple(None if pd.isna(x) else x for x in f) for i, f in want.items()}


def test_version_ends_where_a_character_is_missing(spark):
    """Made-up days: character 1 is away on the 3rd, when the source only lists a record without an id."""
    rows = [_entry(source_id=1, snapshot_day=_day(d), element_pos=0, id=i, name=n)
            for d, i, n in [(1, 1, "a"), (2, 1, "a"), (3, None, "x"), (5, 1, "a"), (6, 1, None), (8, 1, None)]]
    got = V.character_versions(spark.createDataFrame(rows, ENTRY_SCHEMA))
    assert sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.name) for r in got.collect()) == [
        (1, 3, "a"), (5, 6, "a"), (6, None, None)]
    assert [r.name for r in V.catalog_on(got, _day(2)).collect()] == ["a"] and V.catalog_on(got, _day(4)).count() == 0


def _repaired(entries):
    """The repair in plain Python, from lists of a character's rows."""
    rows = {(r["source_id"], r["snapshot_day"], r["element_pos"]): r for r in entries}.values()
    known = defaultdict(list)
    for r in rows:
        known[r["source_id"], r["id"]].append(r)
    out = []
    for r in rows:
        new, filled = dict(r), []
        for c in REQUIRED:
            if r[c] is None and r["id"] is not None:
                earlier = [x for x in known[r["source_id"], r["id"]] if x["snapshot_day"] < r["snapshot_day"] and x[c] is not None]
                if earlier:
                    new[c] = max(earlier, key=lambda x: (x["snapshot_day"], -x["element_pos"]))[c]
                    filled.append(c)
        out.append((r["source_id"], r["snapshot_day"], r["element_pos"], r["id"], *(new[c] for c in REQUIRED), tuple(sorted(filled))))
    return Counter(out)


def _as_counter(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_required_fields_are_repaired_like_the_plain_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries = [r.asDict() for r in spark.read.parquet(f"{data_dir}/catalog_entries.parquet").collect()]
    got = _as_counter(H.repair_required_fields(spark, data_dir))
    assert got == _repaired(entries)
    assert any(x[-1] for x in got)


def test_repair_takes_each_column_from_its_own_earlier_day(spark):
    """Made-up rows: two on one day, and two columns whose last values are from different days."""
    rows = [dict(source_id=1, snapshot_day=_day(1), element_pos=0, id=7, name="old", role="r1"),
            dict(source_id=1, snapshot_day=_day(2), element_pos=5, id=7, name="second"),
            dict(source_id=1, snapshot_day=_day(2), element_pos=3, id=7, name="first"),
            dict(source_id=1, snapshot_day=_day(2), element_pos=1, id=7),
            dict(source_id=1, snapshot_day=_day(4), element_pos=0, id=7, card=""),
            dict(source_id=1, snapshot_day=_day(5), element_pos=0, id=None)]
    df = spark.createDataFrame([_entry(**r) for r in rows], ENTRY_SCHEMA)
    got = {(r.snapshot_day.day, r.element_pos): r for r in V.fill_from_earlier(df, REQUIRED).collect()}
    assert (got[4, 0].name, got[4, 0].role, got[4, 0].card, got[4, 0].filled) == ("first", "r1", "", ["name", "role"])
    assert (got[2, 1].name, got[2, 1].filled) == ("old", ["name", "role"])
    assert got[5, 0].filled == [] and got[1, 0].pantheon is None


def test_records_are_not_joined_by_source(spark, sf0001):
    """Whole records meet their source's days by character, so that no task gets all records of a source."""
    found = V.character_versions(spark.read.parquet(f"{sf0001}/catalog_entries.parquet"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and plan.index("Union") < plan.index("Join")
