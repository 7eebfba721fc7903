import pandas as pd
import pytest
from tests import payload_reference as ref


def _responses(data_dir):
    df = pd.read_parquet(f"{data_dir}/api_responses.parquet")
    return [None if pd.isna(v) else v for v in df.http_status], df


def _json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_source_freshness_matches_reference(spark, request, folder):
    import datetime as dt

    from rosterflow.plans.fetch_reports import source_freshness
    data_dir = request.getfixturevalue(folder)
    statuses, df = _responses(data_dir)
    good = {}
    for status, (_, row) in zip(statuses, df.iterrows()):
        els = ref.elements(row.body) if ref.usable_status(status) else None
        if els and any(ref.is_record(e) for e in els):
            good[row.source_id] = max(good.get(row.source_id, row.fetched_at), row.fetched_at)
    src = pd.read_parquet(f"{data_dir}/api_sources.parquet")
    entries = pd.read_parquet(f"{data_dir}/catalog_entries.parquet")
    last = entries.groupby("source_id").snapshot_day.max()
    want = {}
    for sid in src[src.enabled].source_id:
        ls = last.get(sid)
        ls = None if ls is None or pd.isna(ls) else pd.Timestamp(ls).date()
        gf = good.get(sid)
        want[sid] = (ls, None if gf is None else pd.Timestamp(gf).to_pydatetime(),
                     None if ls is None else (dt.date(2027, 1, 1) - ls).days)
    got = {r.source_id: (r.last_snapshot, r.last_good_fetch, r.stale_days)
           for r in source_freshness(spark, data_dir).collect()}
    assert got == want
