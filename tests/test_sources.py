import os

from pyspark.sql import functions as F

from rosterflow.plans.refresh import fetch_json
from rosterflow.session import new_work_dir
from rosterflow.sources.csv_files import read_csv, write_csv
from rosterflow.sources.http import fetch_urls

# Made-up answers of made-up endpoints, keyed by URL.
ANSWERS = {
    "http://catalog.invalid/1": (200, b'[{"id": 1, "name": "a", "pantheon_EN": "P"}, {"id": "x"}]'),
    "http://catalog.invalid/2": (404, b'{"code": "route_missing"}'),
    "http://catalog.invalid/3": (None, b""),
    "http://catalog.invalid/4": (200, b'{"id": 2, "name": "b"}\n{"id": 3}'),
}


def _opener(calls_dir):
    def opener(url, timeout):
        import uuid
        with open(os.path.join(calls_dir, uuid.uuid4().hex), "w") as f:
            f.write(url)
        return ANSWERS[url]
    return opener


def _endpoints(spark):
    rows = [(i, f" {u} ") for i, u in enumerate(ANSWERS, start=1)] + [(9, "file:///etc/hostname")]
    return spark.createDataFrame(rows, "source_id long, url string")


def test_fetch_statuses_timeouts_and_refused_files(spark):
    calls = new_work_dir(spark, "calls").replace("file:", "")
    os.makedirs(calls)
    out = {r.source_id: r for r in fetch_urls(_endpoints(spark), "url", ["source_id"], opener=_opener(calls)).collect()}
    assert (out[1].http_status, out[1].ok) == (200, True) and out[1].body.startswith("[")
    assert (out[2].http_status, out[2].ok, out[2].body) == (404, False, None)
    assert (out[3].http_status, out[3].error) == (None, "timeout")
    assert out[9].error.startswith("refused") and out[9].http_status is None
    assert sorted(open(os.path.join(calls, f)).read() for f in os.listdir(calls)) == sorted(ANSWERS)


def test_each_url_requested_once_per_run(spark):
    calls = new_work_dir(spark, "calls").replace("file:", "")
    os.makedirs(calls)
    cache = new_work_dir(spark, "cache")
    for _ in range(2):
        fetch_urls(_endpoints(spark), "url", ["source_id"], cache_dir=cache, opener=_opener(calls)).collect()
    # The second attempt asks again only for the answer that timed out.
    assert len(os.listdir(calls)) == len(ANSWERS) + 1


def test_fetch_json_parses_answers(spark):
    calls = new_work_dir(spark, "calls").replace("file:", "")
    os.makedirs(calls)
    recs = fetch_json(_endpoints(spark), "url", ["source_id"], opener=_opener(calls)).collect()
    got = sorted((r.source_id, r.element_pos, r.bad, r.id) for r in recs)
    assert got == [(1, 0, False, 1), (1, 1, True, None), (4, 0, False, 2), (4, 1, False, 3)]


def test_csv_na_values(spark):
    path = new_work_dir(spark, "csv")
    write_csv(spark.createDataFrame([("NA",), ("x",), (None,)], "v string"), path)
    got = [r.v for r in read_csv(spark, path, "v string", na_values=["NA"]).collect()]
    assert sorted(got, key=lambda v: (v is not None, v or "")) == [None, None, "x"]


def test_value_filter_reaches_parquet_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/catalog_entries.parquet").where(F.col("source_id") == 1).select("id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_id), EqualTo(source_id,1)]" in plan
