import csv
import io
import os
import random
from collections import Counter

import pytest
from rosterflow.sources.csv_files import read_csv, read_data_lines, read_records, write_csv


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(text)


def _table(rows):
    """CSV text in which every field with a quote, comma or line break is quoted."""
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    return out.getvalue()


@pytest.fixture
def small_splits(spark):
    """Files are cut every few bytes, so that records cross the ends of splits."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_records_across_splits_are_read_whole(spark, tmp_path, small_splits):
    """Made-up values with many line breaks, quotes and one that is longer than several splits."""
    rng = random.Random(5)
    want = Counter()
    for name in ("a.csv", "b.csv"):
        rows = [["".join(rng.choices('ab",\n é', k=rng.randrange(1, 30))) + "." for _ in range(3)] for _ in range(40)]
        rows[7][1] = 'x\n"y"\n' * 150
        _file(tmp_path / "t", name, _table([["p", "q\nr", "s"], *rows]))
        want.update(map(tuple, rows))
    path = str(tmp_path / "t")
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    got = read_csv(spark, path)
    assert got.columns == ["p", "q\nr", "s"] and Counter(map(tuple, got.collect())) == want
    assert Counter(r.line for r in read_data_lines(spark, path).collect()) == Counter(_table([r])[:-1] for r in want.elements())


def test_unclosed_value_keeps_its_text(spark, tmp_path):
    _file(tmp_path / "t", "a.csv", 'v\nx\n"open\nend\n')
    assert sorted((r.header, r.line) for r in read_records(spark, str(tmp_path / "t")).collect()) == [
        (False, '"open\nend'), (False, "x"), (True, "v")]


def test_line_ends_of_other_systems(spark, tmp_path):
    _file(tmp_path / "t", "a.csv", 'n,v\r\n1,"a\r\nb"\r\n2,c\r\n')
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), infer=True).collect())) == [(1, "a\r\nb"), (2, "c")]


def test_hash_signs_are_written_as_they_are(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame([("#x", 1), ("a,b", 2)], "v string, n int").coalesce(1), path)
    assert [r.line for r in read_data_lines(spark, path).collect()] == ["#x,1", '"a,b",2']
    assert dict(read_csv(spark, path, infer=True).dtypes) == {"v": "string", "n": "bigint"}
    with pytest.raises(ValueError):
        _file(tmp_path / "none", "a.csv", "")
        read_csv(spark, str(tmp_path / "none"))
