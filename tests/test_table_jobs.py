import csv
import io

import pandas as pd
import pytest
from rosterflow.plans import table_rules as TR
from rosterflow.session import new_work_dir


def _csv_line(v):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerow(["" if v is None else v])
    text = buf.getvalue()[:-1]
    return '""' if text == "" else text


def test_create_catalog_table_is_idempotent_and_enforces_rules(spark, sf0001):
    name = "catalog_rules_test"
    location = new_work_dir(spark, "rules_table")
    first = {r.column_name: r for r in TR.create_catalog_table(spark, sf0001, name, location).collect()}
    assert first["name"].max_length == 255 and first["free"].default_value == ""
    assert first["id"].spark_type == "bigint" and first["title"].max_length is None
    spark.sql(f"INSERT INTO {name} (id, name, pantheon) VALUES (1, 'a', 'p')")
    assert spark.table(name).first()["free"] == ""
    again = TR.create_catalog_table(spark, sf0001, name, location)
    assert again.count() == 13 and spark.table(name).count() == 1
    with pytest.raises(Exception):
        spark.sql(f"INSERT INTO {name} (id, free) VALUES (2, 'true')")


def test_creating_the_table_again_keeps_its_rows(spark, sf0001):
    place = ("created_twice", new_work_dir(spark, "created_twice"))
    first = TR.create_catalog_table(spark, sf0001, *place).collect()
    spark.sql("INSERT INTO created_twice (id, name) VALUES (1, 'a')")
    assert TR.create_catalog_table(spark, sf0001, *place).collect() == first
    assert spark.table("created_twice").count() == 1
