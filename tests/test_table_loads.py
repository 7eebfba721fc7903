import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import contract as R
from rosterflow.plans import table_rules as TR
from rosterflow.session import new_work_dir
from tests.oracle import assert_same_rows


def _landing(folder, files):
    for name, text in files.items():
        (folder / name).write_text(text)
    return str(folder)


def test_database_table_definition(spark, sf0001, tmp_path):
    got = TR.database_table_definition(spark, sf0001, str(tmp_path / "ddl"))
    assert_same_rows(got, sf0001, TR.DATABASE_TABLE_DEFINITION_SQL)
    text = "\n".join(r.value for r in spark.read.text(str(tmp_path / "ddl"), wholetext=True).collect()).strip()
    assert text.splitlines() == [
        'CREATE TABLE IF NOT EXISTS "character_catalog" (', '  "id" BIGSERIAL NOT NULL,', '  "name" VARCHAR(255) NOT NULL,',
        '  "title" TEXT,', "  \"free\" VARCHAR(1) DEFAULT '',", "  \"new\" VARCHAR(1) DEFAULT '',",
        '  "pantheon" VARCHAR(255) NOT NULL,', '  "pros" TEXT,', '  "type" TEXT,', '  "role" VARCHAR(255) NOT NULL,',
        '  "card" VARCHAR(2048) NOT NULL,', '  "pantheon_EN" VARCHAR(255) NOT NULL,',
        '  "god_name_EN" VARCHAR(255) NOT NULL,', '  "role_EN" VARCHAR(255) NOT NULL,', '  PRIMARY KEY ("id")', ")"]


def test_database_names_and_defaults_are_quoted():
    rule = R.ColumnRule('a"b', 1, "string", False, None, "it's", False, "")
    ddl = R.database_ddl(R.TableContract("t", (rule,)), "s.t")
    assert ddl == 'CREATE TABLE IF NOT EXISTS "s"."t" (\n  "a""b" TEXT DEFAULT \'it\'\'s\'\n)'
    with pytest.raises(ValueError):
        R.database_ddl(R.TableContract("t", (replace(rule, spark_type="map<int,int>"),)), "t")


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_sound_snapshots_match_sql_and_break_no_rule(spark, request, folder):
    data = request.getfixturevalue(folder)
    out = new_work_dir(spark, "sound_snapshots")
    got = TR.publish_sound_snapshots(spark, data, out)
    assert_same_rows(got, data, TR.PUBLISH_SOUND_SNAPSHOTS_SQL)
    reasons = R.row_reasons(got, TR.catalog_contract(spark, data)).where(F.size("reasons") > 0)
    assert reasons.count() == 0
    assert spark.read.parquet(f"{out}/refused").where(F.size("rules") == 0).count() == 0
