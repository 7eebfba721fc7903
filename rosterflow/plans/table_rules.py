"""Jobs that apply and check the declared rules of the catalog table (``column_rules``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import contract as R
from rosterflow.operators.snapshots import distinct_records
from rosterflow.schemas import CATALOG_FIELDS, ENTRY_KEY, SNAPSHOT_KEY
from rosterflow.session import new_work_dir
from rosterflow.sources.tables import read_table, read_written, write_table

CATALOG_CONTRACT = "character_catalog"

# The declared rules of the catalog table, written out for the reference SQL below: the required
# non-key columns and the length limits (in characters) of the limited columns.
_REQUIRED = ["name", "pantheon", "role", "card", "pantheon_EN", "god_name_EN", "role_EN"]
_LIMITS = {"name": 255, "free": 1, "new": 1, "pantheon": 255, "role": 255, "card": 2048,
           "pantheon_EN": 255, "god_name_EN": 255, "role_EN": 255}


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_entries")


def catalog_contract(spark: SparkSession, data_dir: str) -> R.TableContract:
    return R.read_contract(read_table(spark, data_dir, "column_rules"), CATALOG_CONTRACT)


def database_table_definition(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the statement that creates the catalog table in a PostgreSQL database, and list the columns it defines."""
    contract = catalog_contract(spark, data_dir)
    path = out_dir or new_work_dir(spark, "database_table_definition")
    spark.createDataFrame([(R.database_ddl(contract, CATALOG_CONTRACT),)], "value string").coalesce(1).write.text(path)
    return spark.createDataFrame(R.database_columns(contract), "column_name string, ordinal int, sql_type string, "
                                 "not_null boolean, primary_key boolean, default_value string")


DATABASE_TABLE_DEFINITION_SQL = """
SELECT column_name, ordinal,
       CASE WHEN spark_type = 'bigint' THEN CASE WHEN is_key THEN 'BIGSERIAL' ELSE 'BIGINT' END
            WHEN max_length IS NULL THEN 'TEXT' ELSE 'VARCHAR(' || max_length || ')' END AS sql_type,
       required OR is_key AS not_null, is_key AS primary_key, default_value
FROM column_rules WHERE contract = 'character_catalog'
"""


def publish_sound_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every endpoint's latest snapshot that keeps all table rules.

    One row that breaks a rule refuses its whole snapshot. Refused snapshots are written to ``<out_dir>/refused``
    with the rules they break. ``refused`` counts an endpoint's snapshots after the published one.
    """
    path = out_dir or new_work_dir(spark, "publish_sound_snapshots")
    contract = catalog_contract(spark, data_dir)
    entries = _entries(spark, data_dir)
    write_table(R.snapshot_rules(entries, contract, [*ENTRY_KEY, *CATALOG_FIELDS]), f"{path}/snapshots")
    snapshots = spark.read.parquet(f"{path}/snapshots")
    write_table(snapshots.where(F.size("rules") > 0), f"{path}/refused")
    sound_day = F.max(F.when(F.size("rules") == 0, F.col("snapshot_day")))
    days = snapshots.groupBy("source_id").agg(sound_day.alias("sound_day"), F.sort_array(F.collect_list("snapshot_day")).alias("days"))
    published = days.where("sound_day is not null").select(
        "source_id", F.col("sound_day").alias("snapshot_day"),
        F.size(F.filter("days", lambda day: day > F.col("sound_day"))).cast("bigint").alias("refused"))
    # Copies are removed from the published rows only.
    rows = distinct_records(entries.join(published.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi"), CATALOG_FIELDS)
    write_table(rows.join(published, SNAPSHOT_KEY), f"{path}/catalog")
    return read_written(spark, f"{path}/catalog", [*ENTRY_KEY, *CATALOG_FIELDS, "refused"])


PUBLISH_SOUND_SNAPSHOTS_SQL = f"""
WITH r AS (SELECT DISTINCT * EXCLUDE (ingested_at) FROM catalog_entries),
s AS (SELECT source_id, snapshot_day,
             bool_and(id IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in _REQUIRED)}
                      AND {' AND '.join(f"coalesce(length(rtrim({c}, ' ')), 0) <= {n}" for c, n in _LIMITS.items())})
             AND count(id) = count(DISTINCT id) AS sound
      FROM r GROUP BY source_id, snapshot_day),
p AS (SELECT source_id, max(snapshot_day) FILTER (sound) AS day FROM s GROUP BY source_id),
n AS (SELECT p.source_id, p.day, count(s.snapshot_day) AS refused
      FROM p LEFT JOIN s ON s.source_id = p.source_id AND s.snapshot_day > p.day WHERE p.day IS NOT NULL GROUP BY ALL)
SELECT r.*, refused FROM r JOIN n ON r.source_id = n.source_id AND r.snapshot_day = n.day
"""


def apply_field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give ``free`` and ``new`` (every column with a declared default) their default where null."""
    contract = catalog_contract(spark, data_dir)
    out = R.apply_defaults(_entries(spark, data_dir), contract, fill_nulls=True)
    return out.select("source_id", "snapshot_day", "element_pos", "id", "free", "new")


APPLY_FIELD_DEFAULTS_SQL = """
SELECT source_id, snapshot_day, element_pos, id, coalesce(free, '') AS free, coalesce(new, '') AS new
FROM catalog_entries
"""


def assign_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number records without an id after the largest supplied id, gap-free, in record order."""
    entries = _entries(spark, data_dir).select("source_id", "snapshot_day", "element_pos", "id")
    return R.assign_ids(entries, "id", ENTRY_KEY)


ASSIGN_MISSING_IDS_SQL = """
SELECT source_id, snapshot_day, element_pos, id FROM catalog_entries WHERE id IS NOT NULL
UNION ALL
SELECT source_id, snapshot_day, element_pos,
       (SELECT coalesce(max(id), 0) FROM catalog_entries)
       + row_number() OVER (ORDER BY source_id, snapshot_day, element_pos) AS id
FROM catalog_entries WHERE id IS NULL
"""


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (record, required column) whose value is missing."""
    return R.check_required(_entries(spark, data_dir), catalog_contract(spark, data_dir), ENTRY_KEY)


def _required_sql(cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT source_id, snapshot_day, element_pos, '{c}' AS column_name FROM catalog_entries "
        f"WHERE {c} IS NULL" for c in cols)


CHECK_REQUIRED_FIELDS_SQL = _required_sql(_REQUIRED)


def check_field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value longer than its column allows (code points, trailing spaces not counted)."""
    return R.check_max_length(_entries(spark, data_dir), catalog_contract(spark, data_dir), ENTRY_KEY)


def _length_sql(limits: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT source_id, snapshot_day, element_pos, '{c}' AS column_name, "
        f"length(rtrim({c}, ' ')) AS length, {n} AS max_length FROM catalog_entries "
        f"WHERE length(rtrim({c}, ' ')) > {n}" for c, n in limits.items())


CHECK_FIELD_LENGTHS_SQL = _length_sql(_LIMITS)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids missing or held by several rows within one endpoint snapshot, with their row count."""
    out = R.check_primary_key(_entries(spark, data_dir), catalog_contract(spark, data_dir))
    return out.select("source_id", "snapshot_day", "id", "count")


CHECK_PRIMARY_KEY_SQL = """
SELECT source_id, snapshot_day, id, count(*) AS count FROM catalog_entries
GROUP BY source_id, snapshot_day, id HAVING id IS NULL OR count(*) > 1
"""


def rule_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per (rule, column) over all landed records."""
    return R.violation_summary(_entries(spark, data_dir), catalog_contract(spark, data_dir))


RULE_VIOLATION_SUMMARY_SQL = (
    "SELECT 'required' AS rule, column_name, count(*) AS violations FROM ("
    + CHECK_REQUIRED_FIELDS_SQL + ") GROUP BY column_name UNION ALL "
    "SELECT 'max_length', column_name, count(*) FROM (" + CHECK_FIELD_LENGTHS_SQL
    + ") GROUP BY column_name UNION ALL "
    "SELECT 'primary_key', 'id', sum(count) FROM (" + CHECK_PRIMARY_KEY_SQL + ") HAVING sum(count) > 0"
)


def split_by_rules(entries: DataFrame, contract: R.TableContract, clean_path: str, quarantine_path: str) -> None:
    """Write rows that keep every rule to ``clean_path`` and the others, with reasons, to
    ``quarantine_path``; both tables are replaced on a rerun.

    The rows with their reasons are written once to the quarantine location's staging folder and
    both outputs are read from it, so the checks run once.
    """
    staged_path = quarantine_path.rstrip("/") + "_staged"
    write_table(R.row_reasons(entries, contract), staged_path)
    staged = read_written(entries.sparkSession, staged_path)
    write_table(staged.where(F.size("reasons") == 0).drop("reasons"), clean_path)
    write_table(staged.where(F.size("reasons") > 0), quarantine_path)


def quarantine_rule_violations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split landed records into a clean table and a quarantine table with the broken rules."""
    base = out_dir or new_work_dir(spark, "rule_quarantine")
    split_by_rules(_entries(spark, data_dir), catalog_contract(spark, data_dir), f"{base}/clean", f"{base}/quarantine")
    return read_written(spark, f"{base}/quarantine", ["source_id", "snapshot_day", "element_pos", "id", "reasons"])


def create_catalog_table(spark: SparkSession, data_dir: str, table: str | None = None,
                         location: str | None = None) -> DataFrame:
    """Create the catalog table from its declared rules if absent and report its definition.

    The table enforces ``VARCHAR(n)`` lengths and fills ``DEFAULT`` values on later inserts. A
    second run leaves the table and its rows as they are.
    """
    contract = catalog_contract(spark, data_dir)
    table = table or f"catalog_{uuid.uuid4().hex[:12]}"
    location = location or new_work_dir(spark, "catalog_table")
    R.create_table(spark, contract, table, location)
    return R.describe_table(spark, table)


def _reasons_sql(required: list[str], limits: dict[str, int], with_key: bool) -> str:
    items = [f"CASE WHEN e.{c} IS NULL THEN 'required:{c}' END" for c in required]
    items += [f"CASE WHEN length(rtrim(e.{c}, ' ')) > {n} THEN 'max_length:{c}' END" for c, n in limits.items()]
    join = ""
    if with_key:
        items.append("CASE WHEN e.id IS NULL OR k.c > 1 THEN 'primary_key:id' END")
        join = ("LEFT JOIN (SELECT source_id, snapshot_day, id, count(*) AS c FROM catalog_entries GROUP BY ALL) k "
                "ON e.source_id = k.source_id AND e.snapshot_day = k.snapshot_day AND e.id = k.id")
    return (f"SELECT * FROM (SELECT e.source_id, e.snapshot_day, e.element_pos, e.id, "
            f"list_sort(list_distinct(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))) AS reasons "
            f"FROM catalog_entries e {join}) WHERE len(reasons) > 0")


QUARANTINE_RULE_VIOLATIONS_SQL = _reasons_sql(_REQUIRED, _LIMITS, True)
ROW_RULE_VIOLATIONS_SQL = _reasons_sql(_REQUIRED, _LIMITS, False)
STREAM_RULE_VIOLATIONS_SQL = ("SELECT source_id, snapshot_day, element_pos, reasons FROM ("
                              + ROW_RULE_VIOLATIONS_SQL + ")")
