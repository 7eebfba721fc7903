"""Reports over the landed catalog records (``catalog_entries``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.operators import profiling, snapshots
from rosterflow.operators.contract import labels_frame
from rosterflow.schemas import CATALOG_FIELDS, ENTRY_COLUMNS, ENTRY_KEY
from rosterflow.session import new_work_dir
from rosterflow.sources.tables import read_table, read_written, write_table

CATEGORY_COLUMNS = ["pantheon_EN", "role_EN"]


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_entries")


# --- value counts -----------------------------------------------------------------------------

def pantheon_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per English pantheon name, largest first, with their rank."""
    return profiling.value_counts(_entries(spark, data_dir).select("pantheon_EN"), "pantheon_EN")


PANTHEON_VALUE_COUNTS_SQL = """
SELECT value, count, row_number() OVER (ORDER BY count DESC, value) AS position
FROM (SELECT pantheon_EN AS value, count(*) AS count FROM catalog_entries
      WHERE pantheon_EN IS NOT NULL GROUP BY pantheon_EN)
"""


def role_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per English role, largest first, with their rank."""
    return profiling.value_counts(_entries(spark, data_dir).select("role_EN"), "role_EN")


ROLE_VALUE_COUNTS_SQL = PANTHEON_VALUE_COUNTS_SQL.replace("pantheon_EN", "role_EN")


def category_frequency_report(spark: SparkSession, data_dir: str, top_k: int | None = None) -> DataFrame:
    """The table behind the category bar charts: both columns counted and ranked in one scan."""
    return profiling.frequency_report(_entries(spark, data_dir), CATEGORY_COLUMNS, top_k)


CATEGORY_FREQUENCY_REPORT_SQL = """
SELECT column_name, value, count,
       row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS position
FROM (SELECT 'pantheon_EN' AS column_name, pantheon_EN AS value, count(*) AS count
      FROM catalog_entries WHERE pantheon_EN IS NOT NULL GROUP BY pantheon_EN
      UNION ALL
      SELECT 'role_EN', role_EN, count(*) FROM catalog_entries
      WHERE role_EN IS NOT NULL GROUP BY role_EN)
"""


def pantheon_role_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (pantheon, role) with row, column and grand totals marked '*'."""
    return profiling.crosstab_with_totals(_entries(spark, data_dir), "pantheon_EN", "role_EN")


PANTHEON_ROLE_CROSSTAB_SQL = """
WITH b AS (SELECT pantheon_EN, role_EN FROM catalog_entries
           WHERE pantheon_EN IS NOT NULL AND role_EN IS NOT NULL)
SELECT pantheon_EN, role_EN, count(*) AS count FROM b GROUP BY 1, 2
UNION ALL SELECT pantheon_EN, '*', count(*) FROM b GROUP BY 1
UNION ALL SELECT '*', role_EN, count(*) FROM b GROUP BY 2
UNION ALL SELECT '*', '*', count(*) FROM b
"""


def multi_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per single strength (``pros``) and single type (``type``) packed in comma lists."""
    return profiling.multi_value_counts(_entries(spark, data_dir), ["pros", "type"])


MULTI_VALUE_COUNTS_SQL = r"""
WITH v AS (SELECT 'pros' AS column_name, pros AS value FROM catalog_entries
           UNION ALL SELECT 'type', type FROM catalog_entries),
i AS (SELECT column_name, list_distinct(list_filter(
        list_transform(string_split(value, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
        lambda x: x <> '')) AS items
      FROM v WHERE value IS NOT NULL)
SELECT column_name, item, count(*) AS count FROM (SELECT column_name, unnest(items) AS item FROM i)
GROUP BY column_name, item
"""


def pantheon_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pantheon names written several ways (equal after trimming and lower-casing)."""
    return profiling.spelling_variants(_entries(spark, data_dir), "pantheon_EN")


PANTHEON_SPELLING_VARIANTS_SQL = r"""
WITH c AS (SELECT pantheon_EN, count(*) AS rows,
                  lower(regexp_replace(pantheon_EN, '^\s+|\s+$', '', 'g')) AS folded
           FROM catalog_entries WHERE pantheon_EN IS NOT NULL GROUP BY pantheon_EN)
SELECT folded, pantheon_EN, rows FROM c
WHERE folded IN (SELECT folded FROM c GROUP BY folded HAVING count(*) >= 2)
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, empty strings, distinct values and lengths of each catalog field."""
    return profiling.column_profile(_entries(spark, data_dir), CATALOG_FIELDS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       {"0" if c == "id" else f"count(*) FILTER (WHERE {c} = '')"} AS empties,
       count(DISTINCT {c}) AS "distinct",
       min(length(CAST({c} AS VARCHAR))) AS min_length, max(length(CAST({c} AS VARCHAR))) AS max_length
       FROM catalog_entries"""
    for c in CATALOG_FIELDS
)


# --- previews ---------------------------------------------------------------------------------

def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records in (source_id, snapshot_day, element_pos) order."""
    return profiling.preview(_entries(spark, data_dir), ENTRY_KEY, n)


PREVIEW_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY source_id, snapshot_day, element_pos) AS position, *
FROM (SELECT * FROM catalog_entries ORDER BY source_id, snapshot_day, element_pos LIMIT 5)
"""


def first_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first record's 13 fields as labelled (position, field, column_name, value) rows."""
    labels = labels_frame(read_table(spark, data_dir, "column_rules"))
    return profiling.first_record_fields(_entries(spark, data_dir), ENTRY_KEY, labels)


FIRST_RECORD_FIELDS_SQL = """
WITH f AS (SELECT * FROM catalog_entries ORDER BY source_id, snapshot_day, element_pos LIMIT 1),
p AS (SELECT unnest(['id', 'name', 'title', 'free', 'new', 'pantheon', 'pros', 'type', 'role', 'card', 'pantheon_EN', 'god_name_EN', 'role_EN']) AS column_name,
             unnest([CAST(id AS VARCHAR), CAST(name AS VARCHAR), CAST(title AS VARCHAR), CAST(free AS VARCHAR), CAST(new AS VARCHAR), CAST(pantheon AS VARCHAR), CAST(pros AS VARCHAR), CAST(type AS VARCHAR), CAST(role AS VARCHAR), CAST(card AS VARCHAR), CAST(pantheon_EN AS VARCHAR), CAST(god_name_EN AS VARCHAR), CAST(role_EN AS VARCHAR)]) AS value FROM f)
SELECT CAST(r.ordinal AS INTEGER) AS position, r.label AS field, p.column_name, p.value
FROM p JOIN column_rules r ON p.column_name = r.column_name
"""


# --- snapshots --------------------------------------------------------------------------------

def daily_pantheon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records and sources per (snapshot_day, pantheon)."""
    return snapshots.daily_value_counts(_entries(spark, data_dir), "pantheon_EN")


DAILY_PANTHEON_COUNTS_SQL = """
SELECT snapshot_day, pantheon_EN, count(*) AS records, count(DISTINCT source_id) AS sources
FROM (SELECT DISTINCT * FROM catalog_entries) WHERE pantheon_EN IS NOT NULL
GROUP BY snapshot_day, pantheon_EN
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed after their snapshot day, per (ingest_day, snapshot_day)."""
    return snapshots.late_arrivals(_entries(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = """
SELECT ingest_day, snapshot_day, CAST(ingest_day - snapshot_day AS INTEGER) AS days_late,
       count(*) AS rows, count(DISTINCT source_id) AS sources
FROM (SELECT source_id, snapshot_day, CAST(ingested_at AS DATE) AS ingest_day FROM catalog_entries)
WHERE ingest_day > snapshot_day GROUP BY ingest_day, snapshot_day
"""


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint snapshot: rows, distinct rows, null ids, late rows, last ingest time."""
    return snapshots.snapshot_audit(_entries(spark, data_dir))


SNAPSHOT_AUDIT_SQL = """
WITH r AS (SELECT *, count(*) AS n FROM catalog_entries GROUP BY ALL)
SELECT source_id, snapshot_day, sum(n) AS rows, count(*) AS distinct_rows,
       coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS null_ids,
       coalesce(sum(n) FILTER (WHERE ingested_at >= CAST(snapshot_day + 1 AS TIMESTAMP)), 0) AS late_rows,
       max(ingested_at) AS last_ingested_at
FROM r GROUP BY source_id, snapshot_day
"""


def id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of an endpoint that carried more than one English name."""
    return snapshots.id_name_conflicts(_entries(spark, data_dir))


ID_NAME_CONFLICTS_SQL = """
SELECT source_id, id, list_sort(list(DISTINCT god_name_EN)) AS names,
       count(DISTINCT snapshot_day) AS snapshots
FROM catalog_entries WHERE id IS NOT NULL AND god_name_EN IS NOT NULL
GROUP BY source_id, id HAVING count(DISTINCT god_name_EN) >= 2
"""


def role_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a character's English role changed from its previous usable day."""
    return snapshots.role_change_history(_entries(spark, data_dir))


ROLE_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT source_id, id, snapshot_day, count(*) AS c, min(role_EN) AS role
           FROM (SELECT DISTINCT * FROM catalog_entries) WHERE id IS NOT NULL
           GROUP BY source_id, id, snapshot_day),
u AS (SELECT source_id, id, snapshot_day, role,
             lag(snapshot_day) OVER (PARTITION BY source_id, id ORDER BY snapshot_day) AS previous_day,
             lag(role) OVER (PARTITION BY source_id, id ORDER BY snapshot_day) AS previous_role
      FROM d WHERE c = 1 AND role IS NOT NULL)
SELECT source_id, id, snapshot_day, previous_day, previous_role, role FROM u
WHERE previous_day IS NOT NULL AND previous_role <> role
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots of each endpoint."""
    return snapshots.snapshot_diff(_entries(spark, data_dir))


SNAPSHOT_DIFF_SQL = """
WITH r AS (SELECT * FROM catalog_entries WHERE id IS NOT NULL),
c AS (SELECT source_id, snapshot_day, id,
             list_sort(list(DISTINCT to_json(struct_pack(name, title, free, new, pantheon, pros, type, role,
                                                          card, pantheon_EN, god_name_EN, role_EN)))) AS content
      FROM r GROUP BY ALL),
d AS (SELECT source_id, snapshot_day,
             lag(snapshot_day) OVER (PARTITION BY source_id ORDER BY snapshot_day) AS previous_day
      FROM (SELECT DISTINCT source_id, snapshot_day FROM r)),
cur AS (SELECT c.*, d.previous_day FROM c JOIN d USING (source_id, snapshot_day) WHERE d.previous_day IS NOT NULL),
prev AS (SELECT c.source_id, d.snapshot_day, d.previous_day, c.id, c.content
         FROM c JOIN d ON c.source_id = d.source_id AND c.snapshot_day = d.previous_day)
SELECT coalesce(cur.source_id, prev.source_id) AS source_id,
       coalesce(cur.snapshot_day, prev.snapshot_day) AS snapshot_day,
       coalesce(cur.previous_day, prev.previous_day) AS previous_day,
       coalesce(cur.id, prev.id) AS id,
       CASE WHEN prev.id IS NULL THEN 'added' WHEN cur.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL OUTER JOIN prev
  ON cur.source_id = prev.source_id AND cur.snapshot_day = prev.snapshot_day AND cur.id = prev.id
WHERE prev.id IS NULL OR cur.id IS NULL OR cur.content <> prev.content
"""


def top_pantheons_per_source(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest pantheons of each endpoint's latest snapshot."""
    latest = snapshots.distinct_records(snapshots.latest_snapshot_rows(_entries(spark, data_dir)), ["pantheon_EN"])
    return snapshots.top_values_per_source(latest, "pantheon_EN", k)


TOP_PANTHEONS_PER_SOURCE_SQL = """
WITH l AS (SELECT DISTINCT e.* FROM catalog_entries e
           JOIN (SELECT source_id, max(snapshot_day) AS d FROM catalog_entries GROUP BY 1) m
             ON e.source_id = m.source_id AND e.snapshot_day = m.d),
c AS (SELECT source_id, pantheon_EN, count(*) AS count FROM l WHERE pantheon_EN IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY count DESC, pantheon_EN) AS position FROM c)
SELECT source_id, position, pantheon_EN, count FROM r WHERE position <= 3
"""


def free_and_new_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters each endpoint flags as free or new in its latest snapshot."""
    latest = snapshots.distinct_records(snapshots.latest_snapshot_rows(_entries(spark, data_dir)),
                                        ["id", "god_name_EN", "free", "new"])
    is_free, is_new = snapshots.flag_is_set("free"), snapshots.flag_is_set("new")
    return (latest.where(is_free | is_new)
            .select("source_id", "element_pos", "id", "god_name_EN",
                    is_free.alias("is_free"), is_new.alias("is_new")))


FREE_AND_NEW_CHARACTERS_SQL = """
WITH l AS (SELECT DISTINCT e.* FROM catalog_entries e
           JOIN (SELECT source_id, max(snapshot_day) AS d FROM catalog_entries GROUP BY 1) m
             ON e.source_id = m.source_id AND e.snapshot_day = m.d),
f AS (SELECT *, coalesce(length(rtrim(free, ' ')) > 0, false) AS is_free,
              coalesce(length(rtrim(new, ' ')) > 0, false) AS is_new FROM l)
SELECT source_id, element_pos, id, god_name_EN, is_free, is_new FROM f WHERE is_free OR is_new
"""


def catalog_size_by_game_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints, records and distinct English names of the current catalogs per game and locale."""
    latest = snapshots.distinct_records(snapshots.latest_snapshot_rows(_entries(spark, data_dir)), ["god_name_EN"])
    return snapshots.size_by_game_locale(latest, read_table(spark, data_dir, "api_sources"))


CATALOG_SIZE_BY_GAME_LOCALE_SQL = """
WITH l AS (SELECT DISTINCT e.* FROM catalog_entries e
           JOIN (SELECT source_id, max(snapshot_day) AS d FROM catalog_entries GROUP BY 1) m
             ON e.source_id = m.source_id AND e.snapshot_day = m.d)
SELECT s.game, s.locale, count(DISTINCT l.source_id) AS sources, count(*) AS records,
       count(DISTINCT l.god_name_EN) AS names
FROM l JOIN api_sources s ON l.source_id = s.source_id GROUP BY s.game, s.locale
"""


def cross_locale_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local names used for each English character name, per locale."""
    return snapshots.cross_locale_names(_entries(spark, data_dir), read_table(spark, data_dir, "api_sources"))


CROSS_LOCALE_NAMES_SQL = """
SELECT e.god_name_EN, s.locale, list_sort(list(DISTINCT e.name)) AS names,
       count(DISTINCT e.source_id) AS sources
FROM catalog_entries e JOIN api_sources s ON e.source_id = s.source_id
WHERE s.locale IS NOT NULL AND e.god_name_EN IS NOT NULL AND e.name IS NOT NULL
GROUP BY e.god_name_EN, s.locale
"""


# --- jobs that write a table ------------------------------------------------------------------

CURRENT_STATE_COLUMNS = ["source_id", "snapshot_day", "element_pos", "id", "name", "free", "new", "pantheon",
                         "role", "card", "pantheon_EN", "god_name_EN", "role_EN"]


def write_current_catalog(entries: DataFrame, path: str) -> None:
    """Write the latest snapshot of every endpoint, without copies, replacing the previous table."""
    write_table(snapshots.current_catalog_state(entries, CURRENT_STATE_COLUMNS), path)


def current_catalog_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog as each endpoint last published it, written as the current catalog table."""
    path = out_dir or new_work_dir(spark, "current_catalog")
    write_current_catalog(_entries(spark, data_dir), path)
    return read_written(spark, path, CURRENT_STATE_COLUMNS)


CURRENT_CATALOG_STATE_SQL = """
SELECT DISTINCT e.source_id, e.snapshot_day, e.element_pos, e.id, e.name, e.free, e.new, e.pantheon,
       e.role, e.card, e.pantheon_EN, e.god_name_EN, e.role_EN
FROM catalog_entries e
JOIN (SELECT source_id, max(snapshot_day) AS d FROM catalog_entries GROUP BY 1) m
  ON e.source_id = m.source_id AND e.snapshot_day = m.d
"""


def dedupe_catalog_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop re-delivered copies: each distinct landed record once, written as a table."""
    path = out_dir or new_work_dir(spark, "distinct_entries")
    write_table(snapshots.distinct_rows(_entries(spark, data_dir)), path)
    return read_written(spark, path, ENTRY_COLUMNS)


DEDUPE_CATALOG_ENTRIES_SQL = "SELECT DISTINCT * FROM catalog_entries"


# --- identities -------------------------------------------------------------------------------

def character_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group characters of all endpoints into identities linked through shared English names."""
    from rosterflow.functions.text import fold
    from rosterflow.operators.identity import connected_components

    edges = (_entries(spark, data_dir)
             .where(F.col("id").isNotNull() & F.col("god_name_EN").isNotNull())
             .select("source_id", "id", fold(F.col("god_name_EN")).alias("name_key")))
    comps = connected_components(edges, ["source_id", "id"], "name_key")
    return comps.select("source_id", "id", F.col("rep.source_id").alias("rep_source_id"),
                        F.col("rep.id").alias("rep_id"), F.col("size").cast("bigint").alias("size"))


def catalog_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint and month of snapshot day: characters added, removed and changed between
    consecutive snapshots, from :func:`snapshot_diff`."""
    diff = snapshots.snapshot_diff(_entries(spark, data_dir))
    return (diff.groupBy("source_id", F.trunc("snapshot_day", "month").alias("month"))
            .agg(*[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("added", "removed", "changed")]))


CATALOG_CHURN_MONTHLY_SQL = """
SELECT source_id, CAST(date_trunc('month', snapshot_day) AS DATE) AS month,
       count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'removed') AS removed,
       count(*) FILTER (WHERE change = 'changed') AS changed
FROM (""" + SNAPSHOT_DIFF_SQL + """) GROUP BY ALL
"""


def pantheon_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of records per English pantheon within each game.

    Distinct records (by record key) are joined to their endpoint's game, counted per (game, week
    of snapshot_day, pantheon_EN) with map-side partial counts, and divided by the game's records
    that week. The share window runs over the counted pantheons of one game-week, not over rows.
    Records of endpoints missing from the endpoint list and null pantheons are left out.
    """
    records = snapshots.distinct_records(_entries(spark, data_dir).where(F.col("pantheon_EN").isNotNull()),
                                         ["pantheon_EN"])
    games = read_table(spark, data_dir, "api_sources").select("source_id", "game")
    counts = (records.join(games, "source_id")
              .groupBy("game", F.date_trunc("week", "snapshot_day").cast("date").alias("week"), "pantheon_EN")
              .agg(F.count(F.lit(1)).alias("records")))
    total = F.sum("records").over(Window.partitionBy("game", "week"))
    return counts.withColumn("share", F.col("records") / total)


PANTHEON_SHARE_TREND_SQL = """
WITH r AS (SELECT DISTINCT source_id, snapshot_day, element_pos, pantheon_EN FROM catalog_entries
           WHERE pantheon_EN IS NOT NULL),
c AS (SELECT s.game, CAST(date_trunc('week', r.snapshot_day) AS DATE) AS week, r.pantheon_EN, count(*) AS records
      FROM r JOIN api_sources s ON r.source_id = s.source_id GROUP BY ALL)
SELECT game, week, pantheon_EN, records, records / sum(records) OVER (PARTITION BY game, week) AS share FROM c
"""
