"""Jobs over the history of landed snapshots: versions of characters, repairs and backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import versions as V
from rosterflow.plans.table_jobs import write_history
from rosterflow.plans.table_rules import catalog_contract
from rosterflow.schemas import ENTRY_COLUMNS, ENTRY_KEY, ENTRY_SCHEMA, SNAPSHOT_KEY
from rosterflow.session import new_work_dir
from rosterflow.sources.tables import read_table, read_written, write_table


def character_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each endpoint's characters, with the period it was published, as a history table."""
    path = out_dir or new_work_dir(spark, "character_versions")
    write_table(V.character_versions(read_table(spark, data_dir, "catalog_entries")), path)
    return read_written(spark, path, V.VERSION_COLUMNS)


CHARACTER_VERSIONS_SQL = """
WITH d AS (SELECT source_id, snapshot_day, row_number() OVER w AS n, lead(snapshot_day) OVER w AS next_day
           FROM (SELECT DISTINCT source_id, snapshot_day FROM catalog_entries)
           WINDOW w AS (PARTITION BY source_id ORDER BY snapshot_day)),
r AS (SELECT source_id, id, snapshot_day,
             struct_pack(name, title, free, new, pantheon, pros, type, role, card, pantheon_EN, god_name_EN, role_EN) AS f
      FROM catalog_entries WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY source_id, id, snapshot_day ORDER BY element_pos) = 1),
s AS (SELECT r.*, n, next_day, n - row_number() OVER (PARTITION BY source_id, id, f ORDER BY n) AS island
      FROM r JOIN d USING (source_id, snapshot_day))
SELECT source_id, id, min(snapshot_day) AS valid_from, 
       nullif(arg_max(coalesce(next_day, DATE '9999-01-01'), n), DATE '9999-01-01') AS valid_to, f.*
FROM s GROUP BY source_id, id, f, island
"""


def repair_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill required values that a record lacks from the same character's earlier snapshots."""
    columns = catalog_contract(spark, data_dir).required
    return V.fill_from_earlier(read_table(spark, data_dir, "catalog_entries"), columns).select(*ENTRY_KEY, "id", *columns, "filled")


def backfill_history(responses: DataFrame, history_dir: str, added_dir: str) -> DataFrame:
    """Add to a history table the snapshots that it lacks and that stored responses hold; returns what was added.

    The rows are staged in ``added_dir`` first, then appended. All rows of one snapshot are in one file, so a run that is
    stopped while files are moved in leaves whole snapshots only, and the next run adds the others. Time of landing is that of the
    response.
    """
    spark = responses.sparkSession
    landed = spark.read.schema(ENTRY_SCHEMA).parquet(history_dir)
    write_table(V.missing_snapshots(responses, landed), added_dir)
    added = spark.read.parquet(added_dir)
    (added.withColumn("ingested_at", F.col("fetched_at")).select(*ENTRY_COLUMNS).repartition(*SNAPSHOT_KEY)
     .sortWithinPartitions("snapshot_day").write.mode("append").partitionBy("snapshot_day").parquet(history_dir))
    return added.select(*V.BACKFILL_COLUMNS)


def backfill_missing_snapshots(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Land the endpoint days that were fetched but never landed, from the stored response bodies.

    Without ``history_dir`` a history table is made from the landed records first.
    """
    if history_dir is None:
        history_dir = new_work_dir(spark, "backfilled_history")
        write_history(read_table(spark, data_dir, "catalog_entries"), history_dir)
    return backfill_history(read_table(spark, data_dir, "api_responses"), history_dir, new_work_dir(spark, "backfill"))
