"""Where exported files come from, traced through the step log of the daily runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.tables import read_table


def export_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful export with the run and landing of the load that wrote the version it read.

    A version can be loaded again, so the load is the last successful one that ended before the export
    began. Exports without such a load, or without a version, keep their row.
    """
    steps = read_table(spark, data_dir, "refresh_steps").where("status = 'success'").dropDuplicates(["step_id"])
    exports = steps.where("step = 'export'").select("step_id", "run_id", "table_name", "table_version", "csv_folders", "started_at")
    loads = steps.where("step = 'load'").select(
        F.col("table_version").alias("_version"), F.struct("ended_at", "step_id", "run_id", "landing").alias("_load"))
    # Only keys and the loads' small fields are compared; the folder lists join at the end.
    sources = (exports.select("step_id", "table_version", "started_at")
               .join(loads, (F.col("table_version") == F.col("_version")) & (F.col("_load.ended_at") <= F.col("started_at")))
               .groupBy("step_id").agg(F.max("_load").alias("_load")))
    return (exports.join(sources, "step_id", "left")
            .select("step_id", "run_id", "table_name", "table_version", "csv_folders",
                    F.col("_load.run_id").alias("load_run_id"), F.col("_load.landing").alias("landing")))


EXPORT_LINEAGE_SQL = """
WITH s AS (SELECT DISTINCT ON (step_id) * FROM refresh_steps WHERE status = 'success'),
l AS (SELECT e.step_id, w.run_id, w.landing,
             row_number() OVER (PARTITION BY e.step_id ORDER BY w.ended_at DESC, w.step_id DESC) AS n
      FROM s e JOIN s w ON w.step = 'load' AND w.table_version = e.table_version AND w.ended_at <= e.started_at
      WHERE e.step = 'export')
SELECT e.step_id, e.run_id, e.table_name, e.table_version, e.csv_folders, l.run_id AS load_run_id, l.landing
FROM s e LEFT JOIN l ON l.step_id = e.step_id AND l.n = 1 WHERE e.step = 'export'
"""
