"""Operators over landed snapshots: copies, latest state, changes, history and audits.

A snapshot is the set of rows one endpoint (``source_id``) published on one ``snapshot_day``.
"Latest snapshot" is found with a partially aggregated ``max(snapshot_day)`` per source and a
left-semi join back on (source_id, snapshot_day): the per-source table has one row per endpoint,
so AQE broadcasts it when it is small and falls back to a sort-merge join when it is not.
Windows only run over counted or distinct values (a source's snapshot days, a character's days, a
source's counted pantheons), never over the raw rows of a hot endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.schemas import ENTRY_KEY, SNAPSHOT_KEY, STRING_FIELDS


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (rows equal in every column, nulls equal to nulls)."""
    return df.dropDuplicates()


def distinct_records(df: DataFrame, cols: list[str]) -> DataFrame:
    """The distinct records projected to the record key plus ``cols``.

    Rows equal in (source_id, snapshot_day, element_pos) are copies of one record, so removing
    copies needs only the key and the columns a report reads: the shuffle moves a few short
    columns instead of whole records with long titles and card URLs.
    """
    keep = [*ENTRY_KEY, *[c for c in cols if c not in ENTRY_KEY]]
    return df.select(*keep).distinct()


def latest_days(df: DataFrame) -> DataFrame:
    """(source_id, snapshot_day) of each source's latest snapshot."""
    return df.groupBy("source_id").agg(F.max("snapshot_day").alias("snapshot_day"))


def latest_snapshot_rows(df: DataFrame) -> DataFrame:
    """The rows of every source's latest snapshot, whenever they were ingested."""
    return df.join(latest_days(df), SNAPSHOT_KEY, "left_semi")


def current_catalog_state(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of each source's latest snapshot, exact copies kept once, projected to ``columns``."""
    return distinct_records(latest_snapshot_rows(df), columns).select(*columns)


def top_values_per_source(latest_rows: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` per source: (source_id, position, value, count).

    Counting is per (source, value) with map-side partial counts; the rank window is bounded by
    the number of distinct values of one source.
    """
    counts = (latest_rows.where(F.col(col).isNotNull())
              .groupBy("source_id", col).agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("source_id").orderBy(F.col("count").desc(), F.col(col).asc())
    return (counts.withColumn("position", F.row_number().over(w).cast("bigint"))
            .where(F.col("position") <= k)
            .select("source_id", "position", col, "count"))


def flag_is_set(col: str) -> F.Column:
    """A flag is set when its value without trailing spaces is non-empty."""
    return F.coalesce(F.length(F.rtrim(F.col(col))) > 0, F.lit(False))


def daily_value_counts(df: DataFrame, col: str) -> DataFrame:
    """Distinct rows and distinct sources per (snapshot_day, value) of ``col``."""
    return (distinct_records(df.where(F.col(col).isNotNull()), [col])
            .groupBy("snapshot_day", col)
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("source_id").alias("sources")))


def late_arrivals(df: DataFrame) -> DataFrame:
    """Rows landed on a later day than their snapshot day, per (ingest_day, snapshot_day)."""
    late = (df.select("source_id", "snapshot_day", F.to_date("ingested_at").alias("ingest_day"))
            .where(F.col("ingest_day") > F.col("snapshot_day")))
    return (late.groupBy("ingest_day", "snapshot_day")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_id").alias("sources"))
            .select("ingest_day", "snapshot_day",
                    F.datediff("ingest_day", "snapshot_day").cast("int").alias("days_late"),
                    "rows", "sources"))


def snapshot_audit(df: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct rows, rows with a null id, late rows and the last ingest time.

    Rows are first counted per distinct record (one shuffle on the record key, which spreads a hot
    snapshot over all tasks), then summed per snapshot with map-side partial sums.
    """
    per_row = df.groupBy(*ENTRY_KEY, "id", "ingested_at").agg(F.count(F.lit(1)).alias("_n"))
    late = F.col("ingested_at") >= F.date_add("snapshot_day", 1).cast("timestamp_ntz")
    return per_row.groupBy(*SNAPSHOT_KEY).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("null_ids"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def id_name_conflicts(df: DataFrame, name_col: str = "god_name_EN") -> DataFrame:
    """Ids of a source that carry two or more distinct names: (source_id, id, names, snapshots).

    The name set per id is bounded by the distinct names an id ever had, not by its rows.
    """
    rows = df.where(F.col("id").isNotNull() & F.col(name_col).isNotNull())
    per_id = rows.groupBy("source_id", "id").agg(
        F.array_sort(F.collect_set(name_col)).alias("names"),
        F.countDistinct("snapshot_day").alias("snapshots"),
    )
    return per_id.where(F.size("names") >= 2)


def role_change_history(df: DataFrame, value_col: str = "role_EN") -> DataFrame:
    """Days on which a character's ``value_col`` differs from its previous usable day.

    A usable day for (source_id, id) is a snapshot day on which exactly one distinct row carries the
    id and its value is non-null. The window runs per character over its usable days only.
    """
    per_day = (distinct_records(df.where(F.col("id").isNotNull()), ["id", value_col])
               .groupBy("source_id", "id", "snapshot_day")
               .agg(F.count(F.lit(1)).alias("_rows"), F.first(value_col).alias("_value")))
    usable = per_day.where((F.col("_rows") == 1) & F.col("_value").isNotNull())
    w = Window.partitionBy("source_id", "id").orderBy("snapshot_day")
    with_prev = usable.select(
        "source_id", "id", "snapshot_day",
        F.lag("snapshot_day").over(w).alias("previous_day"),
        F.lag("_value").over(w).alias("previous_role"),
        F.col("_value").alias("role"),
    )
    return with_prev.where(F.col("previous_day").isNotNull() & (F.col("previous_role") != F.col("role")))


def snapshot_pairs(df: DataFrame) -> DataFrame:
    """(source_id, snapshot_day, previous_day) for each snapshot after a source's first.

    The window runs over one row per snapshot, bounded by the number of snapshot days.
    """
    days = df.select(*SNAPSHOT_KEY).distinct()
    w = Window.partitionBy("source_id").orderBy("snapshot_day")
    return days.withColumn("previous_day", F.lag("snapshot_day").over(w))


def snapshot_diff(df: DataFrame, fields: list[str] = STRING_FIELDS) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots of each source.

    An id's content on a day is the set of its distinct field tuples that day. Each tuple is reduced
    to a SHA-256 fingerprint of its JSON text (nulls written out) before the set is built, so the
    comparison shuffles fingerprints rather than whole records.
    """
    rows = df.where(F.col("id").isNotNull())
    fp = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    content = (rows.select("source_id", "snapshot_day", "id", fp.alias("_fp"))
               .groupBy("source_id", "snapshot_day", "id")
               .agg(F.array_sort(F.collect_set("_fp")).alias("content")))
    pairs = snapshot_pairs(rows).where(F.col("previous_day").isNotNull())
    current = content.join(pairs, SNAPSHOT_KEY).select(
        "source_id", "snapshot_day", "previous_day", "id", F.col("content").alias("cur"))
    previous = content.join(
        pairs.withColumnRenamed("snapshot_day", "_next").withColumnRenamed("previous_day", "snapshot_day"),
        SNAPSHOT_KEY,
    ).select("source_id", F.col("_next").alias("snapshot_day"), F.col("snapshot_day").alias("previous_day"),
             "id", F.col("content").alias("prev"))
    both = current.join(previous, ["source_id", "snapshot_day", "previous_day", "id"], "full_outer")
    change = (F.when(F.col("prev").isNull(), F.lit("added"))
              .when(F.col("cur").isNull(), F.lit("removed"))
              .when(~F.col("cur").eqNullSafe(F.col("prev")), F.lit("changed")))
    return (both.select("source_id", "snapshot_day", "previous_day", "id", change.alias("change"))
            .where(F.col("change").isNotNull()))


# --- master catalog ---------------------------------------------------------------------------

MASTER_FIELDS = ["name", "pantheon_EN", "god_name_EN", "role_EN", "card", "free", "new"]


def summarize_for_master(rows: DataFrame, fields: list[str] = MASTER_FIELDS) -> DataFrame:
    """Per (source_id, id): the fields of the latest snapshot holding it (smallest element_pos
    there), first and last day seen. Rows with a null id are ignored."""
    pick = F.struct(F.col("snapshot_day").alias("d"), (-F.col("element_pos")).alias("p"),
                    *[F.col(f) for f in fields])
    return (rows.where(F.col("id").isNotNull())
            .groupBy("source_id", "id")
            .agg(F.max(pick).alias("_pick"), F.min("snapshot_day").alias("first_seen"),
                 F.max("snapshot_day").alias("last_seen"))
            .select("source_id", "id", F.col("_pick.p").alias("_neg_pos"),
                    *[F.col(f"_pick.{f}").alias(f) for f in fields], "first_seen", "last_seen"))


def merge_master(master: DataFrame | None, batch: DataFrame, fields: list[str] = MASTER_FIELDS) -> DataFrame:
    """Upsert one batch of snapshots into a master catalog keyed by (source_id, id).

    Matched keys take the batch's fields when the batch saw them later; new keys are inserted;
    ``active`` is recomputed as "seen in the source's latest snapshot". The merge is a max/min
    aggregate, so applying a snapshot twice, late or out of order gives the same master.
    """
    summary = summarize_for_master(batch, fields)
    if master is not None:
        summary = master.select(*summary.columns).unionByName(summary)
        pick = F.struct(F.col("last_seen").alias("d"), F.col("_neg_pos").alias("p"), *[F.col(f) for f in fields])
        summary = (summary.groupBy("source_id", "id")
                   .agg(F.max(pick).alias("_pick"), F.min("first_seen").alias("first_seen"),
                        F.max("last_seen").alias("last_seen"))
                   .select("source_id", "id", F.col("_pick.p").alias("_neg_pos"),
                           *[F.col(f"_pick.{f}").alias(f) for f in fields], "first_seen", "last_seen"))
    source_latest = summary.groupBy("source_id").agg(F.max("last_seen").alias("_source_latest"))
    return (summary.join(source_latest, "source_id")
            .withColumn("active", F.col("last_seen") == F.col("_source_latest"))
            .drop("_source_latest"))


MASTER_COLUMNS = ["source_id", "id", *MASTER_FIELDS, "first_seen", "last_seen", "active"]


# --- per-source sizes and translations --------------------------------------------------------

def size_by_game_locale(latest_distinct: DataFrame, sources: DataFrame) -> DataFrame:
    """Per (game, locale): sources, records and distinct English names of the latest snapshots."""
    joined = latest_distinct.join(sources.select("source_id", "game", "locale"), "source_id")
    return joined.groupBy("game", "locale").agg(
        F.countDistinct("source_id").alias("sources"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("god_name_EN").alias("names"),
    )


def cross_locale_names(entries: DataFrame, sources: DataFrame) -> DataFrame:
    """Per (god_name_EN, locale): the distinct local names and the number of sources using them."""
    joined = (entries.select("source_id", "name", "god_name_EN")
              .where(F.col("name").isNotNull() & F.col("god_name_EN").isNotNull())
              .join(sources.where(F.col("locale").isNotNull()).select("source_id", "locale"), "source_id"))
    return joined.groupBy("god_name_EN", "locale").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.countDistinct("source_id").alias("sources"),
    )

