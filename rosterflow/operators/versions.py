"""Versions of characters over time, gaps filled from earlier snapshots, and snapshots that were never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators import payloads
from rosterflow.operators.snapshots import distinct_records
from rosterflow.schemas import CATALOG_FIELDS, SNAPSHOT_KEY, STRING_FIELDS

VERSION_COLUMNS = ["source_id", "id", "valid_from", "valid_to", *STRING_FIELDS]
BACKFILL_COLUMNS = [*SNAPSHOT_KEY, "element_pos", "response_id", *CATALOG_FIELDS]


def character_versions(entries: DataFrame, fields: list[str] = STRING_FIELDS) -> DataFrame:
    """One row per run of consecutive snapshots of a source that hold a character with the same ``fields``.

    ``valid_from`` is the run's first snapshot day and ``valid_to`` the source's next snapshot day after it, null if the
    run is still going on. If several rows of a snapshot carry the id, the first in the array counts. Rows
    without an id only tell that there was a snapshot.

    Records are shuffled once, by character, together with the place of each of its days among the source's days. No
    task gets a whole source, and the windows run over one character's days.
    """
    in_order = Window.partitionBy("source_id").orderBy("snapshot_day")
    days = entries.select(*SNAPSHOT_KEY).distinct().select(
        *SNAPSHOT_KEY, F.row_number().over(in_order).alias("number"), F.lead("snapshot_day").over(in_order).alias("next_day"))
    known = entries.where("id is not null")
    places = known.select(*SNAPSHOT_KEY, "id").distinct().join(days, SNAPSHOT_KEY)
    records = known.select(*SNAPSHOT_KEY, "id", "element_pos", F.struct(*fields).alias("record"))
    rows = (records.unionByName(places, allowMissingColumns=True).repartition("source_id", "id")
            .groupBy("source_id", "id", "snapshot_day")
            .agg(F.min_by("record", "element_pos").alias("record"), F.max("number").alias("number"), F.max("next_day").alias("next_day")))
    days_of = Window.partitionBy("source_id", "id").orderBy("snapshot_day")
    all_days = days_of.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    goes_on = (F.lag("number").over(days_of) == F.col("number") - 1) & F.lag("record").over(days_of).eqNullSafe(F.col("record"))
    opening = rows.select("*", F.coalesce(goes_on, F.lit(False)).alias("goes_on"), F.lag("next_day").over(days_of).alias("ended"),
                          F.last("next_day").over(all_days).alias("end")).where(~F.col("goes_on"))
    # A run ends where the row before the next run says, and the last one where the character's last row says.
    return opening.select("source_id", "id", F.col("snapshot_day").alias("valid_from"),
                          F.coalesce(F.lead("ended").over(days_of), "end").alias("valid_to"), "record.*")


def catalog_on(versions: DataFrame, day) -> DataFrame:
    """The versions that were valid on ``day`` (a date or a date column)."""
    day = F.lit(day).cast("date")
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def fill_from_earlier(entries: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls in ``columns`` from the same character's earlier snapshot days.

    Each column takes its latest earlier value as landed; of several rows on that day, the first in the array that has
    one. Nulls without an earlier value stay, and so do rows without an id. Copies of a row count once. Returns the
    record key, id, ``columns`` and ``filled``, the sorted names of the columns filled.
    """
    rows = distinct_records(entries, ["id", *columns])
    day = F.datediff("snapshot_day", F.lit("1970-01-01").cast("date"))
    earlier = Window.partitionBy("source_id", "id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    latest = {c: F.max(F.when(F.col(c).isNotNull(), F.struct("snapshot_day", -F.col("element_pos"), F.col(c).alias("value"))))
              .over(earlier)["value"] for c in columns}
    known = rows.where("id is not null").select("*", *(v.alias(f"earlier_{c}") for c, v in latest.items()))
    names = F.array(*(F.when(F.col(c).isNull() & F.col(f"earlier_{c}").isNotNull(), F.lit(c)) for c in sorted(columns)))
    kept = [c for c in rows.columns if c not in columns]
    repaired = known.select(*kept, *(F.coalesce(c, f"earlier_{c}").alias(c) for c in columns), F.array_compact(names).alias("filled"))
    return repaired.unionByName(rows.where("id is null").withColumn("filled", F.array().cast("array<string>")))


def missing_snapshots(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """The good records of every (source, day) that was fetched with success and of which ``landed`` has no row.

    Of several responses of the day, the latest with a good record counts. Only bodies of missing days are parsed.
    """
    responses = responses.withColumn("snapshot_day", F.to_date("fetched_at"))
    missing = responses.join(landed.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti")
    records = payloads.good_records(missing, [*SNAPSHOT_KEY, "fetched_at", "response_id"])
    order = F.struct("fetched_at", "response_id")
    day = Window.partitionBy(*SNAPSHOT_KEY)
    return records.withColumn("latest", F.max(order).over(day)).where(order == F.col("latest")).drop("latest")
