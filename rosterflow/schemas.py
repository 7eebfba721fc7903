"""Field lists and schemas of the catalog data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a catalog record, in their declared order.
CATALOG_FIELDS = [
    "id", "name", "title", "free", "new", "pantheon", "pros", "type", "role", "card",
    "pantheon_EN", "god_name_EN", "role_EN",
]

# The string-typed catalog fields (every field but ``id``).
STRING_FIELDS = [f for f in CATALOG_FIELDS if f != "id"]

# The flag fields that default to '' when a payload omits them.
FLAG_FIELDS = ["free", "new"]

# Columns of a landed snapshot row: where it came from, the record, and when it was landed.
ENTRY_COLUMNS = ["source_id", "snapshot_day", "element_pos"] + CATALOG_FIELDS + ["ingested_at"]

# Columns that identify one landed record.
ENTRY_KEY = ["source_id", "snapshot_day", "element_pos"]

# Columns that identify one snapshot of one endpoint.
SNAPSHOT_KEY = ["source_id", "snapshot_day"]

CATALOG_RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())] + [T.StructField(f, T.StringType()) for f in STRING_FIELDS]
)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("snapshot_day", T.DateType()),
        T.StructField("element_pos", T.IntegerType()),
    ]
    + list(CATALOG_RECORD_SCHEMA.fields)
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FETCH_ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("client_addr", T.StringType()),
        T.StructField("server_addr", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("response_bytes", T.LongType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)
