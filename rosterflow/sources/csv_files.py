"""CSV reports: one folder per table, written from the executors, and read back in splits.

A value is written as is, spaces kept, unless it is null, empty or holds a comma, a double quote
or a line break; then it is quoted with inner quotes doubled, and null and '' both become ``""``.
Spark's defaults differ in three ways that lose or change data: a null in a one-column file is an
empty line that readers skip, surrounding spaces are trimmed, and quotes are escaped with a
backslash. The options below avoid all three.

Records may span lines, so whether a line starts a record depends on the quotes before it in its file. Files are
read in splits all the same: quotes are counted for each split first, and their sums tell which splits begin within a
value. A record cut by the end of a split is put together from its parts.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The readers below run on executors; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fields that stand for a missing value, besides empty ones.
MISSING_VALUES = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                  "NULL", "NaN", "None", "n/a", "nan", "null"]

# Column types from narrow to wide, each with the form of its values.
TYPE_FORMS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z",
    "boolean": r"\A(?i:true|false)\z",
}

OUT_RECORDS = 10_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing the folder. Nulls in string columns are
    written as ``""`` so no row is lost."""
    strings = [c for c, t in df.dtypes if t == "string"]
    (df.na.fill("", strings).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("comment", "\u0000")  # else the writer quotes values that start with #
     .csv(path))


def _records(inside: set[tuple[str, int]]):
    """(file, start, number, line, whole) from lines in the order of their files. ``start`` is that of the split and
    ``number`` counts within it. ``inside`` has the splits that begin within a value: what comes first there belongs to
    an earlier record and isn't whole, and neither is a record that goes on after the split."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number, kept, opened, whole, rows = None, 0, [], False, True, []

        def done(complete: bool) -> None:
            nonlocal number, kept, whole
            rows.append((*split, number, "\n".join(kept), whole and complete))
            number, kept, whole = number + 1, [], True

        def out() -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()))]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, ["file", "start", "number", "line", "whole"])

        for batch in batches:
            for file, start, line in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "value"))):
                if split != (file, start):
                    if kept:
                        done(False)
                    split, number = (file, start), 0
                    opened = split in inside
                    whole = not opened
                kept.append(line)
                opened ^= line.count('"') & 1 == 1
                if not opened:
                    done(True)
            if len(rows) >= OUT_RECORDS:
                yield out()
        if kept:
            done(False)
        yield out()
    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The exact text of every record of the CSV files in ``path``: (file, header, line).

    ``header`` is true for a file's first record. Large files are read by several tasks. Records that a split's end cuts are
    joined again; there is at most one for each split.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value"))
    quotes = lines.groupBy("file", "start").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("start"))
    odd = (quotes.select("file", "start", ((so_far - F.col("quotes")) % 2 == 1).alias("begins"), (so_far % 2 == 1).alias("ends"))
           .where("begins or ends").collect())
    inside = {(r.file, r.start) for r in odd if r.begins}
    records = lines.mapInArrow(_records(inside), "file string, start long, number long, line string, whole boolean")
    whole = records.where("whole").select("file", (F.col("start") + F.col("number") == 0).alias("header"), "line")
    if not odd:
        return whole
    # Of the parts in file order, one with a number, or in a split that begins outside values, opens a record.
    cut = records.where("not whole").join(
        F.broadcast(spark.createDataFrame(sorted(inside), "file string, start long").withColumn("inside", F.lit(True))), ["file", "start"], "left")
    order = Window.partitionBy("file").orderBy("start", "number")
    opens = (F.col("number") > 0) | F.col("inside").isNull()
    parts = cut.withColumn("record", F.sum(opens.cast("long")).over(order))
    joined = parts.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "number", "line"))).alias("parts"))
    first = F.get("parts", F.lit(0))
    return whole.unionByName(joined.select("file", (first["start"] + first["number"] == 0).alias("header"),
                                           F.array_join("parts.line", "\n").alias("line")))


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """The exact text of every data record of a CSV folder, header lines excluded: (file, line)."""
    return read_records(spark, path).where("not header").select("file", "line")


def infer_types(df: DataFrame, missing: list[str] = MISSING_VALUES) -> DataFrame:
    """Per column of ``df``, which are all strings: column_name, type, present and missing.

    A field is missing if it is null, empty or in ``missing``. The type is the first of ``TYPE_FORMS`` that fits all
    other fields, else string; integers must fit in 64 bits. One aggregate covers all columns.
    """
    counts = []
    for i, c in enumerate(df.columns):
        value = F.when(~F.col(f"`{c}`").isin("", *missing), F.col(f"`{c}`"))
        fits = [F.count(F.when(value.rlike(form) & (value.try_cast("bigint").isNotNull() if t == "bigint" else F.lit(True)), 1)).alias(t)
                for t, form in TYPE_FORMS.items()]
        counts.append(F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.count(value).alias("present"),
                               (F.count(F.lit(1)) - F.count(value)).alias("missing"), *fits))
    rows = df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    fitting = F.coalesce(*(F.when((F.col(t) == F.col("present")) & (F.col("present") > 0), t) for t in TYPE_FORMS), F.lit("string"))
    return rows.select("ordinal", "column_name", fitting.alias("type"), "present", "missing")


def typed(df: DataFrame, types: list[tuple[str, str]], missing: list[str]) -> DataFrame:
    """The text columns of ``df`` as the given (column, type); missing values and those of no such type are null."""
    present = {c: F.when(~F.col(f"`{c}`").isin("", *missing), F.col(f"`{c}`")) for c, _ in types}
    return df.select(*((present[c] if t == "string" else present[c].try_cast(t)).alias(c) for c, t in types))


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             na_values: list[str] | None = None, infer: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` (records may span lines). ``""`` reads as null;
    ``na_values`` turns further tokens into nulls, before values get a type.

    Without a ``schema`` the files' header names the columns, which are strings, or with ``infer`` of the narrowest
    type that fits all values; then ``na_values`` are ``MISSING_VALUES`` unless given.
    """
    na_values = na_values if na_values is not None else MISSING_VALUES if infer else []
    records = read_records(spark, path)
    if schema is None:
        header = records.where("header").select("line").first()
        if header is None:
            raise ValueError(f"no CSV header in {path}")
        types = [(c, "string") for c in next(csv.reader(io.StringIO(header[0], newline="")))]
    else:
        types = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)]
    fields = F.from_csv(F.regexp_replace("line", r"\r\z", ""), ", ".join(f"`{c}` string" for c, _ in types),
                        {**CSV_OPTIONS, "multiLine": "true"})
    texts = records.where("not header").select(fields.alias("fields")).select("fields.*")
    if schema is None and infer:
        types = [(r["column_name"], r["type"]) for r in infer_types(texts, na_values).orderBy("ordinal").collect()]
    return typed(texts, types, na_values)
