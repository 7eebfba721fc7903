"""Projections, value counts, frequency reports, previews and column profiles.

Counting is a partial (map-side) hash aggregate followed by a final aggregate after one shuffle on
the grouping key, so a dominant value costs one counter per task, not a hot reducer. Ranks are
numbered over the sorted counted values in every partition, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import fold, strip_ws
from rosterflow.schemas import CATALOG_FIELDS
from rosterflow.session import checkpoint_root


def project(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the given columns, duplicates and nulls included (pruned down to the scan)."""
    return df.select(*cols)


def rank_counts(counts: DataFrame, partition_cols: list[str], value_col: str = "value",
                count_col: str = "count") -> DataFrame:
    """Add ``position``: 1.. by count descending, ties by value ascending (code-point order),
    restarting for each combination of ``partition_cols``."""
    return distributed_positions(counts, partition_cols, [F.col(count_col).desc(), F.col(value_col).asc()])


def distributed_positions(df: DataFrame, partition_cols: list[str], order: list) -> DataFrame:
    """Number rows 1.. in ``order`` within each ``partition_cols`` group, at any size.

    The rows are range-partitioned and sorted, checkpointed (so the partitioning cannot change
    between passes), counted per partition, and each row's global index is its partition's offset
    plus its index inside the partition. A group's positions are global indexes minus the group's
    first index. Only the per-partition and per-group tables (one row each) are small enough to
    broadcast.
    """
    checkpoint_root(df.sparkSession)
    group_cols = [F.col(c).asc() for c in partition_cols]
    ordered = df.orderBy(*group_cols, *order).checkpoint(eager=True)
    numbered = (ordered.withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright("_mid", 33))
                .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    per_part = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    indexed = numbered.join(F.broadcast(offsets), "_part").withColumn("_g", F.col("_before") + F.col("_row"))
    if partition_cols:
        starts = indexed.groupBy(*partition_cols).agg(F.min("_g").alias("_start"))
        indexed = indexed.join(starts, partition_cols, "left")
    else:
        indexed = indexed.withColumn("_start", F.lit(0))
    out = indexed.withColumn("position", (F.col("_g") - F.col("_start") + 1).cast("bigint"))
    return out.drop("_mid", "_part", "_row", "_before", "_g", "_start")


def count_values(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Rows per value of ``col``: (value, count), a partial then final hash aggregate. Nulls are
    dropped unless ``dropna`` is false, in which case they are counted as one more value."""
    rows = df.where(F.col(col).isNotNull()) if dropna else df
    return rows.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Rows per value of ``col``, largest first: (value, count, position)."""
    return rank_counts(count_values(df, col, dropna), [])


def frequency_report(df: DataFrame, cols: list[str], top_k: int | None = None) -> DataFrame:
    """Value counts of several columns in one scan: (column_name, value, count, position).

    The columns are unpivoted into (column_name, value) pairs, counted together and ranked per
    column. With ``top_k`` only the first ``top_k`` positions of each column are kept.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.column_name", "p.value")
    counts = (pairs.where(F.col("value").isNotNull())
              .groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("count")))
    ranked = rank_counts(counts, ["column_name"])
    if top_k is not None:
        ranked = ranked.where(F.col("position") <= top_k)
    return ranked.select("column_name", "value", "count", "position")


def preview(df: DataFrame, order_by: list[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order with ``position`` 1..n (a distributed top-k).

    Without ``order_by`` any ``n`` rows are shown, numbered in the order they come.
    """
    if not order_by:
        top = df.limit(n).withColumn("_i", F.monotonically_increasing_id())
        w = Window.partitionBy(F.lit(0)).orderBy("_i")
        return top.select(F.row_number().over(w).cast("bigint").alias("position"), *df.columns)
    top = df.orderBy(*order_by).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(*order_by)
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), *df.columns)


def first_record_fields(df: DataFrame, order_by: list[str], labels: DataFrame,
                        fields: list[str] = CATALOG_FIELDS) -> DataFrame:
    """The first record's fields as (position, field, column_name, value) rows.

    ``labels`` has (column_name, ordinal, label); values are cast to text, nulls kept.
    """
    first = df.orderBy(*order_by).limit(1)
    pairs = first.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f).cast("string").alias("value")) for f in fields
    ])).alias("p")).select("p.column_name", "p.value")
    return (pairs.join(labels, "column_name")
            .select(F.col("ordinal").cast("int").alias("position"), F.col("label").alias("field"),
                    "column_name", "value"))


def crosstab_with_totals(df: DataFrame, row_col: str, col_col: str, total: str = "*") -> DataFrame:
    """Counts per (row, col) pair plus row totals, column totals and a grand total.

    Rows with a null in either column are left out. Totals carry ``total`` in place of the value.
    """
    both = df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    cube = both.cube(row_col, col_col).agg(F.count(F.lit(1)).alias("count"),
                                          F.grouping(row_col).alias("_gr"),
                                          F.grouping(col_col).alias("_gc"))
    return cube.select(
        F.when(F.col("_gr") == 1, F.lit(total)).otherwise(F.col(row_col)).alias(row_col),
        F.when(F.col("_gc") == 1, F.lit(total)).otherwise(F.col(col_col)).alias(col_col),
        "count",
    )


def multi_value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count rows per single item of comma-packed columns: (column_name, item, count).

    Each piece is stripped of surrounding white space, empty pieces dropped, and an item counts a
    row once however often it repeats inside the value.
    """
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.array_distinct(F.filter(F.transform(F.split(F.col(c), ","), strip_ws),
                                           lambda s: s != "")).alias("items"))
        for c in cols
    ])).alias("p")).select("p.column_name", F.explode("p.items").alias("item"))
    return exploded.groupBy("column_name", "item").agg(F.count(F.lit(1)).alias("count"))


def spelling_variants(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that share their folded form with another value: (folded, value, rows)."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("folded", fold(F.col(col))))
    w = Window.partitionBy("folded")
    return (counts.withColumn("_variants", F.count(F.lit(1)).over(w))
            .where(F.col("_variants") >= 2)
            .select("folded", col, "rows"))


def column_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, nulls, empty strings, distinct values and lengths per column.

    The columns are unpivoted to (column_name, value) and counted per distinct value first. Values are
    told apart by their SHA-256 digest, so long titles and addresses aren't shuffled.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.column_name", F.sha2("p.value", 256).alias("digest"), F.length("p.value").alias("length"))
    per_value = pairs.groupBy("column_name", "digest", "length").agg(F.count(F.lit(1)).alias("n"))
    # Every row gives one pair per column, so a column's pair count is the table's row count.
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("length").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("length") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.count("digest").cast("bigint").alias("distinct"),
        F.min("length").cast("bigint").alias("min_length"),
        F.max("length").cast("bigint").alias("max_length"),
    )
