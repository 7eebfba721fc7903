"""Table rules (a contract) and the operators that apply and check them.

A :class:`TableContract` is read from a rules table with one row per column (name, ordinal, type,
required, max_length, default_value, is_key, label). The rules table is declared metadata of a
fixed, small size, so it is collected once to the driver and turned into Column expressions; the
data itself is only ever touched by those expressions on the executors.

Checks return the violations instead of raising, so a job can decide to stop before it replaces a
table. All row-level checks run in one pass (a projection plus an ``explode``); the key check is a
partially aggregated count per (snapshot, id).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.functions.text import rule_length
from rosterflow.schemas import SNAPSHOT_KEY
from rosterflow.session import checkpoint_root

# Bits of the broadcast bitmap of shared keys. When many are set, more rows are joined, with the same result.
KEY_BITS = 1 << 25


@dataclass(frozen=True)
class ColumnRule:
    name: str
    ordinal: int
    spark_type: str
    required: bool
    max_length: int | None
    default_value: str | None
    is_key: bool
    label: str


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnRule, ...]

    @property
    def key(self) -> list[str]:
        return [c.name for c in self.columns if c.is_key]

    @property
    def required(self) -> list[str]:
        """Required non-key columns (the key has its own rule)."""
        return [c.name for c in self.columns if c.required and not c.is_key]

    @property
    def max_lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    @property
    def defaults(self) -> dict[str, str]:
        return {c.name: c.default_value for c in self.columns if c.default_value is not None}


def read_contract(rules: DataFrame, contract: str | None = None) -> TableContract:
    """Build a contract from a rules table (optionally one named rule set of it)."""
    if contract is not None:
        rules = rules.where(F.col("contract") == contract)
    rows = rules.orderBy("ordinal").collect()
    name = contract or (rows[0]["contract"] if rows else "")
    cols = tuple(
        ColumnRule(
            name=r["column_name"], ordinal=int(r["ordinal"]), spark_type=r["spark_type"],
            required=bool(r["required"]),
            max_length=None if r["max_length"] is None else int(r["max_length"]),
            default_value=r["default_value"], is_key=bool(r["is_key"]), label=r["label"],
        )
        for r in rows
    )
    return TableContract(name=name, columns=cols)


def labels_frame(rules: DataFrame) -> DataFrame:
    """(column_name, ordinal, label) of a rules table, for display."""
    return rules.select("column_name", "ordinal", "label")


# --- defaults and ids -------------------------------------------------------------------------

def apply_defaults(df: DataFrame, contract: TableContract, fill_nulls: bool = True) -> DataFrame:
    """Give columns with a declared default their default value.

    An absent column is added holding the default. With ``fill_nulls`` a present column's nulls
    take the default too; other values ('' or 'true' or padded text) are never changed.
    """
    out = df
    for name, default in contract.defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, F.lit(default))
        elif fill_nulls:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return out


def assign_ids(df: DataFrame, id_col: str, order_by: list[str], checkpoint: bool = True) -> DataFrame:
    """Number rows without an id as an auto-increment key would: M+1, M+2, ... with no gaps.

    M is the largest supplied id (0 if none); supplied ids are kept as they are. Rows without an
    id are numbered in ``order_by`` order, which should identify a row (exact copies are
    interchangeable). The numbering is distributed: the id-less rows are range-partitioned and
    sorted, checkpointed so the partitioning cannot change between the two passes, counted per
    partition, and each partition adds the running total of the partitions before it (a table
    with one row per partition, broadcast). No pass moves all rows through one task.
    """
    spark = df.sparkSession
    with_id = df.where(F.col(id_col).isNotNull())
    missing = df.where(F.col(id_col).isNull())
    # One scalar aggregate; the driver receives a single number.
    max_id = df.agg(F.max(id_col)).first()[0] or 0

    ordered = missing.orderBy(*order_by)
    if checkpoint:
        checkpoint_root(spark)
        ordered = ordered.checkpoint(eager=True)
    numbered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_row", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    per_part = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    # One row per partition: a proven bound, so broadcasting it is safe.
    assigned = numbered.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(max_id) + F.col("_before") + F.col("_row") + 1).cast("bigint"))
    return with_id.unionByName(assigned.select(*df.columns))


# --- checks -----------------------------------------------------------------------------------

def _explode_named(df: DataFrame, keep: list[str], items: list[Column], name: str) -> DataFrame:
    arr = F.filter(F.array(*items), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(arr).alias(name))


def check_required(df: DataFrame, contract: TableContract, keep: list[str]) -> DataFrame:
    """One row per (row, required column that is null): ``keep`` columns plus column_name."""
    items = [F.when(F.col(c).isNull(), F.lit(c)) for c in contract.required]
    return _explode_named(df, keep, items, "column_name")


def check_max_length(df: DataFrame, contract: TableContract, keep: list[str]) -> DataFrame:
    """One row per (row, column) whose value exceeds the column's length limit.

    Length counts code points after trailing U+0020 spaces are removed; nulls never fail.
    """
    items = [
        F.when(rule_length(F.col(c)) > n,
               F.struct(F.lit(c).alias("column_name"), rule_length(F.col(c)).alias("length"),
                        F.lit(n).cast("int").alias("max_length")))
        for c, n in contract.max_lengths.items()
    ]
    return _explode_named(df, keep, items, "v").select(*keep, "v.column_name", "v.length", "v.max_length")


def check_primary_key(df: DataFrame, contract: TableContract,
                      scope: list[str] = SNAPSHOT_KEY) -> DataFrame:
    """Key values that are null or held by more than one row within a scope: (scope, key, count).

    All null keys of a scope form one group; exact copies count as separate rows.
    """
    key = contract.key
    counts = df.groupBy(*scope, *key).agg(F.count(F.lit(1)).alias("count"))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return counts.where(null_key | (F.col("count") > 1))


def bad_key_flag(df: DataFrame, contract: TableContract, scope: list[str] = SNAPSHOT_KEY) -> DataFrame:
    """``df`` with a boolean ``_key_bad``: the key is null or shared within its scope.

    Shared keys are found by a partially aggregated count. A broadcast bitmap of their hashes picks the rows that may
    hold one, and only those are joined with the shared keys; all other rows stay where they are.
    """
    key = contract.key
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    shared = (df.dropna(subset=[*scope, *key]).groupBy(*scope, *key).agg(F.count(F.lit(1)).alias("_c"))
              .where(F.col("_c") > 1).select(*scope, *key, F.lit(True).alias("_shared")))
    place = F.pmod(F.xxhash64(*scope, *key), F.lit(KEY_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    bitmap = shared.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    # At most KEY_BITS / 64 rows, however many keys are shared.
    marked = df.withColumn("_word", F.when(not_null, word)).join(F.broadcast(bitmap), "_word", "left")
    maybe = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    alone = marked.where(~maybe).select(*df.columns, (~not_null).alias("_key_bad"))
    met = marked.where(maybe).select(*df.columns).join(shared, [*scope, *key], "left")
    return alone.union(met.select(*df.columns, F.coalesce("_shared", F.lit(False)).alias("_key_bad")))


def _value_rules(contract: TableContract) -> dict[str, Column]:
    """Whether a row breaks each rule about a single value."""
    return ({f"required:{c}": F.col(c).isNull() for c in contract.required}
            | {f"max_length:{c}": rule_length(F.col(c)) > n for c, n in contract.max_lengths.items()})


def snapshot_rules(df: DataFrame, contract: TableContract, record: list[str], scope: list[str] = SNAPSHOT_KEY) -> DataFrame:
    """Each scope with ``rules``, the sorted rules that any of its rows breaks ([] if none).

    Rows equal in the columns ``record`` are copies and count once. Only the key, a hash of the record and one flag for
    each rule are shuffled.
    """
    rules = _value_rules(contract)
    flags = [f"_rule_{i}" for i in range(len(rules))]
    whole = F.xxhash64(*(F.col(c).isNull() for c in record), *record)
    keys = (df.select(*scope, *contract.key, whole.alias("_record"), *(b.alias(f) for f, b in zip(flags, rules.values())))
            .groupBy(*scope, *contract.key)
            .agg((F.min("_record") != F.max("_record")).alias("_shared"), *(F.bool_or(f).alias(f) for f in flags)))
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in contract.key], F.lit(False))
    found = keys.groupBy(*scope).agg(F.bool_or(null_key | F.col("_shared")).alias("_key_bad"), *(F.bool_or(f).alias(f) for f in flags))
    items = [F.when(F.col(f), F.lit(rule)) for f, rule in zip(flags, rules)]
    items.append(F.when(F.col("_key_bad"), F.lit("primary_key:" + ",".join(contract.key))))
    return found.select(*scope, F.array_sort(F.array_compact(F.array(*items))).alias("rules"))


def row_reasons(df: DataFrame, contract: TableContract, include_key: bool = True,
                scope: list[str] = SNAPSHOT_KEY) -> DataFrame:
    """``df`` with ``reasons``: the sorted distinct rule strings each row breaks ([] if none).

    Rules: ``required:<column>``, ``max_length:<column>`` and, with ``include_key``,
    ``primary_key:<key>``.
    """
    items = [F.when(broken, F.lit(rule)) for rule, broken in _value_rules(contract).items()]
    base = df
    if include_key:
        base = bad_key_flag(df, contract, scope)
        items.append(F.when(F.col("_key_bad"), F.lit("primary_key:" + ",".join(contract.key))))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*items), lambda x: x.isNotNull())))
    out = base.withColumn("reasons", reasons)
    return out.drop("_key_bad") if include_key else out


def violation_summary(df: DataFrame, contract: TableContract, scope: list[str] = SNAPSHOT_KEY) -> DataFrame:
    """Violating rows per (rule, column_name), repeated rows counted each time."""
    with_reasons = row_reasons(df.select(*scope, *{c.name for c in contract.columns} - set(scope)),
                               contract, True, scope)
    return (with_reasons.select(F.explode("reasons").alias("r"))
            .select(F.split("r", ":", 2)[0].alias("rule"), F.split("r", ":", 2)[1].alias("column_name"))
            .groupBy("rule", "column_name").agg(F.count(F.lit(1)).alias("violations")))


# --- table definition -------------------------------------------------------------------------

def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ddl(contract: TableContract, table: str, location: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` text for a contract.

    Length limits become ``VARCHAR(n)`` (checked by Spark on every insert) and defaults become
    column ``DEFAULT`` values (filled in for omitted columns). Spark tables take NOT NULL and
    primary keys only as declarations, so those rules are enforced by the checks above.
    """
    cols = []
    for c in contract.columns:
        t = c.spark_type.upper()
        if c.max_length is not None and c.spark_type == "string":
            t = f"VARCHAR({c.max_length})"
        col = f"`{c.name}` {t}"
        if c.default_value is not None:
            col += f" DEFAULT {_sql_string(c.default_value)}"
        cols.append(col)
    loc = f" LOCATION {_sql_string(location)}" if location else ""
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet{loc}"


@dataclass(frozen=True)
class DatabaseColumn:
    """A column of a PostgreSQL table."""

    column_name: str
    ordinal: int
    sql_type: str
    not_null: bool
    primary_key: bool
    default_value: str | None


def database_columns(contract: TableContract) -> list[DatabaseColumn]:
    """The columns of the contract's table in a PostgreSQL database. A bigint key numbers rows that come without
    an id, and key columns are never null."""
    def sql_type(c: ColumnRule) -> str:
        if c.spark_type == "string":
            return f"VARCHAR({c.max_length})" if c.max_length is not None else "TEXT"
        if c.spark_type == "bigint":
            return "BIGSERIAL" if c.is_key else "BIGINT"
        raise ValueError(f"no database type for {c.spark_type} column {c.name}")
    return [DatabaseColumn(c.name, c.ordinal, sql_type(c), c.required or c.is_key, c.is_key, c.default_value)
            for c in contract.columns]


def database_ddl(contract: TableContract, table: str) -> str:
    """The PostgreSQL statement that creates the contract's table, with key, required columns, lengths and
    defaults, and leaves an existing table as it is. Names are quoted, so their case is kept; ``table`` may
    have a schema before a dot."""
    def quoted(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    lines = []
    for c in database_columns(contract):
        default = "" if c.default_value is None else " DEFAULT '" + c.default_value.replace("'", "''") + "'"
        lines.append(f"{quoted(c.column_name)} {c.sql_type}{' NOT NULL' if c.not_null else ''}{default}")
    if contract.key:
        lines.append(f"PRIMARY KEY ({', '.join(map(quoted, contract.key))})")
    name = ".".join(map(quoted, table.split(".")))
    return f"CREATE TABLE IF NOT EXISTS {name} (\n  " + ",\n  ".join(lines) + "\n)"


def jdbc_column_types(contract: TableContract) -> str:
    """Column types for a database table created by a JDBC write (``createTableColumnTypes``):
    length-limited string columns become ``VARCHAR(n)``, so the database enforces the limits."""
    return ", ".join(f"{c.name} VARCHAR({c.max_length})" for c in contract.columns
                     if c.max_length is not None and c.spark_type == "string")


def create_table(spark: SparkSession, contract: TableContract, table: str,
                 location: str | None = None) -> None:
    """Create the contract's table if it does not exist; an existing table is left untouched."""
    spark.sql(table_ddl(contract, table, location))


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """The definition a table has: (column_name, ordinal, spark_type, max_length, default_value).

    Read back from the catalog's schema metadata (one row per column, metadata only).
    """
    schema = spark.table(table).schema
    rows = []
    for i, field in enumerate(schema.fields, start=1):
        meta = field.metadata or {}
        declared = meta.get("__CHAR_VARCHAR_TYPE_STRING")
        max_length = None
        if declared and declared.lower().startswith("varchar("):
            max_length = int(declared[len("varchar("):-1])
        default_sql = meta.get("CURRENT_DEFAULT")
        rows.append((field.name, i, field.dataType.simpleString(), max_length, default_sql))
    return spark.createDataFrame(
        [(n, i, t, m, None if d is None else spark.sql(f"SELECT CAST({d} AS STRING)").first()[0])
         for n, i, t, m, d in rows],
        "column_name string, ordinal int, spark_type string, max_length int, default_value string")
