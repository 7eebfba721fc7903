"""Streaming jobs over arriving Parquet files (landed records, response bodies, fetch logs).

Every job keeps its progress in a checkpoint folder and writes its output so that a restart, or a
micro-batch replayed after a failure, neither loses nor repeats rows:

* append-only results use Spark's file sink, whose commit log makes each batch visible once;
* results written by ``foreachBatch`` go to a ``batch_id=<n>`` partition that a replay of batch
  ``n`` overwrites;
* running aggregates are emitted in update mode into such a batch log, and readers take the
  latest version of each key (:func:`read_upsert_log`), so no output table is rewritten per batch.

Jobs run with ``trigger(availableNow=True)``: they consume what has arrived, in bounded
micro-batches, then stop; scheduling them again resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from rosterflow.operators import contract as R
from rosterflow.operators import payloads
from rosterflow.operators.fetchlog import succeeded


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def default_state_partitions(spark: SparkSession) -> int | None:
    """Twice the cores available to the session (None when they cannot be read)."""
    try:
        return 2 * spark.sparkContext.defaultParallelism
    except Exception:
        return None


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Run with ``partitions`` shuffle partitions, which a stateful query fixes as its number of
    state-store partitions when it first starts (later restarts keep that number)."""
    if not partitions:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_available(writer) -> None:
    """Start a query that consumes everything available, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_partition(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(_batch_partition(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch` (no rows when no batch was written yet)."""
    try:
        return spark.read.parquet(path).drop("batch_id").select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def staged_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """``df`` written to its batch's partition and read back, so that several outputs share one computation.

    Each output reads only its columns, in splits of bounded size.
    """
    write_batch(df, path, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(_batch_partition(path, batch_id))


def upsert_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs each batch's updated rows under its batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def read_upsert_log(spark: SparkSession, path: str, key_cols: list[str]) -> DataFrame:
    """The latest logged version of every key (the row of the highest batch id)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in key_cols and c != "batch_id"]
    latest = log.groupBy(*key_cols).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- jobs -------------------------------------------------------------------------------------

def running_value_counts(stream: DataFrame, col: str, out_path: str, checkpoint: str) -> None:
    """Keep the running row count per non-null value of ``col`` (state in the checkpoint)."""
    counts = stream.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert_log_writer(out_path))
                  .option("checkpointLocation", checkpoint))


def dedupe_stream(stream: DataFrame, key_cols: list[str], columns: list[str], out_path: str, checkpoint: str) -> None:
    """Pass the first row of every key on once, dropping later copies (seen keys in state).

    The data promises no event-time bound on copies, so the seen keys are kept for good; with the
    RocksDB state store the state lives on disk and grows with the number of distinct keys.
    """
    first = stream.dropDuplicates(key_cols).select(*columns)
    run_available(first.writeStream.format("parquet").outputMode("append")
                  .option("path", out_path).option("checkpointLocation", checkpoint))


def _hourly_windows(stream: DataFrame, allowance: str) -> DataFrame:
    # Watermarks need an instant: the logged wall-clock time is read in the session time zone
    # (UTC with build_session) and the window start is turned back into wall-clock time below.
    events = (stream.withColumn("_event_time", F.col("requested_at").cast("timestamp"))
              .withWatermark("_event_time", allowance)
              .dropDuplicatesWithinWatermark([c for c in stream.columns]))
    failed = ~succeeded(F.col("http_status"))
    return (events.groupBy("source_id", F.window("_event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(failed, 1)).alias("failures"))
            .select("source_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    "attempts", "failures"))


def hourly_failures(stream_factory: Callable[[], DataFrame], out_path: str, checkpoint: str,
                    allowance: str = "3 days") -> None:
    """Attempts and failures per (source_id, clock hour) of requested_at, late lines accepted for
    ``allowance`` after the latest time seen; copies of a line count once.

    Two queries run over the stream. The first emits each window once, in append mode, when the
    watermark has passed its end plus the allowance; its state is then dropped. The second keeps
    a log of the still-open windows' current values (update mode), so the windows that are not
    final yet when the input ends are known too. :func:`read_hourly_failures` combines them.
    """
    final = _hourly_windows(stream_factory(), allowance)
    run_available(final.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{out_path}/final").option("checkpointLocation", f"{checkpoint}/final"))
    provisional = _hourly_windows(stream_factory(), allowance)
    run_available(provisional.writeStream.outputMode("update")
                  .foreachBatch(upsert_log_writer(f"{out_path}/provisional"))
                  .option("checkpointLocation", f"{checkpoint}/provisional"))


def read_hourly_failures(spark: SparkSession, out_path: str) -> DataFrame:
    """Final windows, plus the latest value of every window that is not final yet."""
    keys = ["source_id", "window_start"]
    provisional = read_upsert_log(spark, f"{out_path}/provisional", keys)
    try:
        final = spark.read.parquet(f"{out_path}/final").select(*keys, "attempts", "failures")
    except AnalysisException:
        return provisional
    return final.unionByName(provisional.join(final.select(*keys), keys, "left_anti"))


def responses_to_table(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                       columns: list[str]) -> None:
    """Parse arriving response bodies and append their good records to the landing table; bad
    elements and unusable bodies are appended to the quarantine table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = staged_batch(payloads.parse_with_reasons(batch, ["response_id", "source_id"]), f"{quarantine_path}_staged", batch_id)
        elements = parsed.where(F.col("element_pos").isNotNull())
        write_batch(elements.where(~F.col("bad")).select(*columns), table_path, batch_id)
        bad = elements.where(F.col("bad")).select("response_id", "source_id", "element_pos",
                                                  F.lit("bad_element").alias("reason"), "raw")
        unusable = parsed.where(F.col("reason").isin("status", "empty", "malformed")).select(
            "response_id", "source_id", "element_pos", "reason", F.col("body").alias("raw"))
        write_batch(bad.unionByName(unusable), quarantine_path, batch_id)
    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def rule_violations(stream: DataFrame, contract: R.TableContract, clean_path: str, quarantine_path: str,
                    checkpoint: str, keep: list[str]) -> None:
    """Check required fields and lengths on arriving records; clean rows go to ``clean_path``,
    violating rows with their reasons to ``quarantine_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = staged_batch(R.row_reasons(batch, contract, include_key=False), f"{quarantine_path}_staged", batch_id)
        write_batch(checked.where(F.size("reasons") == 0).drop("reasons"), clean_path, batch_id)
        write_batch(checked.where(F.size("reasons") > 0).select(*keep, "reasons"), quarantine_path, batch_id)
    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
