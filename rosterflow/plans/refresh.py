"""The daily refresh: fetch every enabled endpoint, land the bodies, check the table rules,
replace the catalog table, export the two category columns and report their frequencies.

Every step reads what the step before it wrote, so the run is a chain of small Spark jobs whose
inputs are durable: a stopped run is resumed by running again with the same work folder and run id,
and a new run asks every endpoint anew and replaces every output.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators import contract as R
from rosterflow.operators import payloads, profiling
from rosterflow.plans.table_jobs import CATEGORY_COLUMNS, CatalogTable, export_columns, load_records
from rosterflow.schemas import CATALOG_FIELDS
from rosterflow.sources.http import Opener, fetch_urls
from rosterflow.sources.jdbc import JdbcTarget, run_statement
from rosterflow.sources.json_files import write_json_lines
from rosterflow.sources.tables import read_written, write_table

@dataclass(frozen=True)
class RefreshResult:
    """What a refresh produced: the report, the checks and whether the table was replaced."""

    report: DataFrame
    violations: DataFrame
    fetched: DataFrame
    loaded: bool
    exports: dict[str, str]


def fetch_endpoints(endpoints: DataFrame, work_dir: str, timeout: float = 30.0, allow_file: bool = False,
                    opener: Opener | None = None, run_id: str | None = None) -> DataFrame:
    """GET every endpoint once in this run and store what it answered under ``work_dir/fetched``.

    Each run asks anew. To resume a stopped run, pass the ``run_id`` it had: answers it got are kept.
    """
    fetched = fetch_urls(endpoints, "url", ["source_id"], timeout=timeout, allow_file=allow_file,
                         cache_dir=f"{work_dir}/fetch_cache/{run_id or uuid.uuid4().hex}", opener=opener)
    write_table(fetched, f"{work_dir}/fetched")
    return read_written(endpoints.sparkSession, f"{work_dir}/fetched")


def fetch_json(endpoints: DataFrame, url_col: str = "url", key_cols: list[str] | None = None,
               timeout: float = 30.0, allow_file: bool = False, opener: Opener | None = None,
               cache_dir: str | None = None) -> DataFrame:
    """GET each URL on the executors and parse the JSON answers into catalog records.

    One row per element of every usable 2xx answer: ``key_cols``, ``element_pos``, ``bad`` and the
    13 catalog fields (bad elements keep null fields). The fetch runs inside this lazy plan; for a
    run that must request each URL exactly once, use :func:`fetch_endpoints`, which stores the
    answers first.
    """
    key_cols = key_cols or []
    fetched = fetch_urls(endpoints, url_col, key_cols, timeout=timeout, allow_file=allow_file,
                         cache_dir=cache_dir, opener=opener)
    staged = payloads.with_elements(fetched.where(F.col("ok")))
    return payloads.parse_elements(payloads.explode_elements(staged, key_cols), key_cols)


def land_fetched(fetched: DataFrame, work_dir: str) -> DataFrame:
    """Land the good records of usable answers as JSON Lines (replacing the last landing); bad
    elements and unusable answers go to ``work_dir/quarantine``. Non-2xx answers are not landed."""
    spark = fetched.sparkSession
    answers = fetched.select("source_id", "http_status", "body")
    staged = payloads.with_elements(answers.where(payloads.P.is_success(F.col("http_status"))))
    parsed = payloads.parse_elements(
        payloads.explode_elements(staged.where(F.col("_elements").isNotNull()), ["source_id"]),
        ["source_id"], raw=True)
    write_table(parsed, f"{work_dir}/parsed")
    parsed = spark.read.parquet(f"{work_dir}/parsed")
    write_json_lines(parsed.where(~F.col("bad")).drop("bad", "raw"), f"{work_dir}/landing")
    unusable = staged.where(F.col("_elements").isNull()).select(
        "source_id", F.lit(None).cast("int").alias("element_pos"), F.col("body").alias("raw"))
    write_table(parsed.where(F.col("bad")).select("source_id", "element_pos", "raw").unionByName(unusable),
                f"{work_dir}/quarantine")
    return parsed.where(~F.col("bad")).drop("bad", "raw")


def check_records(records: DataFrame, contract: R.TableContract, key_scope: list[str]) -> DataFrame:
    """All rule violations of the records: (rule, column_name, source_id, element_pos, id)."""
    keep = ["source_id", "element_pos", "id"]
    required = R.check_required(records, contract, keep).select(F.lit("required").alias("rule"), "column_name", *keep)
    lengths = R.check_max_length(records, contract, keep).select(F.lit("max_length").alias("rule"), "column_name", *keep)
    keys = R.bad_key_flag(records, contract, key_scope).where(F.col("_key_bad")).select(
        F.lit("primary_key").alias("rule"), F.lit(",".join(contract.key)).alias("column_name"), *keep)
    return required.unionByName(lengths).unionByName(keys)


def daily_refresh(spark: SparkSession, endpoints: DataFrame, rules: DataFrame, work_dir: str,
                  target: CatalogTable | JdbcTarget, timeout: float = 30.0, allow_file: bool = False,
                  opener: Opener | None = None, key_scope: list[str] | None = None,
                  run_id: str | None = None) -> RefreshResult:
    """Run the whole refresh for ``endpoints`` (source_id, url) under the table ``rules``.

    The target table is created from the rules if absent and its rows are replaced only when
    every check passes; otherwise the old table stays and the violations are reported. Ids are an
    endpoint's own, so keys are checked within each endpoint unless ``key_scope`` says otherwise.
    ``run_id`` names the run, to resume it after a stop.
    """
    contract = R.read_contract(rules)
    fetched = fetch_endpoints(endpoints, work_dir, timeout, allow_file, opener, run_id)
    records = land_fetched(fetched, work_dir)
    if isinstance(target, CatalogTable):
        R.create_table(spark, contract, target.name, f"{target.location}/empty")
    else:
        run_statement(spark, target, R.database_ddl(contract, target.table))
    write_table(check_records(records, contract, ["source_id"] if key_scope is None else key_scope), f"{work_dir}/violations")
    violations = spark.read.parquet(f"{work_dir}/violations")
    loaded = violations.limit(1).count() == 0
    if loaded:
        load_records(records.select(*CATALOG_FIELDS), target, keep_definition=True,
                     create_column_types=R.jdbc_column_types(contract))
    exports = export_columns(records, CATEGORY_COLUMNS, f"{work_dir}/exports")
    write_table(profiling.frequency_report(records, CATEGORY_COLUMNS), f"{work_dir}/report")
    return RefreshResult(read_written(spark, f"{work_dir}/report"), violations, fetched, loaded, exports)
