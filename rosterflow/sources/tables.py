"""Raw input tables and file-backed output tables.

Each raw table is a Parquet dataset ``<data_dir>/<name>.parquet``. Reads go through
``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into the scan.

Output tables are Parquet folders under a caller-given path. Writes replace the folder
(``overwrite``) or, for tables partitioned by a column, only the partitions the write touches
(dynamic partition overwrite). Reading a written folder back cuts the lineage of the plan that
produced it, which is how long jobs survive lost executors without recomputing their inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions_only: bool = False) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    With ``replace_partitions_only`` the write replaces just the partitions present in ``df``
    (a rerun of one day leaves every other day as it was); otherwise the whole table is replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read back a table written by :func:`write_table`, columns in the given order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def table_stream_path(data_dir: str, name: str) -> str:
    """A path that a file stream source can list for one raw table.

    Written as a glob (``{parquet}``): a plain file path would be taken as the stream's base folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.{{parquet}}"
