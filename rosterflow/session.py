"""Session settings and the shared work folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "rosterflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    AQE re-plans joins at runtime (a side under the broadcast threshold is broadcast, the rest
    sort-merge joins) and splits skewed shuffle partitions; shuffle partitions should be sized so a
    partition fits in executor memory at the data size run.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh local folder
    is created and registered. On a cluster the setting is required: a machine-local folder would
    not be visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) take the setting from the conf only.
        context = None
    if not root and context is not None and context.getCheckpointDir():
        # SparkContext appends a per-application subfolder; its parent is the configured root.
        root = context.getCheckpointDir().rsplit("/", 1)[0]
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="rosterflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/rosterflow/{job}/{uuid.uuid4().hex}"
