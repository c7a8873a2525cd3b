"""Session settings the models rely on, and shared folders for durable output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job applies to the session it is given. Times are UTC
#: throughout, adaptive execution re-plans joins and splits skewed partitions
#: at run time, and Python workers get rows in batches small enough for long texts.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the models assume (UTC clock, adaptive execution)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "growthlens", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session for tests and laptops; clusters bring their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach, so
    checkpoints and job outputs survive the loss of an executor. Only when it
    is unset (a local run or a test) a fresh folder is made and registered.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="growthlens-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """Path of a new, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder in which a job keeps its tables, snapshots or stream state.

    With ``spark.growthlens.output.dir`` set it is the same one in every run:
    tables are replaced there and streams resume. Otherwise each run gets a
    new folder of its own.
    """
    root = spark.conf.get("spark.growthlens.output.dir", None)
    return f"{root.rstrip('/')}/{name}" if root else work_dir(spark, name)
