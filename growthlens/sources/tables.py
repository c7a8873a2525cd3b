"""Reading input tables by name, one Parquet dataset per table.

Column pruning and filter pushdown happen in the Parquet scan, so callers
select only what they need and Catalyst narrows ``ReadSchema`` for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.session import prepare

#: Logical table names used by the models, mapped to the stored table names.
TABLE_NAMES = {
    "customers": "customer_docs",
    "cards": "cards",
    "transactions": "cleared_transactions",
    "uncleared_transactions": "uncleared_transactions",
    "product_events": "product_events",
    "app_events": "app_events",
    "ad_stats": "ad_stats",
    "installs": "installs",
    "export_files": "export_files",
    "link_clicks": "link_clicks",
    "attribution_log": "attribution_log",
    "device_links": "device_links",
    "exported_documents": "exported_documents",
}


def table_path(root: str, name: str) -> str:
    physical = TABLE_NAMES.get(name, name)
    return f"{root.rstrip('/')}/{physical}.parquet"


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Logical names of all tables in a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    names = [f.getPath().getName() for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    logical = {stored: name for name, stored in TABLE_NAMES.items()}
    return sorted(logical.get(stored, stored) for stored in (n.removesuffix(".parquet") for n in names if n.endswith(".parquet")))


def scan_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table by its logical name (``customers``) or stored name (``customer_docs``)."""
    prepare(spark)
    return spark.read.parquet(table_path(root, name))


def scan_shards(spark: SparkSession, prefix: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Read every table whose path starts with ``prefix`` as one input.

    Daily event exports arrive as one table per day (``events_20240101`` and
    so on); a glob reads them as a single relation and merges their schemas.
    With ``first_day`` and/or ``last_day`` (``YYYYMMDD``, inclusive) only the
    shards whose name ends in a day within the bounds are read, so the other
    days' files are never opened; shards without a day suffix are then left
    out.
    """
    prepare(spark)
    reader = spark.read.option("mergeSchema", "true")
    if first_day is None and last_day is None:
        return reader.parquet(prefix + "*")
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(prefix + "*")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    chosen = []
    for status in fs.globStatus(pattern) or []:
        name = status.getPath().getName().removesuffix(".parquet")
        day = name[-8:]
        if len(name) >= 8 and day.isdigit() and (first_day or day) <= day <= (last_day or day):
            chosen.append(str(status.getPath()))
    if not chosen:
        raise FileNotFoundError(f"no shards of {prefix} between {first_day} and {last_day}")
    return reader.parquet(*chosen)


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_source(self.spark, self.root, name)
