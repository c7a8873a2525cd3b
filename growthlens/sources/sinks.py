"""Sinks: replaceable tables, published views and file exports.

A table is a folder of immutable versions ``v=<UTC time>-<id>``. Replacing
the table writes a new version; readers take the newest version whose
write committed (it has ``_SUCCESS``). Readers therefore see the old or the
new contents, never a half-written one, and nothing is deleted to replace a
table: expired versions are left to the storage's lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v={stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, location: str) -> str | None:
    """The newest committed version folder of the table at ``location``."""
    for name in reversed(list_dirs(spark, location)):
        if name.startswith("v=") and path_exists(spark, f"{location}/{name}/_SUCCESS"):
            return f"{location}/{name}"
    return None


def replace_table(df: DataFrame, location: str, fmt: str = "parquet") -> DataFrame:
    """Make ``df`` the new contents of the table at ``location``; returns the table as read back."""
    spark = df.sparkSession
    location = location.rstrip("/")
    version = f"{location}/{new_version_name()}"
    df.write.format(fmt).mode("errorifexists").save(version)
    return spark.read.format(fmt).load(version)


def read_table(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    version = current_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed version under {location}")
    return spark.read.format(fmt).load(version)


def materialize_table(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Rebuild a model as a table under ``warehouse``; returns it as read back."""
    return replace_table(df, f"{warehouse.rstrip('/')}/{name}")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view of the session; it is evaluated when read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


#: Timestamps in exported text keep microseconds and the zone offset.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines under a new folder; returns them as read back."""
    df.write.mode("errorifexists").option("timestampFormat", TEXT_TIMESTAMP_FORMAT).json(path)
    return df.sparkSession.read.schema(df.schema).option("timestampFormat", TEXT_TIMESTAMP_FORMAT).json(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write rows as CSV with a header under a new folder; returns them as read back."""
    df.write.mode("errorifexists").option("header", "true").csv(path)
    return df.sparkSession.read.option("header", "true").schema(df.schema).csv(path)
