"""Small input tables built by tests, shaped like the stored tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM[:SS]``."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def schema_of(spark: SparkSession, data_dir: str, table: str) -> StructType:
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).schema


def rows(spark: SparkSession, schema: StructType, records: list[dict]) -> DataFrame:
    """A DataFrame of ``schema`` where every field not given is NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def num(integer=None, floating=None, string=None) -> dict:
    """A tagged number with one filled member."""
    provided = "integer" if integer is not None else "float" if floating is not None else "string" if string is not None else None
    return {"integer": integer, "float": floating, "string": string, "provided": provided}
