"""As-of lookup: for each left row, the earliest right time strictly after it.

Written without a per-key window over the whole history, so one very busy
key (a test device, a payroll account) does not become one huge task:

1. Rows are bucketed by time (by default the UTC hour). Inside a (key,
   bucket) a window over the union of both sides, ordered by time with
   right rows first on ties, gives the earliest right time after each left
   row in the same bucket.
2. Across buckets, right times are reduced to one minimum per (key,
   bucket); a suffix minimum over those rows (at most one per key and
   bucket) gives the earliest right time in any later bucket.

The answer is the same-bucket result when there is one, else the later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_after(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, out: str, bucket: str = "hour"
) -> DataFrame:
    """``left`` plus column ``out``: the smallest ``right_time`` of the same ``key``
    strictly greater than the row's ``left_time`` (NULL if none or if the left time is NULL).

    Left rows travel through the plan as a struct, so nothing is joined back
    by a generated row id.
    """
    lcols = left.columns
    usable = F.col(left_time).isNotNull() & F.col(key).isNotNull()
    l_in = left.where(usable).select(
        F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in lcols]).alias("_row"), F.lit(None).cast("timestamp").alias("_rt"),
    )
    r_in = right.where(F.col(right_time).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(l_in.schema["_row"].dataType).alias("_row"),
        F.col(right_time).cast("timestamp").alias("_rt"),
    )
    both = l_in.unionByName(r_in, allowMissingColumns=False).withColumn("_day", F.date_trunc(bucket, "_t"))

    # Same bucket: right rows order before left rows at an equal time, so only
    # strictly later right rows follow a left row.
    w_day = (
        Window.partitionBy("_k", "_day")
        .orderBy(F.col("_t").asc(), F.col("_side").asc())
        .rowsBetween(1, Window.unboundedFollowing)
    )
    same_day = (
        both.withColumn("_same", F.min("_rt").over(w_day))
        .where(F.col("_side") == 1)
        .select("_k", "_day", "_row", "_same")
    )

    # Later buckets: per key, a suffix minimum over one row per (key, bucket).
    daily = both.groupBy("_k", "_day").agg(F.min("_rt").alias("_day_min"))
    w_later = Window.partitionBy("_k").orderBy(F.col("_day").asc()).rowsBetween(1, Window.unboundedFollowing)
    later = daily.withColumn("_later", F.min("_day_min").over(w_later)).select("_k", "_day", "_later")

    found = same_day.join(later, ["_k", "_day"], "left").select(
        *[F.col("_row." + c).alias(c) for c in lcols], F.coalesce("_same", "_later").alias(out)
    )
    unusable = left.where(~usable | usable.isNull()).withColumn(out, F.lit(None).cast("timestamp"))
    return found.unionByName(unusable)
