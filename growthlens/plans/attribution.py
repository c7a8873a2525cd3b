"""Deep-link clicks and attribution logs landed from the attribution service."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.functions.dates import to_utc_day


def link_click_extract(clicks: DataFrame, link_id: str, start_date: str, end_date: str) -> DataFrame:
    """Clicks on one link whose UTC date lies in [start_date, end_date], both inclusive."""
    day = to_utc_day(F.col("clicked_at"))
    return clicks.where(
        (F.col("link_id") == F.lit(link_id))
        & (day >= F.lit(start_date).cast("date"))
        & (day <= F.lit(end_date).cast("date"))
    ).select("click_id", "link_id", "clicked_at", "channel", "campaign", "os")


def attribution_log_export(
    log: DataFrame,
    report_type: str,
    name: str,
    start: str,
    end: str,
    time_zone: str = "UTC",
    limit: int = 100,
) -> DataFrame:
    """One report type and event name over [start, end), ordered by time and id, capped at ``limit``.

    ``local_time`` shows the timestamp in ``time_zone``. The cap is the
    feature: the service returns at most ``limit`` rows per request.
    """
    lo = F.lit(dt.datetime.fromisoformat(start.replace("Z", "+00:00"))).cast("timestamp")
    hi = F.lit(dt.datetime.fromisoformat(end.replace("Z", "+00:00"))).cast("timestamp")
    kept = log.where(
        (F.col("report_type") == F.lit(report_type))
        & (F.col("name") == F.lit(name))
        & (F.col("timestamp") >= lo)
        & (F.col("timestamp") < hi)
    )
    return (
        kept.orderBy(F.col("timestamp").asc(), F.col("log_id").asc())
        .limit(limit)
        .select(
            "log_id",
            "name",
            F.date_format(F.from_utc_timestamp(F.col("timestamp"), time_zone), "yyyy-MM-dd HH:mm:ss").alias(
                "local_time"
            ),
        )
    )


def attribution_counts_daily(log: DataFrame) -> DataFrame:
    """Entries and attributed entries per UTC day, report type and event name."""
    return log.groupBy(to_utc_day(F.col("timestamp")).alias("day"), "report_type", "name").agg(
        F.count(F.lit(1)).alias("entries"), F.count(F.when(F.col("attributed"), 1)).alias("attributed")
    )


def link_clicks_daily(clicks: DataFrame) -> DataFrame:
    """Rows and distinct clicks per UTC day and link."""
    return clicks.groupBy(to_utc_day(F.col("clicked_at")).alias("day"), "link_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("click_id").alias("clicks")
    )
