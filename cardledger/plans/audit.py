"""Cloud audit log lookups: payload fields and recent events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.sources.tables import read_table

NOT_AVAILABLE = "N/A"
AS_OF = dt.datetime(2025, 7, 1)
LOOKBACK_DAYS = 7
TOP_K = 20


def with_event_fields(log: DataFrame, payload: str = "payload") -> DataFrame:
    """Source address and user agent from the JSON payload; ``N/A`` when the
    payload is null, not valid JSON (one cut off or followed by other text
    included), lacks the field or holds something other than text there."""
    # Read as the only element of an array, a payload followed by other text is not valid.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]")))

    def text_field(name: str):
        value = F.try_variant_get("_p", f"$[0].{name}", "variant")
        alone = F.try_variant_get("_p", "$[1]", "variant").isNull()
        is_text = alone & (F.schema_of_variant(value) == "STRING")
        return F.coalesce(F.when(is_text, F.try_variant_get("_p", f"$[0].{name}", "string")), F.lit(NOT_AVAILABLE))

    return log.withColumn("_p", parsed).select(
        *[c for c in log.columns if c != payload],
        text_field("sourceIPAddress").alias("source_ip"), text_field("userAgent").alias("user_agent"),
    )


def recent_events(log: DataFrame, as_of: dt.datetime = AS_OF, user: str | None = None,
                  event_name: str | None = None, k: int = TOP_K, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The latest k events in the ``days`` before ``as_of`` (both ends
    included) for a user or an event name; ties by event id, descending.

    The filter reaches the scan, and the limit plans as a top-k per
    partition, so only k rows per task are shuffled.
    """
    start = as_of - dt.timedelta(days=days)
    # Bounds as text, so they do not depend on the session's time zone.
    lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    hi = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    cond = F.col("event_time").between(lo, hi)
    if user is not None:
        cond = cond & (F.col("username") == user)
    if event_name is not None:
        cond = cond & (F.col("event_name") == event_name)
    return log.filter(cond).orderBy(F.desc("event_time"), F.desc("event_id")).limit(k)


# Runnable jobs over a folder of tables.

def audit_event_fields(spark: SparkSession, root: str) -> DataFrame:
    return with_event_fields(read_table(spark, root, "audit_log"))


def recent_events_by_user(spark: SparkSession, root: str) -> DataFrame:
    events = recent_events(read_table(spark, root, "audit_log"), user="root")
    return with_event_fields(events)


def recent_events_by_name(spark: SparkSession, root: str) -> DataFrame:
    events = recent_events(read_table(spark, root, "audit_log"), event_name="DeleteObject")
    return events.select("event_id", "event_time", "event_name", "username")
