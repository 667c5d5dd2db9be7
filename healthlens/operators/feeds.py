"""Event feeds: one event name of one session within a raw-time range.

Each feed keeps ``(sql_instance, raw_time, event_data)`` of valid events.
Name and session filters are plain equalities, so Spark pushes them into the
Parquet scan; the time filter reads the time from the text and runs before
any XML is parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.session import where_dealt
from healthlens.sources.events import event_scan, well_formed, with_times

SCHEDULER_LOOKBACK = dt.timedelta(minutes=6)

# Every feed the health check stages: name -> (session, event name).
FEEDS = {
    "diagnostics": (S.HEALTH_SESSION, S.DIAGNOSTICS_EVENT_NAME),
    "scheduler_monitor": (S.HEALTH_SESSION, S.SCHEDULER_MONITOR_EVENT_NAME),
    "wait_info": (S.HEALTH_SESSION, "wait_info"),
    "wait_info_external": (S.HEALTH_SESSION, "wait_info_external"),
    "memory_broker": (S.HEALTH_SESSION, "memory_broker_ring_buffer_recorded"),
    "errors": (S.HEALTH_SESSION, "error_reported"),
    "replica_sync_state": (S.AVAILABILITY_SESSION, "hadr_db_partner_set_sync_state"),
    "availability_ddl": (S.AVAILABILITY_SESSION, "alwayson_ddl_executed"),
    "availability_errors": (S.AVAILABILITY_SESSION, "error_reported"),
}


def filter_event_name(raw: DataFrame, session: str, name: str) -> DataFrame:
    """Rows of one session and event name, compared exactly."""
    return raw.filter((F.col("session") == F.lit(session)) & (F.col("object_name") == F.lit(name)))


def filter_time_range(events: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Valid events whose unrounded time lies in the closed range."""
    lo = E.to_utc(date_from, E.OPEN_FROM)
    hi = E.to_utc(date_to, E.OPEN_TO)
    scanned = event_scan(events) if "raw_time" not in events.columns else events
    return scanned.filter(F.col("raw_time").between(E.ts_lit(lo), E.ts_lit(hi)))


def time_filter_before_parse(raw: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Adds the times and keeps rows in range, without any XML check yet."""
    return with_times(raw).filter(F.col("raw_time").between(E.ts_lit(lo), E.ts_lit(hi)))


def feed(raw: DataFrame, name: str, date_from=None, date_to=None) -> DataFrame:
    """One named feed over raw rows: ``(sql_instance, raw_time, event_data)``.

    The scheduler feed starts six minutes before ``date_from``.
    """
    session, event_name = FEEDS[name]
    lo = E.to_utc(date_from, E.OPEN_FROM)
    hi = E.to_utc(date_to, E.OPEN_TO)
    if name == "scheduler_monitor":
        lo = lo - SCHEDULER_LOOKBACK
    selected = filter_event_name(raw, session, event_name)
    in_range = time_filter_before_parse(selected, lo, hi)
    return keep_well_formed(in_range).select("sql_instance", "raw_time", "event_data")


def keep_well_formed(timed: DataFrame) -> DataFrame:
    """The XML validity check for rows that already carry their times."""
    return timed.filter(well_formed(F.col("event_data")))


def all_feeds(raw: DataFrame, date_from=None, date_to=None, spread: bool = False, feeds=tuple(FEEDS)) -> DataFrame:
    """Rows of the nine feeds in one pass over the input, tagged with ``feed``.

    A single scan with one disjunctive filter replaces nine separate reads.  With
    ``spread`` the events are dealt out before their XML is checked, which few
    large files call for.  A job that needs only some ``feeds`` names them: the
    XML of other events is then not checked.
    """
    lo = E.to_utc(date_from, E.OPEN_FROM)
    hi = E.to_utc(date_to, E.OPEN_TO)
    tag = None
    for name in feeds:
        session, event_name = FEEDS[name]
        cond = (F.col("session") == F.lit(session)) & (F.col("object_name") == F.lit(event_name))
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    names = sorted({FEEDS[name][1] for name in feeds})
    pushed = raw.filter(F.col("session").isin(*S.SESSIONS) & F.col("object_name").isin(*names)).filter(tag.isNotNull())
    # Each mention of the time reads it from the text again, so the range is tested once for all feeds.
    start = F.when(tag == "scheduler_monitor", E.ts_lit(lo - SCHEDULER_LOOKBACK)).otherwise(E.ts_lit(lo))
    chosen = with_times(pushed).withColumn("feed", tag).filter(F.col("raw_time").between(start, E.ts_lit(hi)))
    if spread:
        return where_dealt(chosen.repartition("file_name", "file_offset"), well_formed(F.col("event_data")))
    return keep_well_formed(chosen)


# DuckDB statement for the name filter, which involves no XML.
WAIT_INFO_EVENTS_SQL = """
SELECT sql_instance, session, file_name, file_offset, object_name, event_data
FROM raw_events WHERE session = 'system_health' AND object_name = 'wait_info'
"""
