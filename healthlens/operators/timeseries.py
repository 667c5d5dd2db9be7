"""Time-series operators: sample intervals, wait deltas and the assignment of
scheduler monitor events to sample intervals.

Windows are partitioned by server (and wait type) over *kept* samples, of
which there is at most one per server and minute, so a window partition is
bounded by the time span it covers however many raw rows a server writes.
Scheduler events are not bounded that way, so they are never windowed per
server: they are matched to intervals by an equi-join on a time bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthlens.functions import expressions as E
from healthlens.operators.feeds import feed

KEY = ["sql_instance", "event_time"]

# Bucket width of the interval join; about three sample intervals.
SCHEDULER_BUCKET_MS = 15 * E.MINUTE_MS
# Join bucket of events that fall before a server's first sample.
FIRST_INTERVAL = -(2**62)


def sample_intervals(samples: DataFrame, date_from=None) -> DataFrame:
    """Per server, kept query-processing samples numbered by time with the
    previous sample's minute; the first gets ``date_from`` rounded."""
    first_prev = E.round_to_minute(E.ts_lit(E.to_utc(date_from, E.OPEN_FROM)))
    w = Window.partitionBy("sql_instance").orderBy("event_time")
    qp = samples.filter(F.col("query_processing").isNotNull()).select(*KEY)
    return qp.select(
        *KEY,
        F.row_number().over(w).cast("bigint").alias("rn"),
        F.coalesce(F.lag("event_time").over(w), first_prev).alias("prev_event_time"),
    )


def sample_gaps(intervals: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Intervals longer than ``gap_minutes`` after the first sample."""
    minutes = ((F.unix_millis("event_time") - F.unix_millis("prev_event_time")) / F.lit(E.MINUTE_MS)).cast("bigint")
    return (
        intervals.filter(F.col("rn") > 1)
        .filter(F.col("event_time") > F.col("prev_event_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes)))
        .select("sql_instance", "prev_event_time", "event_time", minutes.alias("gap_minutes"))
    )


def _wait_window():
    return Window.partitionBy("sql_instance", "wait_type").orderBy(
        F.col("event_time").asc(),
        F.col("waits").asc_nulls_first(),
        F.col("average_wait_time").asc_nulls_first(),
        F.col("max_wait_time").asc_nulls_first(),
    )


def wait_sequence(waits: DataFrame) -> DataFrame:
    """Each wait type's appearances per server numbered in time order."""
    return waits.filter(F.col("wait_type").isNotNull()).withColumn(
        "rn", F.row_number().over(_wait_window()).cast("bigint")
    )


def wait_deltas(waits: DataFrame) -> DataFrame:
    """Each appearance after the first, with the earlier appearance's levels
    and the increases (never negative)."""
    w = _wait_window()
    seq = waits.filter(F.col("wait_type").isNotNull()).select(
        *KEY,
        "wait_type",
        "average_wait_time",
        "max_wait_time",
        F.row_number().over(w).alias("rn"),
        F.lag("average_wait_time").over(w).alias("prev_avg"),
        F.lag("max_wait_time").over(w).alias("prev_max"),
    )
    return seq.filter(F.col("rn") > 1).select(
        *KEY,
        "wait_type",
        F.col("prev_avg").alias("average_wait_time"),
        E.positive_delta(F.col("average_wait_time"), F.col("prev_avg")).alias("average_wait_time_delta"),
        F.col("prev_max").alias("max_wait_time"),
        E.positive_delta(F.col("max_wait_time"), F.col("prev_max")).alias("max_wait_time_delta"),
    )


def scheduler_events(raw: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Scheduler monitor events kept whole, with their sample minute."""
    f = feed(raw, "scheduler_monitor", date_from, date_to)
    return f.select(
        "sql_instance", "raw_time", E.round_to_minute(F.col("raw_time")).alias("event_time"),
        F.col("event_data").alias("event_xml"),
    )


def assign_scheduler_events(intervals: DataFrame, events: DataFrame, floors: DataFrame | None = None) -> DataFrame:
    """Gives each scheduler event the sample whose interval holds its minute.

    The sample at ``event_time`` owns minutes ``t`` with
    ``prev_event_time <= t < event_time``.  ``floors`` optionally raises the
    lower bound of a server's intervals to its ``cutoff`` (used by
    incremental loads).  Intervals after a server's first are expanded into
    fixed time buckets and equi-joined with the events on
    ``(sql_instance, bucket)``, which spreads a busy server over many tasks;
    the first interval, which is open towards the past, is matched through
    the server's first sample instead of being expanded.
    """
    iv = intervals
    if floors is not None:
        iv = (
            iv.join(floors, "sql_instance", "left")
            .withColumn(
                "prev_event_time",
                F.when(F.col("cutoff").isNull(), F.col("prev_event_time")).otherwise(
                    F.greatest("prev_event_time", "cutoff")
                ),
            )
            .drop("cutoff")
        )
    ev = events.select(
        "sql_instance",
        F.col("event_time").alias("scheduler_time"),
        F.col("raw_time").alias("scheduler_raw_time"),
        "event_xml",
    )
    first = iv.filter(F.col("rn") == 1).select("sql_instance", F.col("event_time").alias("first_time"))
    # Events before a server's first sample all fall in its first interval and
    # share the bucket FIRST_INTERVAL; later events use their time bucket.
    keyed = ev.join(first, "sql_instance", "inner").select(
        "sql_instance",
        "scheduler_time",
        "scheduler_raw_time",
        "event_xml",
        F.when(F.col("scheduler_time") < F.col("first_time"), F.lit(FIRST_INTERVAL))
        .otherwise(E.time_bucket(F.col("scheduler_time"), SCHEDULER_BUCKET_MS))
        .alias("bucket"),
    )
    last_minute = F.col("event_time") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))
    later_buckets = F.explode(
        F.sequence(
            E.time_bucket(F.col("prev_event_time"), SCHEDULER_BUCKET_MS),
            E.time_bucket(last_minute, SCHEDULER_BUCKET_MS),
        )
    )
    buckets = iv.filter(F.col("prev_event_time") < F.col("event_time"))
    first_rows = buckets.filter(F.col("rn") == 1).select(
        "sql_instance", "event_time", "prev_event_time", F.lit(FIRST_INTERVAL).alias("bucket")
    )
    later_rows = buckets.filter(F.col("rn") > 1).select(
        "sql_instance", "event_time", "prev_event_time", later_buckets.alias("bucket")
    )
    matched = keyed.join(first_rows.unionByName(later_rows), ["sql_instance", "bucket"], "inner").filter(
        (F.col("scheduler_time") >= F.col("prev_event_time")) & (F.col("scheduler_time") < F.col("event_time"))
    )
    return matched.select("sql_instance", "event_time", "scheduler_time", "scheduler_raw_time", "event_xml")
