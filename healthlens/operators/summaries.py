"""Per-sample summaries.

Summaries of lists that live on one sample row (blocking reports, CPU
requests, pending I/O, memory counters) are array expressions on that row and
need no shuffle.  Wait summaries and scheduler documents come from other
row sets and are aggregated by sample key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators import extract as X

KEY = ["sql_instance", "event_time"]


def blocking_count(samples: DataFrame) -> Column:
    return F.size(X.blocked_reports(samples)).cast("int")


def blocking_summary(samples: DataFrame) -> DataFrame:
    qp = samples.filter(F.col("query_processing").isNotNull())
    return qp.select(*KEY, blocking_count(qp).alias("blocking_tasks_list"))


def _requests() -> Column:
    return F.coalesce(X._p("query_processing", "cpuIntensiveRequests", "request"), F.array())


def _pending() -> Column:
    return F.coalesce(X._p("io_subsystem", "longestPendingRequests", "pendingRequest"), F.array())


def cpu_summary_columns() -> list[Column]:
    reqs = _requests()
    return [
        F.size(reqs).cast("int").alias("intensive_queries_count"),
        E.sum_non_null(F.transform(reqs, lambda r: E.parse_long(r["_cpuUtilization"]))).alias(
            "intensive_queries_total_cpu_utilisation"
        ),
        E.sum_non_null(F.transform(reqs, lambda r: E.parse_long(r["_cpuTimeMs"]))).alias(
            "intensive_queries_total_cpu_ms"
        ),
    ]


def cpu_summary(samples: DataFrame) -> DataFrame:
    """Count and totals of each sample's CPU-intensive requests."""
    qp = samples.filter(F.col("query_processing").isNotNull())
    return qp.select(*KEY, *cpu_summary_columns()).filter(F.col("intensive_queries_count") > 0)


def pending_io_summary_columns() -> list[Column]:
    reqs = _pending()
    return [
        F.size(reqs).cast("int").alias("long_pending_requests_count"),
        E.sum_non_null(F.transform(reqs, lambda r: E.parse_long(r["_duration"]))).alias(
            "long_pending_requests_total_duration"
        ),
    ]


def pending_io_summary(samples: DataFrame) -> DataFrame:
    io = samples.filter(F.col("io_subsystem").isNotNull())
    return io.select(*KEY, *pending_io_summary_columns()).filter(F.col("long_pending_requests_count") > 0)


def with_memory(samples: DataFrame) -> DataFrame:
    """Adds ``memory``, the entries of both memory reports with their lower-case
    descriptions, a larger value before a smaller one of the same description."""
    entries = F.concat(X.memory_entries(S.PROCESS_SYSTEM_COUNTS), X.memory_entries(S.MEMORY_MANAGER))
    known = F.transform(
        entries, lambda e: F.struct(F.lower(e["_description"]).alias("name"), E.parse_long(e["_value"]).alias("value"))
    )
    return samples.withColumn("memory", F.sort_array(known, asc=False))


def memory_pivot_columns() -> list[Column]:
    """The 26 counters as columns, from the ``memory`` of `with_memory`: the largest
    value among entries of either report whose description matches the name ignoring case."""
    names, values = F.col("memory")["name"], F.col("memory")["value"]
    return [
        F.get(values, (F.array_position(names, F.lit(name.lower())) - 1).cast("int")).alias(column)
        for name, column in zip(S.MEMORY_COUNTERS, S.MEMORY_COLUMNS)
    ]


def memory_pivot(samples: DataFrame) -> DataFrame:
    res = with_memory(samples.filter(F.col("resource").isNotNull()))
    return res.filter(F.size("memory") > 0).select(*KEY, *memory_pivot_columns())


def wait_summary(deltas: DataFrame) -> DataFrame:
    """Integer means of the earlier levels and of the increases, and maxima."""
    return deltas.groupBy(*KEY).agg(
        E.integer_average("average_wait_time").alias("average_wait_time"),
        E.integer_average("average_wait_time_delta").alias("average_wait_time_delta"),
        F.max("max_wait_time").alias("max_wait_time"),
        F.max("max_wait_time_delta").alias("max_wait_time_delta"),
    )


def _ordered(item, distinct_events: bool):
    items = F.sort_array(F.collect_list(item))
    return F.array_distinct(items) if distinct_events else items


# Bucket of the first aggregation level when concatenating scheduler events.
_DOCUMENT_BUCKET_MS = 60 * E.MINUTE_MS


def scheduler_events_xml(assigned: DataFrame, distinct_events: bool = False) -> DataFrame:
    """One XML document per sample from its assigned scheduler events, in
    order of minute, raw time and text.

    Events are first concatenated per sample and hour, then the hourly parts
    are joined in order, so no single sort holds all of a long interval.
    With ``distinct_events`` an event exported more than once (same time and
    text) appears once.
    """
    wrapped = F.concat(F.lit("<event_data>"), F.col("event_xml"), F.lit("</event_data>"))
    parts = (
        assigned.withColumn("bucket", E.time_bucket(F.col("scheduler_time"), _DOCUMENT_BUCKET_MS))
        .groupBy(*KEY, "bucket")
        .agg(
            F.array_join(
                F.transform(
                    _ordered(F.struct("scheduler_time", "scheduler_raw_time", "event_xml", wrapped.alias("w")), distinct_events),
                    lambda s: s["w"],
                ),
                "",
            ).alias("part")
        )
    )
    return parts.groupBy(*KEY).agg(
        F.concat(
            F.lit("<scheduler_monitor_events>"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("bucket", "part"))), lambda s: s["part"]), ""),
            F.lit("</scheduler_monitor_events>"),
        ).alias("scheduler_monitor_events")
    )
