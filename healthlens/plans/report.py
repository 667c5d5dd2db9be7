"""The per-sample health report.

One lazy plan: the diagnostics are parsed once and grouped into sample rows
(one shuffle on the sample key); metrics, memory counters and list summaries
are expressions on those rows; wait increases come from a window per server
and wait type; scheduler documents from an interval join.  Samples lacking a
component are dropped only at the end, so they still act as predecessors in
the wait and interval computations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators import extract as X
from healthlens.operators import summaries as A
from healthlens.operators import timeseries as W
from healthlens.session import checkpointed

KEY = ["sql_instance", "event_time"]
_ALL = list(X.COMPONENT_COLUMNS.values())


def complete_samples(samples: DataFrame) -> DataFrame:
    cond = None
    for c in _ALL:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return samples.filter(cond)


def align_components(samples: DataFrame) -> DataFrame:
    """Sample minutes that have all four components, with each one's raw time."""
    return complete_samples(samples).select(
        *KEY,
        F.col("query_processing.raw_time").alias("query_processing_time"),
        F.col("system.raw_time").alias("system_time"),
        F.col("resource.raw_time").alias("resource_time"),
        F.col("io_subsystem.raw_time").alias("io_subsystem_time"),
    )


def attach_xml_fragments(samples: DataFrame) -> DataFrame:
    return complete_samples(samples).select(*KEY, *[X.fragment(c).alias(c) for c in X.FRAGMENTS])


def _sample_columns(samples: DataFrame, include_xml: bool) -> DataFrame:
    """Every report column that comes from the sample row itself."""
    qp, sy, rs, io = "query_processing", "system", "resource", "io_subsystem"
    sql_cpu = E.parse_long(X._p(sy, "_sqlCpuUtilization"))
    cols = [
        *KEY,
        E.parse_long(X._p(qp, "_maxWorkers")).alias("max_workers"),
        E.parse_long(X._p(qp, "_pendingTasks")).alias("pending_tasks"),
        E.parse_long(X._p(qp, "_workersCreated")).alias("workers_created"),
        E.parse_long(X._p(qp, "_workersIdle")).alias("workers_idle"),
        sql_cpu.alias("sql_cpu_utilization"),
        (E.parse_long(X._p(sy, "_systemCpuUtilization")) - sql_cpu).alias("os_cpu_utilization"),
        E.parse_int(X._p(sy, "_BadPagesDetected")).alias("bad_pages_detected"),
        E.parse_int(X._p(sy, "_BadPagesFixed")).alias("bad_pages_fixed"),
        E.parse_long(X._p(rs, "_outOfMemoryExceptions")).alias("out_of_memory_exceptions"),
        E.parse_long(X._p(rs, "_processOutOfMemoryPeriod")).alias("process_out_of_memory_period"),
        E.parse_long(X._p(io, "_ioLatchTimeouts")).alias("io_latch_timeouts"),
        E.parse_long(X._p(io, "_intervalLongIos")).alias("interval_long_ios"),
        E.parse_long(X._p(io, "_totalLongIos")).alias("total_long_ios"),
        *A.memory_pivot_columns(),
        *A.pending_io_summary_columns(),
        *A.cpu_summary_columns(),
        A.blocking_count(samples).alias("blocking_tasks_list"),
    ]
    if include_xml:
        cols += [X.fragment(c).alias(c) for c in X.FRAGMENTS]
    return A.with_memory(complete_samples(samples)).select(*cols)


def _finish(report: DataFrame, include_xml: bool, keep_xml_columns: bool) -> DataFrame:
    out = []
    for name, dtype in S.REPORT_FIELDS:
        if name == "event_hour":
            c = E.hour_of(F.col("event_time"))
        elif name in S.XML_COLUMNS:
            if not keep_xml_columns:
                continue
            c = F.col(name) if include_xml else F.lit(None)
        elif name in S.ZERO_FILLED_COLUMNS:
            c = E.zero_fill(F.col(name))
        else:
            c = F.col(name)
        out.append(c.cast(dtype).alias(name))
    return report.select(*out)


def report_from_samples(
    samples: DataFrame,
    scheduler: DataFrame | None,
    date_from=None,
    include_xml: bool = True,
    keep_xml_columns: bool = True,
    floors: DataFrame | None = None,
    extra_waits: DataFrame | None = None,
) -> DataFrame:
    """The report over prepared sample rows and scheduler events.

    ``floors`` (sql_instance, cutoff) raises the first interval bound of each
    server for incremental loads; ``extra_waits`` adds earlier wait
    appearances that the input no longer holds.
    """
    base = _sample_columns(samples, include_xml)
    waits = X.wait_details(samples)
    if extra_waits is not None:
        waits = waits.unionByName(extra_waits)
    summary = A.wait_summary(W.wait_deltas(waits))
    report = base.join(summary, KEY, "left")
    if include_xml:
        intervals = W.sample_intervals(samples, date_from)
        # Exported copies of one scheduler event must not change the report.
        docs = A.scheduler_events_xml(W.assign_scheduler_events(intervals, scheduler, floors), distinct_events=True)
        report = report.join(docs, KEY, "left")
    return _finish(report, include_xml, keep_xml_columns)


def health_report(raw: DataFrame, date_from=None, date_to=None, include_xml: bool = True) -> DataFrame:
    """The 58-column report, one row per complete sample."""
    samples = checkpointed(X.sample_rows(raw, date_from, date_to))
    scheduler = W.scheduler_events(raw, date_from, date_to) if include_xml else None
    return report_from_samples(samples, scheduler, date_from, include_xml=include_xml)


def health_report_compact(raw: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """The report without its six XML columns (52 columns)."""
    samples = checkpointed(X.sample_rows(raw, date_from, date_to))
    return report_from_samples(samples, None, date_from, include_xml=False, keep_xml_columns=False)


def report_ordered(report: DataFrame) -> DataFrame:
    """The report sorted by time, then server."""
    return report.orderBy(F.col("event_time").asc(), F.col("sql_instance").asc())
