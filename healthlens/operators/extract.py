"""Flattening the diagnostics XML into per-sample metric and detail tables.

Each diagnostics event carries one component of a sample.  The payload is
parsed exactly once, with a narrow declared schema, and the events are then
grouped by ``(sql_instance, event_time)``: per component the earliest valid
event wins (earliest raw_time, then smallest text).  That single grouping
replaces separate per-component tables and the joins between them, and
yields one *sample row* holding the four kept components side by side.  All
metric, detail and fragment tables below are projections of that row.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators.feeds import keep_well_formed, filter_event_name, time_filter_before_parse
from healthlens.sources.events import NO_TAGS, xml_is_valid

KEY = ["sql_instance", "event_time"]

# The payload element: first element inside <value> of the first
# <data name="data"> child.  The pattern finds it in events of the usual form.
_COMPONENT_NAME = (
    r'(?s)<data\s(?:[^>]*\s)?name\s*=\s*"data"[^>]*(?<!/)>(?:(?!</data>).)*?<value(?:\s[^>]*)?(?<!/)>\s*<([A-Za-z_][\w.:-]*)'
)

# The same in two steps for other events: the start of the first such child, and
# what follows it.
_FIRST_DATA = r"""<data\s(?:[^>]*\s)?name\s*=\s*(?:"data"|'data')[^>]*?(?=/?>)"""
_PAYLOAD_AFTER = r"^>(?:[^<]++|<(?!/data\s*>|value[\s/>]))*+<value(?:\s[^>]*)?(?<!/)>\s*<([A-Za-z_][\w.:-]*)"

COMPONENT_COLUMNS = {
    S.QUERY_PROCESSING: "query_processing",
    S.SYSTEM: "system",
    S.RESOURCE: "resource",
    S.IO_SUBSYSTEM: "io_subsystem",
}


def payload_name(event_data: Column) -> Column:
    """Name of the payload element, or an empty text or NULL without one.

    In events with comments, other quotes or more than one payload, the first data
    child is looked for before its payload.
    """
    once = F.substring_index(event_data, '"data"', 2) == event_data
    unusual = event_data.contains("<!") | event_data.contains("'data'") | ~once
    after = F.get(F.split(F.regexp_replace(event_data, NO_TAGS, ""), _FIRST_DATA, 2), F.lit(1))
    return F.when(unusual, F.regexp_extract(after, _PAYLOAD_AFTER, 1)).otherwise(F.regexp_extract(event_data, _COMPONENT_NAME, 1))


def component_name(event_data: Column) -> Column:
    """Name of the payload element when it is one of the four components
    (case-sensitive), else NULL."""
    name = payload_name(event_data)
    return F.when(name.isin(*S.COMPONENTS), name)


def _names(field_type) -> set[str]:
    """Element and attribute names of a declared payload."""
    if isinstance(field_type, T.ArrayType):
        return _names(field_type.elementType)
    if not isinstance(field_type, T.StructType):
        return set()
    return {f.name.lstrip("_") for f in field_type}.union(*[_names(f.dataType) for f in field_type])


def _any_of(names) -> str:
    """A pattern for the names, grouped by first letter so that most texts fail it at once."""
    groups = groupby(sorted(names), key=lambda n: n[0])
    return "|".join(f"{first}(?:{'|'.join(n[1:] for n in group)})" for first, group in groups)


def exact_names_only(event_data: Column, components=S.COMPONENTS) -> Column:
    """The text to parse, with names that differ from a declared one in case alone
    set apart: unless the session is case-sensitive, the parser takes them for it.

    Attribute names are looked for from tag to tag and over whole quoted values, so
    that a value that reads like an attribute stays as it is.
    """
    names = _names(S.diagnostics_event(components))
    other_case = rf"(?!(?:{_any_of(names)})[\s=/>])(?i:{_any_of({n.lower() for n in names})})"
    element = rf"(?<=<|</)(?={other_case}[\s/>])"
    quoted = r"""\s*=\s*(?:"[^"]*"|'[^']*')"""
    name = r"""[^\s=<>"'/]+"""
    attribute = rf"(?:<{name}|\G(?!\A){name}{quoted})(?:\s+(?!{other_case}\s*=){name}{quoted})*+\s+(?={other_case}\s*=)"
    may_differ = rf"</?{other_case}[\s/>]|\s{other_case}\s*=\s*[\"']"
    renamed = F.regexp_replace(F.regexp_replace(event_data, attribute, "$0other-"), element, "other-")
    return F.when(event_data.rlike(may_differ), renamed).otherwise(event_data)


def diagnostics_in_range(raw: DataFrame, date_from=None, date_to=None) -> DataFrame:
    lo = E.to_utc(date_from, E.OPEN_FROM)
    hi = E.to_utc(date_to, E.OPEN_TO)
    selected = filter_event_name(raw, S.HEALTH_SESSION, S.DIAGNOSTICS_EVENT_NAME)
    return time_filter_before_parse(selected, lo, hi)


def diagnostics_components(raw: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Valid diagnostics events with their text and the component each carries."""
    timed = diagnostics_in_range(raw, date_from, date_to)
    return keep_well_formed(timed).select(
        "sql_instance", "raw_time", "event_time", component_name(F.col("event_data")).alias("component"),
        "event_data",
    )


def parse_diagnostics(raw: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Valid diagnostics events with the component each carries."""
    return diagnostics_components(raw, date_from, date_to).drop("event_data")


def parsed_events(raw: DataFrame, date_from=None, date_to=None, components=S.COMPONENTS) -> DataFrame:
    """Diagnostics events of the components with their parsed document ``p``.

    Events are dealt out by sample before they are parsed.  So their texts are
    shuffled once and parsed documents never, and the parse, which takes most of
    the time, is spread evenly however few files the events come from.
    """
    dealt = (
        diagnostics_in_range(raw, date_from, date_to)
        .select(*KEY, "file_name", "raw_time", "event_data", payload_name(F.col("event_data")).alias("component"))
        .filter(F.col("component").isin(*components))
        .repartition(*KEY)
    )
    text = F.col("event_data")
    if raw.sparkSession.conf.get("spark.sql.caseSensitive") != "true":
        text = exact_names_only(text, components)
    return dealt.withColumn("p", F.from_xml(text, S.diagnostics_event(components), S.XML_OPTIONS))


def payload_of(component: str) -> Column:
    """The component's payload in the parsed document ``p``."""
    data = F.try_element_at(F.filter(F.col("p.data"), lambda d: d["_name"] == F.lit("data")), F.lit(1))
    return data["value"][component]


def sample_rows(raw: DataFrame, date_from=None, date_to=None, components=S.COMPONENTS) -> DataFrame:
    """One row per ``(sql_instance, event_time)`` that has any kept component.

    Columns ``query_processing``, ``system``, ``resource`` and
    ``io_subsystem`` are each NULL or ``struct(raw_time, event_data,
    payload)`` of the kept event.  A job that needs only some ``components``
    names them: events of the others are then neither parsed nor shuffled, and
    their columns are left out.
    """
    return kept_components(parsed_events(raw, date_from, date_to, components), components)


def kept_components(parsed: DataFrame, components=S.COMPONENTS, keys=KEY) -> DataFrame:
    """The kept event of each component side by side, one row per ``keys``.

    Invalid XML sorts after every valid event of its group, so a group whose
    best event is invalid has no valid one and is dropped after the grouping;
    the check is therefore evaluated once.
    """
    bad = ~xml_is_valid(F.col("p"), F.col("event_data"))
    aggs = []
    columns = {name: COMPONENT_COLUMNS[name] for name in components}
    for name, column in columns.items():
        candidate = F.struct(
            bad.alias("bad"),
            F.col("raw_time").alias("raw_time"),
            F.col("event_data").alias("event_data"),
            payload_of(name).alias("payload"),
        )
        aggs.append(F.min(F.when(F.col("component") == F.lit(name), candidate)).alias(column))
    grouped = parsed.groupBy(*keys).agg(*aggs)
    kept = [
        F.when(~F.col(c)["bad"], F.struct(F.col(c)["raw_time"], F.col(c)["event_data"], F.col(c)["payload"])).alias(c)
        for c in columns.values()
    ]
    out = grouped.select(*keys, *kept)
    any_kept = None
    for c in columns.values():
        any_kept = F.col(c).isNotNull() if any_kept is None else any_kept | F.col(c).isNotNull()
    return out.filter(any_kept)


def _p(component: str, *path: str) -> Column:
    c = F.col(f"{component}.payload")
    for part in path:
        c = c[part]
    return c


def query_processing_metrics(samples: DataFrame) -> DataFrame:
    qp = "query_processing"
    return samples.filter(F.col(qp).isNotNull()).select(
        *KEY,
        E.parse_long(_p(qp, "_maxWorkers")).alias("max_workers"),
        E.parse_long(_p(qp, "_workersCreated")).alias("workers_created"),
        E.parse_long(_p(qp, "_workersIdle")).alias("workers_idle"),
        E.parse_long(_p(qp, "_pendingTasks")).alias("pending_tasks"),
    )


def system_metrics(samples: DataFrame) -> DataFrame:
    s = "system"
    sql_cpu = E.parse_long(_p(s, "_sqlCpuUtilization"))
    system_cpu = E.parse_long(_p(s, "_systemCpuUtilization"))
    return samples.filter(F.col(s).isNotNull()).select(
        *KEY,
        sql_cpu.alias("sql_cpu_utilization"),
        (system_cpu - sql_cpu).alias("os_cpu_utilization"),
        E.parse_int(_p(s, "_pageFaults")).alias("page_faults"),
        E.parse_int(_p(s, "_BadPagesDetected")).alias("bad_pages_detected"),
        E.parse_int(_p(s, "_BadPagesFixed")).alias("bad_pages_fixed"),
    )


def resource_metrics(samples: DataFrame) -> DataFrame:
    r = "resource"
    return samples.filter(F.col(r).isNotNull()).select(
        *KEY,
        E.parse_long(_p(r, "_outOfMemoryExceptions")).alias("out_of_memory_exceptions"),
        E.parse_long(_p(r, "_processOutOfMemoryPeriod")).alias("process_out_of_memory_period"),
    )


def io_metrics(samples: DataFrame) -> DataFrame:
    io = "io_subsystem"
    return samples.filter(F.col(io).isNotNull()).select(
        *KEY,
        E.parse_long(_p(io, "_ioLatchTimeouts")).alias("io_latch_timeouts"),
        E.parse_long(_p(io, "_intervalLongIos")).alias("interval_long_ios"),
        E.parse_long(_p(io, "_totalLongIos")).alias("total_long_ios"),
    )


def memory_entries(report_name: str) -> Column:
    """Entries of the resource component's memory reports with that exact name."""
    reports = F.filter(_p("resource", "memoryReport"), lambda m: m["_name"] == F.lit(report_name))
    return F.flatten(F.transform(reports, lambda m: F.coalesce(m["entry"], F.array())))


def _counters(samples: DataFrame, report_name: str) -> DataFrame:
    entries = samples.filter(F.col("resource").isNotNull()).select(
        *KEY, F.explode(memory_entries(report_name)).alias("e")
    )
    return entries.select(
        *KEY,
        F.col("e._description").alias("description"),
        E.parse_long(F.col("e._value")).alias("value"),
    )


def memory_process_counters(samples: DataFrame) -> DataFrame:
    return _counters(samples, S.PROCESS_SYSTEM_COUNTS)


def memory_manager_counters(samples: DataFrame) -> DataFrame:
    return _counters(samples, S.MEMORY_MANAGER)


def memory_counters(samples: DataFrame) -> DataFrame:
    """Both reports' counters, duplicates kept, tagged with the report."""
    return memory_process_counters(samples).withColumn("report", F.lit(S.PROCESS_SYSTEM_COUNTS)).unionByName(
        memory_manager_counters(samples).withColumn("report", F.lit(S.MEMORY_MANAGER))
    ).select(*KEY, "report", "description", "value")


def pending_io_requests(samples: DataFrame) -> DataFrame:
    io = "io_subsystem"
    reqs = samples.filter(F.col(io).isNotNull()).select(
        *KEY, F.explode(_p(io, "longestPendingRequests", "pendingRequest")).alias("r")
    )
    return reqs.select(
        *KEY,
        E.parse_long(F.col("r._duration")).alias("duration"),
        F.coalesce(F.col("r._filePath"), F.col("r._system_health_session_filePath")).alias("file_path"),
        E.parse_long(F.col("r._offset")).alias("offset"),
        F.col("r._handle").alias("handle"),
    )


def wait_details(samples: DataFrame) -> DataFrame:
    """Top waits by duration, non-preemptive branch only."""
    qp = "query_processing"
    waits = samples.filter(F.col(qp).isNotNull()).select(
        *KEY, F.explode(_p(qp, "topWaits", "nonPreemptive", "byDuration", "wait")).alias("w")
    )
    return waits.select(
        *KEY,
        F.col("w._waitType").alias("wait_type"),
        E.parse_long(F.col("w._waits")).alias("waits"),
        E.parse_long(F.col("w._averageWaitTime")).alias("average_wait_time"),
        E.parse_long(F.col("w._maxWaitTime")).alias("max_wait_time"),
        F.lit("nonPreemptive byDuration").alias("top_waits_group"),
    )


def cpu_requests(samples: DataFrame) -> DataFrame:
    qp = "query_processing"
    reqs = samples.filter(F.col(qp).isNotNull()).select(
        *KEY, F.explode(_p(qp, "cpuIntensiveRequests", "request")).alias("r")
    )
    return reqs.select(
        *KEY,
        E.parse_int(F.col("r._sessionId")).alias("session_id"),
        E.parse_int(F.col("r._requestId")).alias("request_id"),
        F.col("r._command").alias("command"),
        F.col("r._taskAddress").alias("task_address"),
        E.parse_long(F.col("r._cpuUtilization")).alias("cpu_utilization"),
        E.parse_long(F.col("r._cpuTimeMs")).alias("cpu_time_ms"),
    )


# XML fragments kept whole for drill-down: report column -> (component, tag).
FRAGMENTS = {
    "long_pending_requests": ("io_subsystem", "longestPendingRequests"),
    "top_waits_list": ("query_processing", "topWaits"),
    "cpu_intensive_requests_list": ("query_processing", "cpuIntensiveRequests"),
    "pending_tasks_list": ("query_processing", "pendingTasks"),
    "blocked_process_report": ("query_processing", "blockingTasks"),
}


def fragment(column: str) -> Column:
    component, tag = FRAGMENTS[column]
    return E.xml_fragment(F.col(f"{component}.event_data"), tag)


def fragment_table(samples: DataFrame, column: str) -> DataFrame:
    component, _ = FRAGMENTS[column]
    return (
        samples.filter(F.col(component).isNotNull())
        .select(*KEY, fragment(column).alias(column))
        .filter(F.col(column).isNotNull())
    )


def blocked_reports(samples: DataFrame) -> Column:
    """The blocked-process-report children of the blockingTasks element."""
    return F.coalesce(
        E.xml_fragments(fragment("blocked_process_report"), "blocked-process-report"), F.array().cast("array<string>")
    )


def blocked_process_reports(samples: DataFrame) -> DataFrame:
    qp = samples.filter(F.col("query_processing").isNotNull())
    return qp.select(*KEY, F.posexplode(blocked_reports(qp)).alias("pos", "report_xml")).select(
        *KEY, (F.col("pos") + 1).cast("int").alias("position"), "report_xml"
    )
