"""Declared schemas of the inputs, the diagnostics payload and the report.

Every schema is declared here and nothing is inferred: raw event rows are
read with ``RAW_EVENTS``, payload XML is parsed with ``diagnostics_event``
and the report is always projected to ``REPORT_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEALTH_SESSION = "system_health"
AVAILABILITY_SESSION = "AlwaysOn_health"
SESSIONS = (HEALTH_SESSION, AVAILABILITY_SESSION)

DIAGNOSTICS_EVENT_NAME = "sp_server_diagnostics_component_result"
SCHEDULER_MONITOR_EVENT_NAME = "scheduler_monitor_system_health_ring_buffer_recorded"

# The four payload elements that make up one diagnostics sample.
QUERY_PROCESSING = "queryProcessing"
SYSTEM = "system"
RESOURCE = "resource"
IO_SUBSYSTEM = "ioSubsystem"
COMPONENTS = (QUERY_PROCESSING, SYSTEM, RESOURCE, IO_SUBSYSTEM)

# Names of the two memory reports inside the resource component.
PROCESS_SYSTEM_COUNTS = "Process/System Counts"
MEMORY_MANAGER = "Memory Manager"

# The 26 memory counters pivoted into report columns, in report order.
MEMORY_COUNTERS = (
    "Available Physical Memory",
    "Available Virtual Memory",
    "Available Paging File",
    "Working Set",
    "Percent of Committed Memory in WS",
    "Page Faults",
    "System physical memory high",
    "System physical memory low",
    "Process physical memory low",
    "Process virtual memory low",
    "VM Reserved",
    "VM Committed",
    "Locked Pages Allocated",
    "Large Pages Allocated",
    "Emergency Memory",
    "Emergency Memory In Use",
    "Target Committed",
    "Current Committed",
    "Pages Allocated",
    "Pages Reserved",
    "Pages Free",
    "Pages In Use",
    "Page Alloc Potential",
    "NUMA Growth Phase",
    "Last OOM Factor",
    "Last OS Error",
)


def counter_column(description: str) -> str:
    """Report column of a memory counter: lower case, spaces as underscores."""
    return description.lower().replace(" ", "_")


MEMORY_COLUMNS = tuple(counter_column(name) for name in MEMORY_COUNTERS)

RAW_EVENTS = T.StructType(
    [
        T.StructField("sql_instance", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_offset", T.LongType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("event_data", T.StringType()),
    ]
)
RAW_COLUMNS = tuple(f.name for f in RAW_EVENTS.fields)

LOG_FILES = T.StructType(
    [
        T.StructField("sql_instance", T.StringType()),
        T.StructField("log_directory", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("is_file", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sql_instance", T.StringType()),
        T.StructField("system_health_file", T.StringType()),
        T.StructField("always_on_file", T.StringType()),
        T.StructField("date_from", T.TimestampType()),
        T.StructField("date_to", T.TimestampType()),
        T.StructField("include_xml", T.BooleanType()),
        T.StructField("store_in_history", T.BooleanType()),
        T.StructField("retention_days", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _attrs(*names: str) -> list[T.StructField]:
    # from_xml exposes attributes with a leading underscore; every attribute
    # is read as text and converted afterwards, so one bad value cannot null
    # its siblings.
    return [_s("_" + n) for n in names]


WAIT = T.StructType(_attrs("waitType", "waits", "averageWaitTime", "maxWaitTime"))
REQUEST = T.StructType(
    _attrs("sessionId", "requestId", "command", "taskAddress", "cpuUtilization", "cpuTimeMs")
)
ENTRY = T.StructType(_attrs("description", "value"))
MEMORY_REPORT = T.StructType(_attrs("name") + [T.StructField("entry", T.ArrayType(ENTRY))])
PENDING_REQUEST = T.StructType(
    _attrs("duration", "filePath", "system_health_session_filePath", "offset", "handle")
)

QUERY_PROCESSING_PAYLOAD = T.StructType(
    _attrs("maxWorkers", "workersCreated", "workersIdle", "pendingTasks")
    + [
        T.StructField(
            "topWaits",
            T.StructType(
                [
                    T.StructField(
                        "nonPreemptive",
                        T.StructType(
                            [
                                T.StructField(
                                    "byDuration",
                                    T.StructType([T.StructField("wait", T.ArrayType(WAIT))]),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "cpuIntensiveRequests",
            T.StructType([T.StructField("request", T.ArrayType(REQUEST))]),
        ),
    ]
)
SYSTEM_PAYLOAD = T.StructType(
    _attrs(
        "systemCpuUtilization", "sqlCpuUtilization", "pageFaults", "BadPagesDetected", "BadPagesFixed"
    )
)
RESOURCE_PAYLOAD = T.StructType(
    _attrs("outOfMemoryExceptions", "processOutOfMemoryPeriod")
    + [T.StructField("memoryReport", T.ArrayType(MEMORY_REPORT))]
)
IO_SUBSYSTEM_PAYLOAD = T.StructType(
    _attrs("ioLatchTimeouts", "intervalLongIos", "totalLongIos")
    + [
        T.StructField(
            "longestPendingRequests",
            T.StructType([T.StructField("pendingRequest", T.ArrayType(PENDING_REQUEST))]),
        )
    ]
)

PAYLOADS = {
    QUERY_PROCESSING: QUERY_PROCESSING_PAYLOAD,
    SYSTEM: SYSTEM_PAYLOAD,
    RESOURCE: RESOURCE_PAYLOAD,
    IO_SUBSYSTEM: IO_SUBSYSTEM_PAYLOAD,
}

CORRUPT_RECORD = "_corrupt_record"


def diagnostics_event(components=COMPONENTS) -> T.StructType:
    """A diagnostics event: the data children with the payloads of these components."""
    value = T.StructType([T.StructField(c, PAYLOADS[c]) for c in components])
    data = T.StructType([_s("_name"), T.StructField("value", value)])
    return T.StructType([T.StructField("data", T.ArrayType(data)), _s(CORRUPT_RECORD)])


# Any other event: named fields with a value and often a readable text.
_FIELD = T.StructType([_s("_name"), _s("text"), _s("value")])
EVENT_FIELDS = T.StructType([T.StructField("data", T.ArrayType(_FIELD)), T.StructField("action", T.ArrayType(_FIELD))])


def _process(*fields: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("process", T.StructType(list(fields)))])


BLOCKED_PROCESS_REPORT = T.StructType(
    [
        T.StructField("blocked-process", _process(*_attrs("spid", "waittime"))),
        T.StructField("blocking-process", _process(*_attrs("spid"), _s("inputbuf"))),
    ]
)

# Smallest schema that still makes the parser read the whole document, used
# to check that an event body is well-formed.
WELL_FORMED_EVENT = T.StructType([_s("_name"), _s(CORRUPT_RECORD)])

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "ignoreSurroundingSpaces": "false",
}

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()

REPORT_FIELDS = (
    [("sql_instance", _S), ("event_time", _TS)]
    + [(c, _L) for c in ("max_workers", "pending_tasks", "workers_created", "workers_idle")]
    + [("sql_cpu_utilization", _L), ("os_cpu_utilization", _L), ("scheduler_monitor_events", _S)]
    + [("bad_pages_detected", _I), ("bad_pages_fixed", _I)]
    + [(c, _L) for c in ("out_of_memory_exceptions", "process_out_of_memory_period")]
    + [(c, _L) for c in ("io_latch_timeouts", "interval_long_ios", "total_long_ios")]
    + [(c, _L) for c in MEMORY_COLUMNS]
    + [
        ("long_pending_requests_count", _I),
        ("long_pending_requests_total_duration", _L),
        ("long_pending_requests", _S),
    ]
    + [
        (c, _L)
        for c in ("average_wait_time", "average_wait_time_delta", "max_wait_time", "max_wait_time_delta")
    ]
    + [("top_waits_list", _S)]
    + [
        ("intensive_queries_count", _I),
        ("intensive_queries_total_cpu_utilisation", _L),
        ("intensive_queries_total_cpu_ms", _L),
    ]
    + [("cpu_intensive_requests_list", _S), ("pending_tasks_list", _S)]
    + [("blocking_tasks_list", _I), ("blocked_process_report", _S), ("event_hour", _I)]
)
REPORT_COLUMNS = tuple(name for name, _ in REPORT_FIELDS)
REPORT = T.StructType([T.StructField(n, t) for n, t in REPORT_FIELDS])

# Columns present only when the report includes XML.
XML_COLUMNS = (
    "scheduler_monitor_events",
    "long_pending_requests",
    "top_waits_list",
    "cpu_intensive_requests_list",
    "pending_tasks_list",
    "blocked_process_report",
)
COMPACT_COLUMNS = tuple(c for c in REPORT_COLUMNS if c not in XML_COLUMNS)

# Summary columns that read 0 instead of NULL when a sample has no details.
ZERO_FILLED_COLUMNS = (
    "long_pending_requests_count",
    "long_pending_requests_total_duration",
    "average_wait_time",
    "average_wait_time_delta",
    "max_wait_time",
    "max_wait_time_delta",
    "intensive_queries_count",
    "intensive_queries_total_cpu_utilisation",
    "intensive_queries_total_cpu_ms",
    "blocking_tasks_list",
)

HISTORY = T.StructType(REPORT.fields + [T.StructField("event_date", T.DateType())])
HISTORY_COLUMNS = tuple(f.name for f in HISTORY.fields)
