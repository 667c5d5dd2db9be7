"""Builders of made-up diagnostics events for the tests.

All server names, values and statements produced here are invented.
"""

from __future__ import annotations

from healthlens import schemas as S

RAW_COLS = list(S.RAW_COLUMNS)


def event(name: str, ts: str, payload: str, extra: str = "") -> str:
    return (
        f'<event name="{name}" package="sqlserver" timestamp="{ts}">{extra}'
        f'<data name="data"><type name="xml" package="package0"></type><value>{payload}</value></data></event>'
    )


def diag(ts: str, payload: str, extra: str = "") -> str:
    return event(S.DIAGNOSTICS_EVENT_NAME, ts, payload, extra)


def waits_xml(waits) -> str:
    body = "".join(
        f'<wait waitType="{t}" waits="1" averageWaitTime="{a}" maxWaitTime="{m}"/>' for t, a, m in waits
    )
    return f"<topWaits><nonPreemptive><byDuration>{body}</byDuration></nonPreemptive></topWaits>"


def query_processing(waits=(), requests="", blocking="", attrs='maxWorkers="512" workersCreated="60" workersIdle="20" pendingTasks="3"'):
    return f"<queryProcessing {attrs}>{waits_xml(waits)}{requests}<pendingTasks/>{blocking}</queryProcessing>"


SYSTEM = '<system systemCpuUtilization="55" sqlCpuUtilization="40" pageFaults="7" BadPagesDetected="1" BadPagesFixed="0"/>'
RESOURCE = (
    '<resource outOfMemoryExceptions="0" processOutOfMemoryPeriod="0">'
    '<memoryReport name="Process/System Counts"><entry description="Working Set" value="8000000000"/>'
    '<entry description="Page Faults" value="1234"/></memoryReport>'
    '<memoryReport name="Memory Manager"><entry description="Pages Free" value="64"/></memoryReport></resource>'
)
IO = (
    '<ioSubsystem ioLatchTimeouts="0" intervalLongIos="1" totalLongIos="6"><longestPendingRequests>'
    '<pendingRequest duration="250" filePath="data/a.dat" offset="8192" handle="0x10"/>'
    "</longestPendingRequests></ioSubsystem>"
)


def sample(server: str, ts: str, waits=(), with_resource: bool = True, **qp):
    """Raw rows of one sample: the four component events at one time."""
    payloads = [query_processing(waits, **qp), SYSTEM, IO] + ([RESOURCE] if with_resource else [])
    return [raw_row(server, diag(ts, p)) for p in payloads]


def raw_row(server: str, event_data: str, name: str = S.DIAGNOSTICS_EVENT_NAME, session: str = S.HEALTH_SESSION,
            file_name: str = "system_health_0_100000000000000001.xel"):
    return (server, session, file_name, 0, name, event_data)


def scheduler(server: str, ts: str, n: int):
    return raw_row(
        server,
        event(S.SCHEDULER_MONITOR_EVENT_NAME, ts, f'<marker n="{n}"/>'),
        name=S.SCHEDULER_MONITOR_EVENT_NAME,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, S.RAW_EVENTS)
