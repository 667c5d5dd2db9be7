import datetime as dt

from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.plans import report as R

from events_xml import frame, query_processing, raw_row, diag, sample, scheduler, SYSTEM, RESOURCE, IO

SERVER = "test-sql-01"  # made-up server name


def _series(spark):
    rows = []
    rows += sample(SERVER, "2024-01-01T10:00:10.000Z", [("X", 10, 100), ("Y", 5, 50)])
    rows += sample(SERVER, "2024-01-01T10:05:29.999Z", [("X", 13, 120), ("Y", 2, 50), ("Z", 7, 70)])
    rows += sample(SERVER, "2024-01-01T10:10:29.998Z", [("X", 13, 110)])
    rows += sample(SERVER, "2024-01-01T10:15:00.000Z", [], with_resource=False)
    rows += sample(SERVER, "2024-01-01T10:20:00.000Z", [("Y", 9, 80), ("Z", 8, 75)])
    for n, ts in enumerate(["09:58:00", "10:00:20", "10:05:40", "10:12:00", "10:15:10", "10:19:45"]):
        rows.append(scheduler(SERVER, f"2024-01-01T{ts}.000Z", n))
    return frame(spark, rows)


def test_golden_waits_and_rows(spark):
    rep = R.health_report(_series(spark)).orderBy("event_time").collect()
    assert [r["event_time"].strftime("%H:%M") for r in rep] == ["10:00", "10:06", "10:10", "10:20"]
    waits = [(r["average_wait_time"], r["average_wait_time_delta"], r["max_wait_time"], r["max_wait_time_delta"]) for r in rep]
    assert waits == [(0, 0, 0, 0), (7, 1, 100, 20), (13, 0, 120, 0), (4, 4, 70, 30)]


def test_golden_scheduler_assignment(spark):
    rep = R.health_report(_series(spark)).orderBy("event_time").collect()
    docs = [r["scheduler_monitor_events"] for r in rep]
    owners = []
    for doc in docs:
        owners.append([int(x.split('"')[0]) for x in (doc or "").split('<marker n="')[1:]])
    assert owners == [[0], [1], [2], [4]]
    assert docs[0].startswith("<scheduler_monitor_events><event_data><event ")
    assert docs[0].endswith("</event_data></scheduler_monitor_events>")


def test_one_complete_sample(spark):
    extra = '<data name="component"><value>2</value></data>'
    rows = [
        raw_row(SERVER, diag("2024-01-01T10:00:10.000Z", query_processing(
            [("X", 10, 100), ("Y", 5, 50)],
            requests='<cpuIntensiveRequests><request sessionId="51" requestId="0" command="SELECT" taskAddress="0x1" cpuUtilization="30" cpuTimeMs="900"/>'
                     '<request sessionId="52" requestId="0" command="UPDATE" taskAddress="0x2" cpuUtilization="5" cpuTimeMs="100"/></cpuIntensiveRequests>',
            blocking="<blockingTasks><blocked-process-report><note>a &amp; b</note></blocked-process-report></blockingTasks>",
        ), extra)),
        raw_row(SERVER, diag("2024-01-01T10:00:10.000Z", SYSTEM)),
        raw_row(SERVER, diag("2024-01-01T10:00:10.000Z", RESOURCE)),
        raw_row(SERVER, diag("2024-01-01T10:00:10.000Z", IO)),
    ]
    r = R.health_report(frame(spark, rows)).first()
    assert r["event_time"] == dt.datetime(2024, 1, 1, 10, 0)
    assert r["os_cpu_utilization"] == 15 and r["sql_cpu_utilization"] == 40
    assert r["page_faults"] == 1234
    assert r["working_set"] == 8000000000 and r["pages_free"] == 64
    nulls = [c for c in S.MEMORY_COLUMNS if r[c] is None]
    assert len(nulls) == 23
    assert (r["long_pending_requests_count"], r["long_pending_requests_total_duration"]) == (1, 250)
    assert (r["intensive_queries_count"], r["intensive_queries_total_cpu_utilisation"], r["intensive_queries_total_cpu_ms"]) == (2, 35, 1000)
    assert r["blocking_tasks_list"] == 1
    assert "a &amp; b" in r["blocked_process_report"]
    assert (r["average_wait_time"], r["max_wait_time"]) == (0, 0)
    assert r["pending_tasks_list"] == "<pendingTasks/>"


def test_schema_and_compact(spark):
    raw = _series(spark)
    full = R.health_report(raw)
    compact = R.health_report_compact(raw)
    assert tuple(full.columns) == S.REPORT_COLUMNS and len(full.columns) == 58
    assert tuple(compact.columns) == S.COMPACT_COLUMNS and len(compact.columns) == 52
    assert [(f.name, f.dataType) for f in full.schema.fields] == [(f.name, f.dataType) for f in S.REPORT.fields]
    left = full.select(*S.COMPACT_COLUMNS).exceptAll(compact).count()
    assert left == 0 and full.count() == compact.count()


def test_repeated_rows_change_nothing(spark):
    raw = _series(spark)
    once = R.health_report(raw)
    twice = R.health_report(raw.unionByName(raw))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_duplicate_sample_in_minute_keeps_earliest(spark):
    rows = sample(SERVER, "2024-01-01T10:00:10.000Z", [("X", 1, 1)])
    later = sample(SERVER, "2024-01-01T10:00:20.000Z", [("X", 1, 1)], attrs='maxWorkers="9" workersCreated="1" workersIdle="1" pendingTasks="1"')
    r = R.health_report(frame(spark, rows + later)).collect()
    assert len(r) == 1 and r[0]["max_workers"] == 512


def test_order(spark):
    out = R.report_ordered(R.health_report(_series(spark))).collect()
    keys = [(r["event_time"], r["sql_instance"]) for r in out]
    assert keys == sorted(keys)
