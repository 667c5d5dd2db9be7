"""Feeds, staging, stored-table steps and fleet analyses, on small made-up events
with results worked out by hand."""

import uuid

import pytest
from events_xml import diag, event, frame, raw_row, sample, scheduler, SYSTEM

from healthlens import schemas as S
from healthlens.operators import analytics as N
from healthlens.operators import extract as X
from healthlens.operators import feeds as FD
from healthlens.operators import summaries as A
from healthlens.operators import timeseries as W
from healthlens.plans import history as H
from healthlens.plans import report as R
from healthlens.plans import staging as ST
from healthlens.session import scratch_path
from healthlens.sources import events as EV

DAY = "2026-10-05T"


def _minutes(df, column="raw_time"):
    return sorted(r[column].strftime("%H:%M") for r in df.collect())


@pytest.mark.parametrize("name", [n for n in FD.FEEDS if n != "scheduler_monitor"])
def test_feed_takes_one_event_name_of_one_session_in_a_closed_range(spark, name):
    session, event_name = FD.FEEDS[name]
    rows = [raw_row("a", event(event_name, f"{DAY}{t}:00.000Z", ""), event_name, session) for t in ("09:59", "10:00", "11:00", "11:01")]
    other = S.AVAILABILITY_SESSION if session == S.HEALTH_SESSION else S.HEALTH_SESSION
    rows.append(raw_row("a", event(event_name, f"{DAY}10:30:00.000Z", ""), event_name, other))
    rows.append(raw_row("a", event(event_name, f"{DAY}10:30:00.000Z", ""), event_name.upper(), session))
    assert _minutes(FD.feed(frame(spark, rows), name, f"{DAY}10:00:00Z", f"{DAY}11:00:00Z")) == ["10:00", "11:00"]


def test_scheduler_feed_starts_six_minutes_early(spark):
    raw = frame(spark, [scheduler("a", f"{DAY}{t}:00.000Z", 1) for t in ("09:53", "09:54", "10:00")])
    assert _minutes(FD.feed(raw, "scheduler_monitor", f"{DAY}10:00:00Z")) == ["09:54", "10:00"]


def test_staged_events_come_back(spark):
    rows = sample("a", f"{DAY}10:00:00.000Z") + [scheduler("a", f"{DAY}10:01:00.000Z", 1), raw_row("a", "broken")]
    target = scratch_path(spark, "staged")
    ST.write_staged(FD.all_feeds(frame(spark, rows)), target)
    staged = ST.read_staged(spark, target)
    assert sorted(r.feed for r in staged.collect()) == ["diagnostics"] * 4 + ["scheduler_monitor"]
    assert R.health_report(staged).count() == 1


def test_gaps_and_collisions(spark):
    times = ["10:00:00", "10:05:00", "10:11:00"]
    rows = [r for t in times for r in sample("a", f"{DAY}{t}.000Z")]
    rows += [raw_row("a", diag(f"{DAY}10:05:00.000Z", SYSTEM)), raw_row("a", diag(f"{DAY}10:05:01.000Z", SYSTEM))]
    raw = frame(spark, rows)
    assert [r.gap_minutes for r in W.sample_gaps(W.sample_intervals(X.sample_rows(raw))).collect()] == [6]
    found = N.sample_collisions(X.diagnostics_components(raw)).collect()
    assert [tuple(r)[2:] for r in found] == [("system", 3, 2)]


def test_coverage(spark):
    rows = sample("a", f"{DAY}10:00:00.000Z") + sample("a", f"{DAY}10:05:00.000Z", with_resource=False)
    raw = frame(spark, rows + [raw_row("a", "broken")])
    found = N.server_coverage(X.diagnostics_components(raw), R.align_components(X.sample_rows(raw)), EV.event_quarantine(raw))
    assert [tuple(r)[3:] for r in found.collect()] == [(2, 1, 1, 1)]


def test_top_lists_and_hourly_profile(spark):
    request = '<cpuIntensiveRequests><request sessionId="{}" requestId="0" cpuTimeMs="{}"/></cpuIntensiveRequests>'
    rows = sample("a", f"{DAY}10:00:00.000Z", [("X", 1, 1), ("Y", 1, 1), ("Z", 1, 1)], requests=request.format(51, 7))
    rows += sample("a", f"{DAY}10:05:00.000Z", [("X", 3, 1), ("Y", 3, 1), ("Z", 9, 1)], requests=request.format(52, 8))
    samples = X.sample_rows(frame(spark, rows))
    waits = N.top_waits_per_server(W.wait_deltas(X.wait_details(samples)), 2).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in waits] == [(1, "Z", 8, 1), (2, "X", 2, 1)]
    top = N.top_cpu_requests(X.cpu_requests(samples), 1).collect()
    assert [(r.session_id, r.cpu_time_ms) for r in top] == [(52, 8)]
    profile = N.hourly_cpu_profile(R.health_report_compact(frame(spark, rows))).collect()
    assert [tuple(r) for r in profile] == [("a", 10, 2, 40.0, 15.0, 40)]


def test_key_check_and_append(spark):
    rows = sample("a", f"{DAY}10:00:00.000Z") + sample("a", f"{DAY}10:05:00.000Z")
    report = R.health_report_compact(frame(spark, rows))
    table = f"t_append_{uuid.uuid4().hex[:8]}"
    H.history_create(spark, table)
    H.history_append(spark, table, report.filter("minute(event_time) = 0"))
    stored = spark.table(table).collect()
    assert [(r.sql_cpu_utilization, r.top_waits_list, str(r.event_date)) for r in stored] == [(40, None, "2026-10-05")]
    checked = H.history_key_check(report, spark.table(table)).orderBy("event_time").collect()
    assert [r.status for r in checked] == ["stored", "new"]


def test_only_needed_components_are_read(spark):
    raw = frame(spark, sample("a", f"{DAY}10:00:00.000Z", [("X", 1, 1)]))
    samples = X.sample_rows(raw, components=[S.SYSTEM])
    assert samples.columns == ["sql_instance", "event_time", "system"]
    assert "topWaits" not in samples._jdf.queryExecution().optimizedPlan().toString()
    assert X.system_metrics(samples).first().sql_cpu_utilization == 40


def test_names_are_case_sensitive(spark):
    odd = '<system SQLCPUUTILIZATION="9" systemCpuUtilization="5" PageFaults = "3" badPagesDetected="1" BadPagesFixed="2"/>'
    raw = frame(spark, [raw_row("a", diag(f"{DAY}10:00:00.000Z", odd))])
    found = X.system_metrics(X.sample_rows(raw, components=[S.SYSTEM])).first()
    assert tuple(found)[2:] == (None, None, None, None, 2)


def test_memory_counters_take_the_largest_value_of_a_description(spark):
    entries = [("Working Set", "5"), ("working set", " 70 "), ("WORKING SET", "9"), ("Pages Free", "none"), ("Pages Free", "-3")]
    listed = "".join(f'<entry description="{d}" value="{v}"/>' for d, v in entries)
    payload = f'<resource><memoryReport name="{S.MEMORY_MANAGER}">{listed}<entry value="1"/></memoryReport></resource>'
    samples = X.sample_rows(frame(spark, [raw_row("a", diag(f"{DAY}10:00:00.000Z", payload))]))
    (row,) = A.memory_pivot(samples).collect()
    assert (row.working_set, row.pages_free, row.page_faults) == (70, -3, None)
    # The entries are prepared once, not for each of the 26 counters.
    pivot = A.with_memory(samples).select(*A.memory_pivot_columns())
    assert pivot._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1


def test_feeds_in_one_pass_keep_the_range_of_each(spark):
    times = ("09:53", "09:54", "10:00", "11:00", "11:01")
    rows = [scheduler("a", f"{DAY}{t}:00.000Z", 1) for t in times]
    rows += [raw_row("a", event("wait_info", f"{DAY}{t}:00.000Z", ""), "wait_info", S.HEALTH_SESSION) for t in times]
    rows.append(raw_row("a", "broken"))
    for spread in (False, True):
        found = FD.all_feeds(frame(spark, rows), f"{DAY}10:00:00Z", f"{DAY}11:00:00Z", spread=spread)
        assert _minutes(found.filter("feed = 'scheduler_monitor'")) == ["09:54", "10:00", "11:00"]
        assert _minutes(found.filter("feed = 'wait_info'")) == ["10:00", "11:00"]


def test_events_are_dealt_out_before_their_xml_is_checked(spark):
    checked = FD.all_feeds(frame(spark, sample("a", f"{DAY}10:00:00.000Z")), spread=True)
    after, before = checked._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "from_xml" in after and "from_xml" not in before
