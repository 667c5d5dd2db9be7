"""Events that arrive between calls: later calls see them, and loads over parts
of the events leave what one load over all of them leaves."""

import uuid

import pytest
from events_xml import diag, frame, query_processing, raw_row, sample, scheduler, RESOURCE, SYSTEM, IO
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.plans import history as H
from healthlens.plans import report as R
from healthlens.session import scratch_path
from healthlens.sources import events as EV


def _write(spark, path, rows):
    frame(spark, rows).coalesce(1).write.mode("append").parquet(path)


def test_report_and_load_see_new_files(spark):
    persisted = spark.sparkContext._jsc.getPersistentRDDs().size()
    path = scratch_path(spark, "arrivals")
    _write(spark, path, sample("a", "2026-10-05T10:00:00.000Z", [("X", 5, 50)]))
    assert R.health_report(EV.read_raw_events(spark, path)).count() == 1
    _write(spark, path, sample("a", "2026-10-05T10:05:00.000Z", [("X", 9, 90)]) + sample("a", "2026-10-05T10:10:00.000Z"))
    assert R.health_report(EV.read_raw_events(spark, path)).count() == 3
    table = f"t_arrivals_{uuid.uuid4().hex[:8]}"
    H.history_load(spark, EV.read_raw_events(spark, path), table, 0)
    assert spark.table(table).count() == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == persisted


def test_split_loads_equal_one_load(spark):
    first = sample("a", "2026-10-05T10:00:00.000Z", [("X", 10, 100)])
    # The second sample's resource component comes with the second load only.
    late = sample("a", "2026-10-05T10:05:00.000Z", [("X", 20, 200)], with_resource=False)
    rest = [raw_row("a", diag("2026-10-05T10:05:00.000Z", RESOURCE))] + sample("a", "2026-10-05T10:10:00.000Z", [("X", 50, 500)])
    split, whole = (f"t_{n}_{uuid.uuid4().hex[:8]}" for n in ("split", "whole"))
    H.history_load(spark, frame(spark, first + late), split, 0)
    assert spark.table(split).count() == 1
    H.history_load(spark, frame(spark, late + rest), split, 0)
    H.history_load(spark, frame(spark, first + late + rest), whole, 0)
    columns = ["event_time", "average_wait_time", "average_wait_time_delta", "max_wait_time", "max_wait_time_delta"]
    rows = [[tuple(r)[1:] for r in spark.table(t).select(*columns).orderBy("event_time").collect()] for t in (split, whole)]
    assert rows[0] == rows[1]
    assert rows[1][1] == (10, 10, 100, 100)
    state = [H.wait_state(spark, t).select("sql_instance", "event_time", "wait_type", "max_wait_time").collect() for t in (split, whole)]
    assert state[0] == state[1] and len(state[0]) == 1


def test_second_load_skips_what_the_first_has_read(spark):
    first = sample("a", "2026-10-05T10:00:00.000Z", [("X", 10, 100)]) + sample("a", "2026-10-05T10:05:00.000Z", [("Y", 1, 1)])
    later = sample("a", "2026-10-05T10:10:00.000Z", [("X", 30, 300)]) + [scheduler("a", "2026-10-05T10:06:00.000Z", 1)]
    table = f"t_skip_{uuid.uuid4().hex[:8]}"
    H.history_load(spark, frame(spark, first), table, 0)
    unread = H.not_yet_read(frame(spark, first + later), spark.table(H.wait_state_table(table)))
    assert unread.count() == 4 + 5
    H.history_load(spark, frame(spark, first + later), table, 0)
    last = spark.table(table).orderBy(F.desc("event_time")).first()
    assert (last.average_wait_time, last.average_wait_time_delta) == (10, 20)
    assert last.scheduler_monitor_events.count("<marker") == 1


def test_expired_rows_stay_away(spark):
    location = scratch_path(spark, "expiry")
    table = f"t_expiry_{uuid.uuid4().hex[:8]}"
    H.history_create(spark, table, location)
    rows = sample("a", "2026-09-01T10:00:00.000Z") + sample("a", "2026-10-05T10:00:00.000Z")
    H.history_append(spark, table, R.health_report_compact(frame(spark, rows)))
    H.history_retention(spark, table, 30, "2026-10-06T00:00:00Z")
    assert spark.table(table).count() == 1
    spark.sql(f"DROP TABLE {table}")
    H.history_create(spark, table, location)
    assert spark.table(table).count() == 1


@pytest.mark.parametrize("body, valid", [
    ("{e}", True), ("{e}<!-- written last -->", True), ("{e}{e}", False), ("{e} trailing", False), ("{e}<x/>", False),
    ('<event timestamp="2026-10-05T10:00:00.000Z"><x:a/></event>', False),
    ('<event timestamp="2026-10-05T10:00:00.000Z" xmlns:x="u"><x:a/></event>', True),
    ('<event timestamp="2026-10-05T10:00:00.000Z"><![CDATA[<x:a>]]></event>', True),
    ('<event timestamp="2026-10-05T10:00:00.000Z"><![CDATA[</event>]]></event>', True),
    ('<event timestamp="2026-10-05T10:00:00.000Z"><events><event a=">"/><event>x</event></events></event>', True),
    ('<event timestamp="2026-10-05T10:00:00.000Z"/>', True),
    ('<event timestamp="2026-10-05T10:00:00.000Z"/><event/>', False),
    ('<event timestamp="2026-10-05T10:00:00.000Z"><event></event></event><event></event>', False),
])
def test_one_root_element(spark, body, valid):
    event = diag("2026-10-05T10:00:00.000Z", SYSTEM)
    raw = frame(spark, [raw_row("a", body.replace("{e}", event))])
    assert EV.event_scan(raw).count() == int(valid)
    target = scratch_path(spark, "quarantine")
    EV.write_quarantine(raw, target)
    if not valid:
        assert [r.reason for r in EV.read_quarantine(spark, target).collect()] == ["xml"]


def test_a_load_that_ended_before_its_waits_were_stored_is_made_good(spark):
    days = [sample("a", f"2026-10-05T10:{m:02}:00.000Z", [("X", 10 * m, 100 * m)]) for m in (0, 5, 10)]
    table, once = (f"t_ended_{uuid.uuid4().hex[:8]}" for _ in range(2))
    state = H.wait_state_table(table)
    H.history_load(spark, frame(spark, days[0]), table, 0)
    before = spark.createDataFrame(spark.table(state).collect(), spark.table(state).schema)
    H.history_load(spark, frame(spark, days[0] + days[1]), table, 0)
    before.write.insertInto(state, overwrite=True)
    for target in (table, once):
        H.history_load(spark, frame(spark, sum(days, [])), target, 0)
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, spark.table(once).collect()))


def test_idle_servers_resume_and_expired_ones_start_anew(spark):
    idle = [sample("idle", f"2026-10-05T10:{m:02}:00.000Z") for m in (0, 5, 10)]
    old = sample("old", "2026-09-01T10:00:00.000Z", [("X", 1, 10)])
    table = f"t_idle_{uuid.uuid4().hex[:8]}"
    H.history_load(spark, frame(spark, idle[0] + idle[1] + old), table, 30, "2026-10-06T00:00:00Z")
    state = spark.table(H.wait_state_table(table))
    assert H.not_yet_read(frame(spark, sum(idle, []) + old), state).groupBy("sql_instance").count().collect() == [("idle", 8), ("old", 4)]
    assert H.wait_state(spark, table).count() == 0


def test_a_load_of_a_time_range_gives_the_report_of_that_range(spark):
    rows = [sample("a", f"2026-10-05T10:{m:02}:00.000Z", [("X", 10 + m, 100 + m)]) for m in (0, 5, 10)]
    table = f"t_range_{uuid.uuid4().hex[:8]}"
    H.history_load(spark, frame(spark, rows[0]), table, 0)
    H.history_load(spark, frame(spark, rows[1] + rows[2]), table, 0, date_from="2026-10-05T10:04:00Z")
    waits = ["average_wait_time", "average_wait_time_delta", "max_wait_time", "max_wait_time_delta"]
    assert [tuple(r) for r in spark.table(table).orderBy("event_time").select(*waits).collect()] == [(0, 0, 0, 0), (0, 0, 0, 0), (15, 5, 105, 5)]
