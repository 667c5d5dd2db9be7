"""Outages, error families and what changes over time, on small made-up events
with results worked out by hand."""

import datetime as dt

import numpy as np
from events_xml import frame, raw_row

from healthlens import schemas as S
from healthlens.operators import availability as AV
from healthlens.operators import blocking as B
from healthlens.operators import error_families as EF
from healthlens.operators import trends as TR

DAY = "2026-10-05T"


def _event(name, time, session=S.HEALTH_SESSION, **fields):
    children = "".join(f'<data name="{k}"><value>{v}</value></data>' for k, v in fields.items())
    return raw_row("a", f'<event name="{name}" timestamp="{DAY}{time}:00.000Z">{children}</event>', name, session)


def _at(time):
    return dt.datetime.fromisoformat(f"{DAY}{time}")


def test_outages_of_several_replicas_count_once(spark):
    def state(time, replica, text, database=7):
        return _event("hadr_db_partner_set_sync_state", time, S.AVAILABILITY_SESSION, sync_state=text, database_id=database, database_replica_id=replica)

    good, bad = "SYNCHRONIZED", "NOT SYNCHRONIZING"
    rows = [
        state("10:00", "r1", good), state("10:10", "r1", bad), state("10:20", "r2", bad), state("10:30", "r2", good),
        state("10:30", "r2", good), state("11:00", "r2", "synchronized"), state("11:10", "r1", good), state("11:10", "r1", bad),
        state("11:20", "r3", bad), state("10:00", "r1", bad, database=8), state("10:05", "r1", good, database=8),
        _event("wait_info", "11:20", wait_type="X", duration=1),
        raw_row("a", f'<event timestamp="{DAY}12:00:00.000Z"><cut off', "wait_info"),  # made-up corrupted event
    ]
    found = sorted((r.database_id, r.started, r.ended, r.duration_ms // 60_000, r.replicas, r.still_open) for r in AV.unsynchronised_time(frame(spark, rows)).collect())
    assert found == [
        (7, _at("10:10"), _at("10:30"), 20, 2, False),
        (7, _at("11:00"), _at("11:20"), 20, 2, True),
        (8, _at("10:00"), _at("10:05"), 5, 1, False),
    ]


def test_messages_that_differ_in_names_are_one_family(spark):
    def error(time, number, message, severity=16, session=S.HEALTH_SESSION):
        return _event("error_reported", time, session, error_number=number, severity=severity, message=message)

    rows = [error(f"10:{i:02}", 18456, f"Login failed for u{i}", severity=i) for i in range(12)]
    rows += [error(f"11:{i:02}", 18456, "Logon refused for u0") for i in range(3)]
    both = {"time": "12:00", "number": 5, "message": "Only  once\n seen"}
    rows += [error(**both), error(**both, session=S.AVAILABILITY_SESSION), error("12:01", "", "no number"), error("12:02", 6, " ")]
    found = {(r.error_number, r.template): (r.events, r.servers, r.first_seen, r.highest_severity) for r in EF.error_families(frame(spark, rows)).collect()}
    assert found == {
        ("18456", "Login failed for <*>"): (12, 1, _at("10:00"), 11),
        ("18456", "<*> <*> for <*>"): (3, 1, _at("11:00"), 16),
        ("5", "Only once seen"): (1, 1, _at("12:00"), 16),
        (None, "no number"): (1, 1, _at("12:01"), 16),
    }


def test_a_lasting_shift_is_found_and_a_spike_is_not():
    level = np.tile([9.0, 11.0], 20)
    spike = level.copy()
    spike[30] = 1000
    assert list(TR.level_shifts(spike)) == []
    moved = np.concatenate([level[:31], np.full(30, 30.0)])
    # Each value adds 3 - 0.5, so the fourth takes the sum over 8.
    assert list(TR.level_shifts(moved)) == [(31, 34, 10.0, 30.0)]
    assert list(TR.level_shifts(np.concatenate([np.full(24, 5.0), np.full(10, 4.0)]))) == [(24, 27, 5.0, 4.0)]


def test_memory_shifts_by_server(spark):
    values = [10] * 30 + [None] + [20] * 30
    rows = [("a", _at("00:00") + dt.timedelta(minutes=5 * i), v, None, None, None, None) for i, v in enumerate(values)]
    memory = spark.createDataFrame(rows, "sql_instance string, event_time timestamp, " + ", ".join(f"{c} long" for c in TR.SHIFTING_COUNTERS))
    (shift,) = TR.memory_shifts(memory).collect()
    assert (shift.counter, shift.shift_time, shift.detected_time, shift.size) == (TR.SHIFTING_COUNTERS[0], _at("02:35"), _at("02:50"), 10.0)


def test_blocking_episodes(spark):
    times = ["10:00", "10:05", "10:10", "10:15", "10:20", "10:40"]
    intervals = spark.createDataFrame(
        [("a", _at(t), i + 1, _at(times[max(i - 1, 0)])) for i, t in enumerate(times)], "sql_instance string, event_time timestamp, rn long, prev_event_time timestamp"
    )
    chains = [("10:00", 9, 2, None, "late"), ("10:05", 5, 2, 70, "first"), ("10:05", 4, 1, 90, None), ("10:15", 5, 3, None, None), ("10:20", 5, 1, 8, "x"), ("10:40", 5, 1, 8, "y")]
    heads = spark.createDataFrame(
        [("a", _at(t), *rest) for t, *rest in chains],
        "sql_instance string, event_time timestamp, head_session int, blocked_sessions long, longest_wait_ms long, head_statement string",
    )
    found = sorted(tuple(r)[1:] for r in B.blocking_episodes(heads, intervals).collect())
    assert found == [
        (_at("10:00"), _at("10:05"), 2, [4, 5, 9], 2, 90, "late"),
        (_at("10:15"), _at("10:20"), 2, [5], 3, 8, None),
        (_at("10:40"), _at("10:40"), 1, [5], 1, 8, "y"),
    ]


def test_waits_ahead_of_cpu_use(spark):
    draw = np.random.default_rng(1).integers(0, 90, 60).tolist()
    times = [_at("00:00") + dt.timedelta(minutes=5 * i) for i in range(60)]
    cpu = spark.createDataFrame([("a", t, v) for t, v in zip(times[3:], draw)], "sql_instance string, event_time timestamp, sql_cpu_utilization long")
    waits = [("a", t, "IO", 100 - v) for t, v in zip(times, draw)] + [("a", t, "STEADY", 5) for t in times] + [("a", t, "RARE", v) for t, v in zip(times[:19], draw)]
    deltas = spark.createDataFrame(waits, "sql_instance string, event_time timestamp, wait_type string, average_wait_time_delta long")
    (found,) = TR.cpu_leading_waits(cpu, deltas).collect()
    assert (found.wait_type, found.lag_minutes, round(found.correlation, 6), found.pairs) == ("IO", 15, -1.0, 57)
