"""Incidents, blocking chains, baselines and file choice, on small made-up events."""

import datetime as dt

import pytest
from events_xml import diag, event, frame, query_processing, raw_row, sample
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.operators import analytics as N
from healthlens.operators import blocking as B
from healthlens.operators import extract as X
from healthlens.sources import files as FL


def _field(kind, name, value, text=None):
    readable = f"<text>{text}</text>" if text else ""
    return f'<{kind} name="{name}"><value>{value}</value>{readable}</{kind}>'


def _wait(server, ts, wait_type, ms, statement=None, name="wait_info"):
    fields = _field("data", "wait_type", 7, wait_type) + _field("data", "duration", ms) + _field("action", "session_id", 61)
    fields += _field("action", "sql_text", statement) if statement else ""
    return raw_row(server, f'<event name="{name}" timestamp="{ts}">{fields}</event>', name=name)


def test_chain_heads():
    chain = [(2, 1, 10, "b"), (3, 2, 30, "z"), (3, 2, 20, "y"), (4, 1, None, "a")]
    assert B.chain_heads(chain) == [(1, 3, 30, "a")]
    circle = [(7, 8, 5, None), (8, 7, 6, "w"), (9, 8, 1, "v")]
    assert B.chain_heads(circle) == [(7, 2, 6, "w")]
    # The circle waits on session 1, so it is no head; session 5 waits under two heads.
    assert B.chain_heads(circle + [(8, 1, 2, ""), (5, 1, 3, None), (5, 6, 3, None)]) == [(1, 4, 6, None), (6, 1, 3, None)]


def test_blocking_chains(spark):
    def report(blocked, blocking):
        return (
            f'<blocked-process-report><blocked-process><process spid="{blocked}" waittime="70"><inputbuf>q</inputbuf></process>'
            f'</blocked-process><blocking-process><process spid="{blocking}"><inputbuf>a &amp; b</inputbuf></process>'
            "</blocking-process></blocked-process-report>"
        )

    tasks = report(52, 51) + report(53, 53) + report("", 51)
    payload = query_processing(blocking=f"<blockingTasks>{tasks}</blockingTasks>")
    raw = frame(spark, [raw_row("a", diag("2026-10-05T10:00:00.000Z", payload))])
    found = B.blocking_chains(X.sample_rows(raw, components=[S.QUERY_PROCESSING])).collect()
    assert [tuple(r)[2:] for r in found] == [(51, 1, 70, "a & b")]


def test_baseline_deviations(spark):
    fields = "sql_instance string, event_time timestamp, " + ", ".join(f"{m} bigint" for m in N.BASELINE_METRICS)

    def row(day, cpu, pending, hour=10):
        return ("a", dt.datetime(2026, 10, day, hour), cpu, pending, None, None, None)

    history = [row(d, 10 + d % 2, 4) for d in range(1, 11)] + [row(20, 900, 900), row(3, 900, 900, hour=11)]
    new = [row(15, 12, 5), row(16, 13, 4), row(10, 99, 99), row(15, 99, 99, hour=11)]
    found = N.baseline_deviations(spark.createDataFrame(new, fields), spark.createDataFrame(history, fields))
    cpu, pending = found.orderBy("metric", F.desc("event_time")).collect()[::-1]
    assert (cpu.metric, cpu.value, cpu.baseline_mean) == ("sql_cpu_utilization", 13, 10.5)
    assert cpu.score == pytest.approx(2.5 / (2.5 / 9) ** 0.5)
    assert (pending.metric, pending.value, pending.baseline_stddev, pending.score) == ("pending_tasks", 5, 0.0, None)


@pytest.mark.parametrize("selector, names", [
    ("current", ["3"]), ("all", ["1", "2", "3"]), (2, ["2"]), (9, []), (["system_health_1.xel", "system_health_4.xel"], ["1"]),
])
def test_select_events(spark, selector, names):
    listing = [("a", "log", f"system_health_{n}.xel", 1, True, 1, None) for n in (1, 2, 3, 3)]
    rows = [raw_row("a", event("x", "", ""), file_name=f"system_health_{n}.xel") for n in (1, 2, 3, 4)]
    chosen = FL.select_events(frame(spark, rows), spark.createDataFrame(listing, S.LOG_FILES), selector)
    assert sorted(r.file_name[14:-4] for r in chosen.collect()) == names


def test_unknown_selector(spark):
    with pytest.raises(ValueError):
        FL.select_events(frame(spark, []), spark.createDataFrame([], S.LOG_FILES), "newest")
