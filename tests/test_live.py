"""Samples whose components arrive bit by bit, over stops and restarts."""

import uuid

from events_xml import IO, RESOURCE, SYSTEM, diag, frame, query_processing, raw_row, sample

from healthlens.session import scratch_path
from healthlens.streaming import live


def test_late_components_complete_their_sample(spark):
    source, checkpoint = scratch_path(spark, "live"), scratch_path(spark, "live-checkpoint")
    table = f"t_live_{uuid.uuid4().hex[:8]}"
    first = [raw_row("a", diag("2026-10-05T10:00:10.000Z", p)) for p in (SYSTEM, IO)]
    busy = SYSTEM.replace('sqlCpuUtilization="40"', 'sqlCpuUtilization="50"')
    waves = [
        first + [raw_row("days-behind", diag("2026-10-01T08:00:00.000Z", SYSTEM))],
        # The rest of the sample, and an earlier event of a component it has.
        [raw_row("a", diag("2026-10-05T10:00:00.000Z", p)) for p in (query_processing(), busy)]
        + [raw_row("a", diag("2026-10-05T13:59:00.000Z", RESOURCE)), raw_row("a", diag("2026-10-05T10:00:05.000Z", RESOURCE))],
        sample("a", "2026-10-06T10:00:00.000Z"),
        first + [raw_row("days-behind", diag("2026-10-01T08:00:00.000Z", RESOURCE))],  # copies of known events, and news
    ]
    for wave in waves:
        frame(spark, wave).coalesce(1).write.mode("append").parquet(source)
        live.live_samples_stream(spark, source, table, checkpoint)
    found = {(r.sql_instance, r.event_time.strftime("%d %H:%M")): (r.missing, r.max_workers, r.sql_cpu_utilization) for r in live.live_samples(spark, table).collect()}
    assert found == {
        ("a", "05 10:00"): ([], 512, 50),
        ("a", "05 13:59"): (["queryProcessing", "system", "ioSubsystem"], None, None),
        ("a", "06 10:00"): ([], 512, 40),
        ("days-behind", "01 08:00"): (["queryProcessing", "ioSubsystem"], None, 40),
    }


def test_events_are_dealt_out_before_they_are_parsed(spark):
    events = live.component_events(frame(spark, sample("a", "2026-10-05T10:00:00.000Z")))
    after, before = events._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "from_xml" in after and "from_xml" not in before
    assert events.count() == 4
