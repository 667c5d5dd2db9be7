"""Loads that readers see whole or not at all."""

import uuid

from events_xml import frame, sample

from healthlens.plans import published as P

NOW = "2026-10-06T00:00:00Z"


def _minutes(spark, table):
    return sorted(r.event_time.strftime("%m-%d %H:%M") for r in spark.table(table).collect())


def test_readers_see_a_load_whole_or_not_at_all(spark):
    table = f"t_published_{uuid.uuid4().hex[:8]}"
    old = sample("a", "2026-09-06T10:00:00.000Z", [("X", 1, 10)]) + sample("b", "2026-10-04T10:00:00.000Z")
    P.published_load(spark, frame(spark, old), table, 0)
    before = _minutes(spark, table)
    assert before == ["09-06 10:00", "10-04 10:00"]
    more = old + sample("a", "2026-10-05T10:00:00.000Z", [("X", 5, 50)])
    stopped = P.prepare_load(spark, frame(spark, more), table, 29, NOW)
    assert _minutes(spark, table) == before
    P.published_load(spark, frame(spark, more), table, 29, NOW)
    assert _minutes(spark, table) == ["10-04 10:00", "10-05 10:00"]
    # The unchanged date keeps its partition, and the stopped load's are gone.
    now = P.current(spark, table)
    assert now.dates["2026-10-04"] in now.before and stopped.waits not in now.loads
    left = {p["load"] for t in (P.rows_table(table), P.waits_table(table)) for p in P._partitions(spark, t)}
    assert left == {*now.loads, *now.before}
    waits = P.wait_state(spark, table).where("wait_type is not null").collect()
    assert [(w.sql_instance, w.max_wait_time) for w in waits] == [("a", 50)]
    row = spark.table(table).where("sql_instance = 'a'").first()
    assert (row.average_wait_time, row.average_wait_time_delta) == (1, 4)
