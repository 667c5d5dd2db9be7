"""History requests run together leave what they leave one by one."""

import datetime as dt
import uuid

from pyspark.sql import Row
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.plans import history as H
from healthlens.plans import requests as Q

import events_xml as M

NOW = "2026-10-20T00:00:00Z"
FILE = "system_health_0_100000000000000001.xel"


def _at(day, hour=0):
    return dt.datetime(2026, 10, day, hour, tzinfo=dt.timezone.utc)


def _requests(spark):
    """Made-up requests: (server, time range, XML, retention), in order."""
    calls = [
        ("a", None, _at(12), True, 0), ("b", None, None, False, 7), ("a", _at(11), None, None, 30), ("c", _at(10), _at(16), True, 0),
        ("a", None, None, True, 0), ("b", _at(10), None, True, None), ("c", None, None, True, 9),
    ]
    rows = [(i, s, "*", "*", lo, hi, xml, True, days, _at(19, i)) for i, (s, lo, hi, xml, days) in enumerate(calls)]
    return spark.createDataFrame(rows, S.REPORT_REQUESTS)


def test_together_as_one_by_one(spark):
    raw = M.frame(spark, [
        row
        for server in "abc"
        for day in range(10, 18)
        for row in [*M.sample(server, f"2026-10-{day}T10:00:00.000Z", [("LCK", day * 10, day * 20)]), M.scheduler(server, f"2026-10-{day}T09:00:00.000Z", day)]
    ])
    files = spark.createDataFrame([(s, "log", FILE, 1, True, 1, _at(18)) for s in "abc"], S.LOG_FILES)
    requests = _requests(spark)
    together, single = (f"t_requested_{uuid.uuid4().hex[:8]}" for _ in range(2))
    Q.requested_history_loads(spark, raw, files, requests, together, NOW)
    for i in range(requests.count()):
        Q.requested_history_loads(spark, raw, files, requests.filter(F.col("request_id") == i), single, NOW)
    for read in (lambda t: spark.table(t), lambda t: spark.table(H.wait_state_table(t))):
        got, want = read(together), read(single)
        assert want.count() > 2
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_servers_share_turns():
    calls = [("a", 30), ("b", 7), ("a", 0), ("c", None)]
    now = _at(31)
    turns = Q._turns([Row(request_id=i, sql_instance=s, date_from=None, retention_days=d) for i, (s, d) in enumerate(calls)], now)
    week = now - dt.timedelta(days=7)
    assert turns == [
        (0, "a", 0, True, None), (1, "b", 0, True, now - dt.timedelta(days=30)), (2, "a", 1, True, week), (3, "c", 0, True, week),
        (None, "a", 2, None, None), (None, "b", 2, None, week), (None, "c", 2, None, None),
    ]
