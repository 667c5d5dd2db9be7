import datetime as dt

from healthlens import schemas as S
from healthlens.sources import files as FL

# Made-up listing and requests for the tests.
SERVER = "test-sql-03"
LISTING = [
    (SERVER, "L:\\Log\\", "system_health_0_100.xel", 1, True, 10, None),
    (SERVER, "L:\\Log\\", "system_health_0_200.xel", 1, True, 10, None),
    (SERVER, "L:\\Log\\", "system_health_0_300.xel", 1, True, 10, None),
    (SERVER, "L:\\Log\\", "system_health_0_300.xel", 1, True, 10, None),
    (SERVER, "L:\\Log\\", "system_health_0_900.xel.bak", 1, True, 10, None),
    (SERVER, "L:\\Log\\", "systemXhealth_0_999.xel", 1, True, 10, None),
    (SERVER, "L:\\Log\\", "system_health_0_950.xel", 2, True, 10, None),
    (SERVER, "L:\\Log\\", "system_health_0_990.xel", 1, False, None, None),
    (SERVER, "L:\\Log\\", "AlwaysOn_health_0_100.xel", 1, True, 10, None),
    (SERVER, "L:\\Log\\", "ERRORLOG", 1, True, 10, None),
]
T0 = dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)


def _req(i, sh, ao):
    return (i, SERVER, sh, ao, None, None, None, False, None, T0)


def _frames(spark, reqs):
    return spark.createDataFrame(LISTING, S.LOG_FILES), spark.createDataFrame(reqs, S.REPORT_REQUESTS)


def test_event_files_and_choices(spark):
    lf, _ = _frames(spark, [])
    assert sorted(r["file_name"] for r in FL.files_all(lf).filter("session = 'system_health'").collect()) == [
        "system_health_0_100.xel", "system_health_0_200.xel", "system_health_0_300.xel"]
    cur = {r["session"]: r["file_name"] for r in FL.files_current(lf).collect()}
    assert cur == {"system_health": "system_health_0_300.xel", "AlwaysOn_health": "AlwaysOn_health_0_100.xel"}
    assert [r["file_name"] for r in FL.files_nth(lf, 2).collect()] == ["system_health_0_200.xel"]
    assert FL.files_nth(lf, 4).count() == 0 and FL.files_nth(lf, 0).count() == 0


def test_selectors(spark):
    reqs = [
        _req(1, None, None),
        _req(2, " CURRENT ", "*"),
        _req(3, " 2", "0"),
        _req(4, "12", "missing.xel"),
        _req(5, "system_health_0_100.xel", None),
    ]
    lf, rq = _frames(spark, reqs)
    got = sorted((r["request_id"], r["session"], r["file_name"]) for r in FL.file_selection(lf, rq).collect())
    assert got == [
        (1, "AlwaysOn_health", "AlwaysOn_health_0_100.xel"),
        (1, "system_health", "system_health_0_300.xel"),
        (2, "AlwaysOn_health", "AlwaysOn_health_0_100.xel"),
        (2, "system_health", "system_health_0_300.xel"),
        (3, "system_health", "system_health_0_200.xel"),
        (5, "AlwaysOn_health", "AlwaysOn_health_0_100.xel"),
        (5, "system_health", "system_health_0_100.xel"),
    ]
    found = sorted((r["request_id"], r["file_name"], r["found"]) for r in FL.files_explicit(lf, rq).collect())
    assert found == [(4, "missing.xel", False), (5, "system_health_0_100.xel", True)]
