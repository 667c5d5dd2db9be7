"""Queries compared with DuckDB statements over the same Parquet tables."""

import datetime as dt

import duckdb
import pytest

from healthlens import schemas as S
from healthlens.operators import feeds as FD
from healthlens.plans import history as H
from healthlens.sources import events as EV
from healthlens.sources import files as FL

TABLES = ["raw_events", "log_files", "report_requests", "diag_history"]


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def _duck(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(rows_a, rows_b):
    a = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=repr)
    assert a == b


def _spark(tables, spark, name, schema):
    return EV.read_table(spark, f"{tables}/{name}.parquet", schema)


@pytest.mark.parametrize(
    "job, sql",
    [
        (FL.files_current, FL.FILES_CURRENT_SQL),
        (FL.files_all, FL.FILES_ALL_SQL),
        (lambda lf: FL.files_nth(lf, 2), FL.FILES_SECOND_NEWEST_SQL),
    ],
)
def test_file_choices(spark, tables, job, sql):
    lf = _spark(tables, spark, "log_files", S.LOG_FILES)
    _same(job(lf).collect(), _duck(tables, sql))


def test_unlisted_event_files(spark, tables):
    got = FL.unlisted_event_files(EV.read_raw_events(spark, f"{tables}/raw_events.parquet"), _spark(tables, spark, "log_files", S.LOG_FILES))
    _same(got.collect(), _duck(tables, FL.UNLISTED_EVENT_FILES_SQL))


def test_filter_event_name(spark, tables):
    raw = EV.read_raw_events(spark, f"{tables}/raw_events.parquet")
    _same(FD.filter_event_name(raw, S.HEALTH_SESSION, "wait_info").collect(), _duck(tables, FD.WAIT_INFO_EVENTS_SQL))


def test_history_resume(spark, tables):
    got = H.history_resume(_spark(tables, spark, "diag_history", S.REPORT), EV.read_raw_events(spark, f"{tables}/raw_events.parquet"))
    _same(got.collect(), _duck(tables, H.HISTORY_RESUME_SQL))
