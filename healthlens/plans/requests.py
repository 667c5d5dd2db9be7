"""Running the health report for a table of requests.

Each request names a server, two file selectors, a time range and the XML
switch, as one call of the health check would.  Every event that any request
selects is parsed once; its parsed form then joins the requests that read its
file.  All report requests run as one plan, in which the request id becomes
part of the server key, so the windows, joins and groupings of the report keep
requests apart.  History requests take turns: as a load changes nothing of other
servers but what expires, each turn runs one request of every server together, over
the same parsed events.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators import extract as X
from healthlens.operators.feeds import SCHEDULER_LOOKBACK, filter_event_name, keep_well_formed
from healthlens.plans import history as H
from healthlens.plans.report import report_from_samples
from healthlens.session import checkpointed, written
from healthlens.sources.events import with_times
from healthlens.sources.files import file_selection

_SEP = "|"
SCHEDULER_MINUTES = int(SCHEDULER_LOOKBACK.total_seconds() // 60)


def _bounds(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        F.coalesce("date_from", E.ts_lit(E.OPEN_FROM)).alias("lo"),
        F.coalesce("date_to", E.ts_lit(E.OPEN_TO)).alias("hi"),
        F.coalesce("include_xml", F.lit(True)).alias("include_xml"),
    )


def selected_files(log_files: DataFrame, requests: DataFrame) -> DataFrame:
    """The event files of each request with its time range: a small table,
    written first so that Spark can send it to the events."""
    picked = file_selection(log_files, requests).select("request_id", "sql_instance", "session", "file_name").distinct()
    return written(picked.join(_bounds(requests), "request_id"), "requests")


def _parsed(raw: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(diagnostics events, scheduler events) of all selected health files, each
    parsed once."""
    files = runs.filter(F.col("session") == F.lit(S.HEALTH_SESSION)).select("sql_instance", "session", "file_name").distinct()
    events = raw.join(files, ["sql_instance", "session", "file_name"], "left_semi")
    scheduler = keep_well_formed(with_times(filter_event_name(events, S.HEALTH_SESSION, S.SCHEDULER_MONITOR_EVENT_NAME)))
    return X.parsed_events(events), scheduler.select(
        "sql_instance", "file_name", "raw_time", "event_time", F.col("event_data").alias("event_xml")
    )


def _read_by(events: DataFrame, runs: DataFrame, earlier_minutes: int = 0) -> DataFrame:
    """The events once for each request that reads their file and time."""
    health = runs.filter(F.col("session") == F.lit(S.HEALTH_SESSION)).drop("session")
    start = F.col("lo") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(60 * earlier_minutes))
    tagged = events.join(health, ["sql_instance", "file_name"])
    return tagged.filter((F.col("raw_time") >= start) & (F.col("raw_time") <= F.col("hi")))


def _by_request(rows: DataFrame) -> DataFrame:
    key = F.concat(F.col("request_id").cast("string"), F.lit(_SEP), F.col("sql_instance"))
    return rows.withColumn("sql_instance", key).drop("request_id")


def requested_reports(raw: DataFrame, log_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Report rows of every request that does not store into history."""
    reqs = requests.filter(~F.col("store_in_history"))
    runs = selected_files(log_files, reqs)
    diagnostics, scheduler = _parsed(raw, runs)
    samples = X.kept_components(_read_by(diagnostics, runs), keys=[*X.KEY, "request_id"])
    documents = _read_by(scheduler, runs.filter("include_xml"), SCHEDULER_MINUTES)
    floors = _by_request(runs.select("request_id", "sql_instance", E.round_to_minute(F.col("lo")).alias("cutoff")).distinct())
    report = report_from_samples(
        checkpointed(_by_request(samples)),
        _by_request(documents.select("request_id", "sql_instance", "raw_time", "event_time", "event_xml")),
        floors=floors,
    )
    split = report.withColumn("request_id", F.substring_index("sql_instance", _SEP, 1).cast("bigint")).withColumn(
        "sql_instance", F.expr(f"substr(sql_instance, instr(sql_instance, '{_SEP}') + 1)")
    )
    flags = _bounds(reqs).select("request_id", "include_xml")
    out = split.join(flags, "request_id")
    cols = [F.col("request_id")]
    for name, dtype in S.REPORT_FIELDS:
        c = F.col(name)
        if name in S.XML_COLUMNS:
            c = F.when(F.col("include_xml"), c)
        cols.append(c.cast(dtype).alias(name))
    return out.select(*cols)


_TURNS = "request_id long, sql_instance string, turn int, resumes boolean, oldest timestamp"


def _turns(requests: list[Row], now: dt.datetime) -> list[tuple]:
    """The turn of each request, given in order, among those of its server.

    `oldest` is the oldest time that all loads from the server's previous request up
    to this one keep.  A last turn without requests tells what is kept at the end.
    """
    bounds: list[dt.datetime | None] = []
    strictest: list[int] = []  # places of bounds that are later than all after them
    previous: dict[str, int] = {}
    count: Counter = Counter()
    turns = []

    def kept_since(place: int) -> dt.datetime | None:
        return next((bounds[i] for i in strictest[bisect_left(strictest, place) :][:1]), None)

    for place, req in enumerate(requests):
        server = req["sql_instance"]
        turns.append((req["request_id"], server, count[server], req["date_from"] is None, kept_since(previous.get(server, 0))))
        bounds.append(H.oldest_kept(req["retention_days"], now))
        if bounds[-1] is not None:
            while strictest and bounds[strictest[-1]] <= bounds[-1]:
                strictest.pop()
            strictest.append(place)
        previous[server] = place
        count[server] += 1
    last = max(count.values(), default=0)
    return turns + [(None, server, last, None, kept_since(place)) for server, place in previous.items()]


def _kept(rows: DataFrame, due: DataFrame) -> DataFrame:
    """The rows that have not expired since the previous turn of their server."""
    oldest = due.select("sql_instance", "oldest")
    return rows.join(oldest, "sql_instance", "left").filter(F.col("oldest").isNull() | (F.col("event_time") >= F.col("oldest"))).drop("oldest")


def _without_unwanted_xml(report: DataFrame, run: DataFrame) -> DataFrame:
    flags = run.select("sql_instance", "include_xml").distinct()
    columns = {c: F.when(F.col("include_xml"), F.col(c)) for c in S.XML_COLUMNS}
    return report.join(flags, "sql_instance").withColumns(columns).select(*S.REPORT_COLUMNS)


def requested_history_loads(
    spark: SparkSession, raw: DataFrame, log_files: DataFrame, requests: DataFrame, table: str, now=None
) -> None:
    """Leaves the history as if each history request had run as an incremental load,
    in request order.

    The requests themselves are a small table.  There are as many turns as one server
    has requests; the events they select are parsed and written once.  The table
    changes at the end: what no load keeps expires, then the new rows are added.
    """
    now = E.to_utc(now, dt.datetime.now(dt.timezone.utc))
    reqs = requests.filter(F.col("store_in_history"))
    ordered = reqs.orderBy("requested_at", "request_id").collect()
    H.history_create(spark, table)
    if not ordered:
        return
    turns = _turns(ordered, now)
    planned = written(spark.createDataFrame(turns, _TURNS), "turns")
    runs = selected_files(log_files, reqs)
    diagnostics, scheduler = (written(events, "parsed") for events in _parsed(raw, runs))
    waits_table = H.ensure_wait_state(spark, table)
    keys, waits, added = spark.table(table).select(*H.KEY), spark.table(waits_table), None
    for turn in range(turns[-1][2] + 1):
        due = planned.filter(F.col("turn") == turn)
        keys = checkpointed(_kept(keys, due))
        added = None if added is None else _kept(added, due)
        # A server whose rows have all expired starts anew.
        waits = waits.join(keys.select("sql_instance").distinct(), "sql_instance", "left_semi")
        for resumes in sorted({t[3] for t in turns if t[2] == turn and t[0] is not None}):
            run = runs.join(due.filter(F.col("resumes") == resumes).select("request_id"), "request_id", "left_semi")
            starts = run.select("sql_instance", E.round_to_minute(F.col("lo")).alias("cutoff")).distinct()
            new, waits = H.load_outcome(
                checkpointed(X.kept_components(_read_by(diagnostics, run))),
                _read_by(scheduler, run.filter("include_xml"), SCHEDULER_MINUTES),
                keys, waits, starts=None if resumes else starts,
            )
            keys = keys.unionByName(new.select(*H.KEY))
            new = _without_unwanted_xml(new, run)
            added = new if added is None else added.unionByName(new)
    H.history_retention(spark, table, min((r["retention_days"] for r in ordered if (r["retention_days"] or 0) > 0), default=None), now)
    H.history_append(spark, table, added)
    waits.select(*H.WAIT_STATE_COLUMNS).transform(checkpointed).write.insertInto(waits_table, overwrite=True)
