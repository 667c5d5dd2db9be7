"""Choosing event files from the servers' log-folder listings.

A health run reads the events of chosen files only.  The listing of every
server's log folder is one table; the selectors of a run (current file, all
files, the Nth newest, or a named file) become joins against it, so one
query resolves the files of any number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthlens import schemas as S

_INTEGER_SELECTOR = r"^[+-]?[0-9]+$"


def event_files(log_files: DataFrame) -> DataFrame:
    """Distinct event files per server and session: files in the folder itself
    whose names start with the session name literally and end in ``.xel``."""
    per_session = None
    for session in S.SESSIONS:
        part = log_files.filter(
            F.col("is_file")
            & (F.col("depth") == 1)
            & F.col("file_name").startswith(session)
            & F.col("file_name").endswith(".xel")
        ).select("sql_instance", F.lit(session).alias("session"), "file_name")
        per_session = part if per_session is None else per_session.unionByName(part)
    return per_session.distinct()


def files_current(log_files: DataFrame) -> DataFrame:
    """The active file per server and session: the greatest name."""
    return event_files(log_files).groupBy("sql_instance", "session").agg(F.max("file_name").alias("file_name"))


def files_all(log_files: DataFrame) -> DataFrame:
    return event_files(log_files)


def numbered_files(log_files: DataFrame) -> DataFrame:
    """Event files numbered from 1, newest (greatest name) first."""
    w = Window.partitionBy("sql_instance", "session").orderBy(F.col("file_name").desc())
    return event_files(log_files).withColumn("n", F.row_number().over(w))


def files_nth(log_files: DataFrame, n: int) -> DataFrame:
    """The Nth newest file per server and session; none when out of range."""
    return numbered_files(log_files).filter(F.col("n") == F.lit(n)).select("sql_instance", "session", "file_name")


def select_events(raw: DataFrame, log_files: DataFrame, selector: str | int | list[str] = "current") -> DataFrame:
    """The raw rows of the chosen files, as input of a report or a history load.

    ``selector`` is ``"current"`` (each server's active file per session),
    ``"all"`` (every listed event file), a number N (the Nth newest) or a list of
    file names.  Files that a server's listing lacks are never read.
    """
    if selector == "current":
        files = files_current(log_files)
    elif selector == "all":
        files = files_all(log_files)
    elif isinstance(selector, int):
        files = files_nth(log_files, selector)
    elif isinstance(selector, (list, tuple)):
        files = files_all(log_files).filter(F.col("file_name").isin(*selector))
    else:
        raise ValueError(f"selector must be 'current', 'all', a number or a list of names, not {selector!r}")
    return raw.join(files, ["sql_instance", "session", "file_name"], "left_semi")


def request_selectors(requests: DataFrame) -> DataFrame:
    """One row per request and session with its selector classified as
    ``current``, ``all``, ``nth`` (with ``n``) or ``named``."""
    rows = requests.select(
        "request_id",
        "sql_instance",
        F.explode(
            F.array(
                F.struct(F.lit(S.HEALTH_SESSION).alias("session"), F.col("system_health_file").alias("selector")),
                F.struct(F.lit(S.AVAILABILITY_SESSION).alias("session"), F.col("always_on_file").alias("selector")),
            )
        ).alias("s"),
    ).select("request_id", "sql_instance", "s.session", "s.selector")
    t = F.trim(F.col("selector"))
    kind = (
        F.when(F.col("selector").isNull() | (F.lower(t) == F.lit("current")), F.lit("current"))
        .when(t == F.lit("*"), F.lit("all"))
        .when(t.rlike(_INTEGER_SELECTOR), F.lit("nth"))
        .otherwise(F.lit("named"))
    )
    return rows.withColumn("kind", kind).withColumn(
        "n", F.when(F.col("kind") == F.lit("nth"), t.try_cast("bigint"))
    )


def files_explicit(log_files: DataFrame, requests: DataFrame) -> DataFrame:
    """Named selectors with whether the server's listing has that file."""
    named = request_selectors(requests).filter(F.col("kind") == F.lit("named"))
    listed = (
        log_files.filter(F.col("is_file"))
        .select("sql_instance", F.col("file_name").alias("selector"))
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return named.join(listed, ["sql_instance", "selector"], "left").select(
        "request_id",
        "sql_instance",
        "session",
        F.col("selector").alias("file_name"),
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
    )


def file_selection(log_files: DataFrame, requests: DataFrame) -> DataFrame:
    """The event files each request reads, per session."""
    sel = request_selectors(requests)
    numbered = numbered_files(log_files)
    current = files_current(log_files).select(
        "sql_instance", "session", F.lit("current").alias("kind"), F.lit(None).cast("bigint").alias("n"), "file_name"
    )
    every = numbered.select(
        "sql_instance", "session", F.lit("all").alias("kind"), F.lit(None).cast("bigint").alias("n"), "file_name"
    )
    nth = numbered.select("sql_instance", "session", F.lit("nth").alias("kind"), F.col("n").cast("bigint"), "file_name")
    candidates = current.unionByName(every).unionByName(nth)
    by_rule = sel.filter(F.col("kind") != F.lit("named")).join(
        candidates,
        (sel["sql_instance"] == candidates["sql_instance"])
        & (sel["session"] == candidates["session"])
        & (sel["kind"] == candidates["kind"])
        & sel["n"].eqNullSafe(candidates["n"]),
        "inner",
    ).select(sel["request_id"], sel["sql_instance"], sel["session"], sel["selector"], candidates["file_name"])
    named = files_explicit(log_files, requests).filter(F.col("found")).join(
        sel.filter(F.col("kind") == F.lit("named")).select("request_id", "session", "selector"),
        ["request_id", "session"],
    ).select("request_id", "sql_instance", "session", "selector", "file_name")
    return by_rule.unionByName(named)


def unlisted_event_files(raw: DataFrame, log_files: DataFrame) -> DataFrame:
    """Files that still have exported events but are gone from the listing.

    Events are counted per file before the anti-join, so a busy server's
    rows are combined map-side and never shuffled one by one.
    """
    per_file = raw.groupBy("sql_instance", "session", "file_name").agg(F.count(F.lit(1)).alias("events"))
    listed = log_files.select("sql_instance", "file_name").distinct()
    return per_file.join(listed, ["sql_instance", "file_name"], "left_anti").select(
        "sql_instance", "session", "file_name", "events"
    )


# DuckDB statements over the same tables, stating the selections directly.
_EVENT_FILES_SQL = """
  SELECT DISTINCT l.sql_instance, s.session, l.file_name
  FROM log_files l, (VALUES ('system_health'), ('AlwaysOn_health')) s(session)
  WHERE l.is_file AND l.depth = 1 AND starts_with(l.file_name, s.session) AND ends_with(l.file_name, '.xel')
"""

FILES_CURRENT_SQL = f"""
WITH ev AS ({_EVENT_FILES_SQL})
SELECT sql_instance, session, max(file_name) AS file_name FROM ev GROUP BY sql_instance, session
"""

FILES_ALL_SQL = f"WITH ev AS ({_EVENT_FILES_SQL}) SELECT sql_instance, session, file_name FROM ev"

FILES_SECOND_NEWEST_SQL = f"""
WITH ev AS ({_EVENT_FILES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sql_instance, session ORDER BY file_name DESC) AS n FROM ev
)
SELECT sql_instance, session, file_name FROM ranked WHERE n = 2
"""

UNLISTED_EVENT_FILES_SQL = """
SELECT r.sql_instance, r.session, r.file_name, count(*)::BIGINT AS events
FROM raw_events r
WHERE NOT EXISTS (
  SELECT 1 FROM log_files l WHERE l.sql_instance = r.sql_instance AND l.file_name = r.file_name
)
GROUP BY r.sql_instance, r.session, r.file_name
"""
