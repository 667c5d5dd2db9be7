"""The history table: one stored report row per server and sample minute.

The table is a catalog table of Parquet files partitioned by ``event_date``.
Loads are incremental: a server resumes after its latest stored minute, only
rows with new keys are appended, and expired date partitions are dropped
afterwards.  Every step can be retried: the key check makes a repeated
append add nothing, and retention is idempotent.

Wait increases need each wait type's previous appearance, which may lie in
an event file that has since rolled out of the log.  Each load therefore
also stores every wait type's last appearance in a companion table
(``<table>_wait_state``), and the next load uses a stored appearance whenever
its input no longer holds an earlier one.  It is written after the report rows:
should a load end between the two, the next one starts from the older state,
reads the events since then again and finds the rows stored.  A row without a wait
type marks the minute up to which a server's events have been read, so that
servers without waits resume there too.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators import extract as X
from healthlens.operators import timeseries as W
from healthlens.plans.report import report_from_samples
from healthlens.session import checkpointed, written

KEY = ["sql_instance", "event_time"]
RESUME_DEFAULT = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
WAIT_STATE_COLUMNS = ["sql_instance", "event_time", "wait_type", "waits", "average_wait_time", "max_wait_time", "top_waits_group"]


def _ddl(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def _create(spark: SparkSession, table: str, fields, partition: str | None, location: str | None) -> bool:
    if spark.catalog.tableExists(table):
        return False
    parts = f" PARTITIONED BY (`{partition}`)" if partition else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(fields)}) USING parquet{parts}{loc}")
    if partition and location and _exists(spark, location):
        # Files already at the location become the table's content.
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return True


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def table_location(spark: SparkSession, table: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def history_create(spark: SparkSession, table: str, location: str | None = None) -> bool:
    """Creates the history table with its fixed schema if it is missing.

    An existing table is never touched.  With ``location``, Parquet files
    already there are taken as the table's rows.  Returns whether the table
    was created.
    """
    return _create(spark, table, S.HISTORY.fields, "event_date", location)


def wait_state_table(table: str) -> str:
    return f"{table}_wait_state"


def ensure_wait_state(spark: SparkSession, table: str) -> str:
    state = wait_state_table(table)
    if not spark.catalog.tableExists(state):
        loc = table_location(spark, table)
        location = f"{loc.rstrip('/')}_wait_state" if loc else None
        wait_fields = [f for f in _wait_fields()]
        _create(spark, state, wait_fields, None, location)
    return state


def _wait_fields():
    from pyspark.sql import types as T

    types = {"sql_instance": T.StringType(), "event_time": T.TimestampType(), "wait_type": T.StringType(),
             "top_waits_group": T.StringType()}
    return [T.StructField(c, types.get(c, T.LongType())) for c in WAIT_STATE_COLUMNS]


def history_resume(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Per server of the input: the latest stored minute and the resume time
    (one second later, or 2000-01-01 when nothing is stored)."""
    servers = raw.select("sql_instance").distinct()
    last = history.groupBy("sql_instance").agg(F.max("event_time").alias("last_stored"))
    return servers.join(last, "sql_instance", "left").select(
        "sql_instance",
        "last_stored",
        F.coalesce(
            F.col("last_stored") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(1)),
            E.ts_lit(RESUME_DEFAULT),
        ).alias("date_from"),
    )


def history_key_check(report: DataFrame, history: DataFrame) -> DataFrame:
    """Marks each report row ``stored`` when its key is already in the
    history, else ``new``."""
    stored = history.select(*KEY).distinct().withColumn("stored", F.lit(True))
    return report.select(*KEY).join(stored, KEY, "left").select(
        *KEY, F.when(F.col("stored"), F.lit("stored")).otherwise(F.lit("new")).alias("status")
    )


def _as_history_rows(report: DataFrame) -> DataFrame:
    cols = []
    for f in S.HISTORY.fields:
        if f.name == "event_date":
            cols.append(E.date_of(F.col("event_time")).alias("event_date"))
        elif f.name in report.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return report.select(*cols)


def history_append(spark: SparkSession, table: str, report: DataFrame) -> None:
    """Appends report rows, matching columns by name; no key check."""
    _as_history_rows(report).sortWithinPartitions("event_date", *KEY).write.insertInto(table)


def overwrite_partition(spark: SparkSession, table: str, rows: DataFrame, column: str, value_sql: str) -> None:
    """Replaces one partition of a catalog table with ``rows``; the other
    partitions are untouched whatever the session's overwrite mode."""
    # The rows' own session sees the view; inside a streaming batch that is
    # not the session the job was started with.
    session = rows.sparkSession
    view = f"rows_{uuid.uuid4().hex}"
    columns = [c for c in session.table(table).columns if c != column]
    rows.select(*columns).createOrReplaceTempView(view)
    try:
        names = ", ".join(f"`{c}`" for c in columns)
        session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {value_sql}) SELECT {names} FROM {view}")
    finally:
        session.catalog.dropTempView(view)


def drop_partitions(spark: SparkSession, table: str, column: str, values_sql: list[str]) -> None:
    """Empties partitions, then drops them.

    Dropping alone would leave the files of a table with its own location, and the
    next table made there would list them again.
    """
    nothing = spark.createDataFrame([], spark.table(table).schema)
    for value in values_sql:
        overwrite_partition(spark, table, nothing, column, value)
    if values_sql:
        specs = ", ".join(f"PARTITION (`{column}` = {value})" for value in values_sql)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def oldest_kept(retention_days: int | None, now=None) -> dt.datetime | None:
    """`now` minus `retention_days`; None for NULL, 0 or less, which keep all."""
    if retention_days is None or retention_days <= 0:
        return None
    return E.to_utc(now, dt.datetime.now(dt.timezone.utc)) - dt.timedelta(days=retention_days)


def history_retention(spark: SparkSession, table: str, retention_days: int | None, now=None) -> None:
    """Removes rows older than ``now`` minus ``retention_days``, for every
    server; a row exactly at the bound stays.  NULL, 0 or less keeps all.

    Whole expired date partitions are dropped through the catalog; the one
    partition the bound falls inside is rewritten with its surviving rows.
    """
    bound = oldest_kept(retention_days, now)
    if bound is None:
        return
    bound_date = bound.date()
    partitions = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    dates = sorted(dt.date.fromisoformat(p) for p in partitions if p != "__HIVE_DEFAULT_PARTITION__")
    expired = [d for d in dates if d < bound_date]
    if bound > dt.datetime.combine(bound_date, dt.time(), dt.timezone.utc) and bound_date in dates:
        part = spark.table(table).filter(F.col("event_date") == F.lit(bound_date))
        survivors = part.filter(F.col("event_time") >= E.ts_lit(bound)).transform(checkpointed)
        if survivors.isEmpty():
            expired.append(bound_date)
        else:
            overwrite_partition(spark, table, survivors, "event_date", f"DATE'{bound_date.isoformat()}'")
    drop_partitions(spark, table, "event_date", [f"DATE'{d.isoformat()}'" for d in expired])


def _stored_waits(stored: DataFrame, waits: DataFrame) -> DataFrame:
    """Stored last appearances for wait types whose input holds no
    appearance at or before them."""
    w = Window.partitionBy("sql_instance", "wait_type").orderBy(F.col("event_time").desc())
    known = stored.filter(F.col("wait_type").isNotNull())
    latest = known.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == 1).drop("rn")
    earliest = waits.filter(F.col("wait_type").isNotNull()).groupBy("sql_instance", "wait_type").agg(
        F.min("event_time").alias("first_seen")
    )
    return (
        latest.join(earliest, ["sql_instance", "wait_type"], "left")
        .filter(F.col("first_seen").isNull() | (F.col("first_seen") > F.col("event_time")))
        .select(*WAIT_STATE_COLUMNS)
    )


def _last_waits(waits: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Each wait type's last appearance at or before its server's cut-off.

    Later appearances belong to samples that are not stored yet and will be read
    again by the load that stores them.
    """
    order = F.struct("event_time", "waits", "average_wait_time", "max_wait_time")
    return (
        waits.join(cutoffs, "sql_instance")
        .filter(F.col("event_time") <= F.col("cutoff"))
        .groupBy("sql_instance", "wait_type")
        .agg(F.max_by(F.struct(*WAIT_STATE_COLUMNS), order).alias("s"))
        .select("s.*")
    )


def _marks(servers: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The rows that mark how far the events of these servers have been read."""
    marked = servers.distinct().join(cutoffs, "sql_instance")
    values = {"event_time": F.col("cutoff")}
    return marked.select(*[values.get(f.name, F.lit(None) if f.name != "sql_instance" else F.col(f.name)).cast(f.dataType).alias(f.name) for f in _wait_fields()])


def wait_state(spark: SparkSession, table: str) -> DataFrame:
    """Each wait type's last appearance, as the next load pairs with it."""
    return spark.table(wait_state_table(table)).filter(F.col("wait_type").isNotNull())


def not_yet_read(raw: DataFrame, state: DataFrame) -> DataFrame:
    """Raw rows from the minute on up to which each server's events have been read:
    what came before is in the state already, so it need not be parsed again.

    The servers' times are written first, so that Spark knows their size when it
    decides whether to broadcast them.
    """
    latest = state.groupBy("sql_instance").agg(F.max("event_time").alias("resume_at"))
    minute = E.round_to_minute(E.event_timestamp(F.col("event_data")))
    return (
        raw.join(written(latest, "resume"), "sql_instance", "left")
        .filter(F.col("resume_at").isNull() | (minute >= F.col("resume_at")))
        .drop("resume_at")
    )


def history_load(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    retention_days: int | None = 30,
    now=None,
    date_from=None,
    date_to=None,
    include_xml: bool = True,
    ready_before: DataFrame | None = None,
    in_order: bool = True,
) -> None:
    """Incremental load: create, resume per server, append new keys, expire.

    Without ``date_from`` each server resumes after its latest stored minute.
    Earlier events that a load has seen are skipped before they are parsed, as the
    stored waits stand for them.  That needs each server's events to reach the
    loads in the order of their times; where they may not, as when loads choose
    different files, ``in_order=False`` reads the whole input.  ``ready_before`` (sql_instance,
    ready_before) optionally holds back samples at or after a per-server
    minute, for streaming loads whose later data may still arrive.
    """
    history_create(spark, table)
    if date_from is None and in_order:
        raw = not_yet_read(raw, spark.table(ensure_wait_state(spark, table)))
    samples = checkpointed(X.sample_rows(raw, date_from, date_to))
    scheduler = W.scheduler_events(raw, date_from, date_to) if include_xml else None
    load_samples(spark, samples, scheduler, table, retention_days, now, date_from, ready_before)


def load_samples(
    spark: SparkSession,
    samples: DataFrame,
    scheduler: DataFrame | None,
    table: str,
    retention_days: int | None = 30,
    now=None,
    date_from=None,
    ready_before: DataFrame | None = None,
) -> None:
    """The load of `history_load` from sample rows and scheduler events on; without
    the latter the rows are stored without XML."""
    history_create(spark, table)
    state = ensure_wait_state(spark, table)
    bound = oldest_kept(retention_days, now)
    new, last = load_outcome(samples, scheduler, spark.table(table), spark.table(state), bound, date_from, ready_before)
    history_append(spark, table, new)
    last.write.insertInto(state, overwrite=True)
    history_retention(spark, table, retention_days, now)


def load_outcome(
    samples: DataFrame,
    scheduler: DataFrame | None,
    history: DataFrame,
    stored: DataFrame,
    bound: dt.datetime | None = None,
    date_from=None,
    ready_before: DataFrame | None = None,
    starts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The report rows that a load adds to `history`, and the wait state it leaves,
    given the state `stored` before and the oldest time `bound` that is kept.

    ``starts`` (sql_instance, cutoff) loads a time range of its own for each server,
    as ``date_from`` does for all.
    """
    cutoffs = history.groupBy("sql_instance").agg(F.max("event_time").alias("cutoff"))
    waits = X.wait_details(samples)
    resumes = date_from is None and starts is None
    report = report_from_samples(
        samples, scheduler, date_from, include_xml=scheduler is not None, floors=cutoffs if resumes else starts,
        # A load of a time range gives what the report over that range gives.
        extra_waits=_stored_waits(stored, waits) if resumes else None,
    )
    new = report.join(cutoffs, "sql_instance", "left")
    if resumes:
        new = new.filter(F.col("cutoff").isNull() | (F.col("event_time") > F.col("cutoff")))
    new = new.drop("cutoff")
    if ready_before is not None:
        new = new.join(ready_before, "sql_instance", "inner").filter(
            F.col("event_time") < F.col("ready_before")
        ).drop("ready_before")
        # Earlier waits of the others may still arrive.
        waits = waits.join(ready_before, "sql_instance").filter(F.col("event_time") < F.col("ready_before"))
    new = new.join(history.select(*KEY), KEY, "left_anti").transform(checkpointed)
    reached = cutoffs.unionByName(new.select("sql_instance", F.col("event_time").alias("cutoff")))
    reached = reached.groupBy("sql_instance").agg(F.max("cutoff").alias("cutoff"))
    if bound is not None:
        # A server whose rows have all expired starts anew.
        reached = reached.filter(F.col("cutoff") >= E.ts_lit(bound))
    known = stored.select(*WAIT_STATE_COLUMNS)
    if resumes:
        known = known.unionByName(_marks(samples.select("sql_instance"), reached))
    else:
        # A load of a time range has not seen all earlier waits of a new server.
        waits = waits.join(stored.select("sql_instance").distinct(), "sql_instance", "left_semi")
    known = known.unionByName(waits.filter(F.col("wait_type").isNotNull()).select(*WAIT_STATE_COLUMNS))
    return new, _last_waits(known, reached).select(*WAIT_STATE_COLUMNS).transform(checkpointed)


# DuckDB statements over the same tables for the stored-table jobs.
HISTORY_RESUME_SQL = """
WITH servers AS (SELECT DISTINCT sql_instance FROM raw_events),
last AS (SELECT sql_instance, max(event_time) AS last_stored FROM diag_history GROUP BY sql_instance)
SELECT s.sql_instance, l.last_stored,
       coalesce(l.last_stored + INTERVAL 1 SECOND, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS date_from
FROM servers s LEFT JOIN last l USING (sql_instance)
"""

HISTORY_RETENTION_SQL = """
SELECT * FROM diag_history WHERE event_time >= TIMESTAMPTZ '2026-09-20 00:00:00+00'
"""

HISTORY_CREATE_SQL = """
SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM diag_history
"""
