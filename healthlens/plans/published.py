"""A history table whose loads readers see whole or not at all.

The table that readers use is a view.  Each load writes the dates it changes as
new partitions, named after the load, beside those in use, and then replaces the
view: one step of the catalog, in which new rows appear and expired ones vanish
for all servers together.  The view's properties also name the wait state that
belongs to its rows.  A load that stops before this step leaves partitions that no view
names; the next load starts from the same rows and clears them away.

Loads of one table must not run at the same time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators import extract as X
from healthlens.operators import timeseries as W
from healthlens.plans import history as H
from healthlens.session import checkpointed

_LOAD = T.StructField("load", T.StringType())
_DATES, _WAITS, _BEFORE = "healthlens.dates", "healthlens.waits", "healthlens.before"


@dataclass(frozen=True)
class Publication:
    """What readers of `table` see: the load that wrote each date's rows, and the
    load that wrote the wait state.  `before` names the loads of the publication
    it replaces, whose readers may still be at work."""

    table: str
    dates: dict[str, str]
    waits: str
    before: tuple[str, ...] = ()

    @property
    def loads(self) -> tuple[str, ...]:
        return tuple(sorted({*self.dates.values(), self.waits}))


def rows_table(table: str) -> str:
    return f"{table}_rows"


def waits_table(table: str) -> str:
    return f"{table}_waits"


def publish(spark: SparkSession, new: Publication) -> None:
    """Lets readers see the publication, in one step."""
    by_load: dict[str, list[str]] = {}
    for date, load in new.dates.items():
        by_load.setdefault(load, []).append(f"DATE'{date}'")
    chosen = " OR ".join(f"(`load` = '{load}' AND event_date IN ({', '.join(dates)}))" for load, dates in sorted(by_load.items()))
    properties = {_DATES: ",".join(f"{d}={v}" for d, v in sorted(new.dates.items())), _WAITS: new.waits, _BEFORE: ",".join(new.before)}
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    columns = ", ".join(f"`{c}`" for c in S.HISTORY_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {new.table} TBLPROPERTIES ({listed}) AS "
        f"SELECT {columns} FROM {rows_table(new.table)} WHERE {chosen or 'false'}"
    )


def current(spark: SparkSession, table: str) -> Publication:
    """The publication that readers see now."""
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    dates = dict(d.split("=") for d in found[_DATES].split(",") if d)
    return Publication(table, dates, found[_WAITS], tuple(filter(None, found[_BEFORE].split(","))))


def wait_state(spark: SparkSession, table: str) -> DataFrame:
    """The wait state published together with the rows."""
    return spark.table(waits_table(table)).filter(F.col("load") == current(spark, table).waits).drop("load")


def _partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    names = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return [dict(part.split("=", 1) for part in name.split("/")) for name in names]


def _write(spark: SparkSession, table: str, load: str, rows: DataFrame) -> dict[str, str]:
    """Writes rows as partitions of the load; returns the dates that got any."""
    dated = rows.select(*S.HISTORY_COLUMNS, F.lit(load).alias("load"))
    dated.sortWithinPartitions("event_date", *H.KEY).write.insertInto(rows_table(table))
    return {p["event_date"]: load for p in _partitions(spark, rows_table(table)) if p["load"] == load}


def _new_load() -> str:
    # A name of its own, so that what a stopped load has written never mixes with later rows.
    return uuid.uuid4().hex


def create_published(spark: SparkSession, table: str, rows: DataFrame | None = None) -> None:
    """Creates the published table if it is missing, with these report rows.  An existing one is
    never touched."""
    if spark.catalog.tableExists(table):
        return
    for name, fields, parts in (
        (rows_table(table), [*S.HISTORY.fields, _LOAD], "event_date, `load`"),
        (waits_table(table), [*H._wait_fields(), _LOAD], "`load`"),
    ):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({H._ddl(fields)}) USING parquet PARTITIONED BY ({parts})")
    load = _new_load()
    dates = _write(spark, table, load, H._as_history_rows(rows)) if rows is not None else {}
    publish(spark, Publication(table, dates, load))


def prepare_load(
    spark: SparkSession, raw: DataFrame, table: str, retention_days: int | None = 30, now=None, include_xml: bool = True
) -> Publication:
    """An incremental load up to the step that lets readers see it, which is
    `publish`.  Dates without new or expired rows are not written again."""
    old, load = current(spark, table), _new_load()
    stored = wait_state(spark, table)
    history = spark.table(table)
    raw = H.not_yet_read(raw, stored)
    bound = H.oldest_kept(retention_days, now)
    scheduler = W.scheduler_events(raw) if include_xml else None
    new, waits = H.load_outcome(checkpointed(X.sample_rows(raw)), scheduler, history, stored, bound)
    added = H._as_history_rows(new)
    changed = {r.event_date.isoformat() for r in added.select("event_date").distinct().collect()}
    kept = dict(old.dates)
    if bound is not None:
        changed |= {bound.date().isoformat()} & set(kept)
        kept = {d: v for d, v in kept.items() if d >= bound.date().isoformat()}
    rewritten = history.filter(F.col("event_date").isin([E.to_utc(d, None).date() for d in sorted(changed)])).unionByName(added)
    if bound is not None:
        rewritten = rewritten.filter(F.col("event_time") >= E.ts_lit(bound))
    written = _write(spark, table, load, rewritten) if changed else {}
    waits.select("*", F.lit(load).alias("load")).write.insertInto(waits_table(table))
    return Publication(table, {d: v for d, v in kept.items() if d not in changed} | written, load, old.loads)


def clear_unpublished(spark: SparkSession, table: str) -> None:
    """Drops the partitions that neither the current publication nor the one
    before it names, also those of loads that stopped."""
    now = current(spark, table)
    for name in (rows_table(table), waits_table(table)):
        unused = [p for p in _partitions(spark, name) if p["load"] not in {*now.loads, *now.before}]
        specs = ["PARTITION (" + ", ".join(f"`{k}` = '{v}'" for k, v in p.items()) + ")" for p in unused]
        if specs:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs)}")


def published_load(
    spark: SparkSession, raw: DataFrame, table: str, retention_days: int | None = 30, now=None, include_xml: bool = True
) -> None:
    """The incremental load of `history_load` into a published table: readers see
    the table before it or after it, never a mixture, wherever it stops, and the
    next load makes a stopped one good."""
    create_published(spark, table)
    publish(spark, prepare_load(spark, raw, table, retention_days, now, include_xml))
    clear_unpublished(spark, table)
