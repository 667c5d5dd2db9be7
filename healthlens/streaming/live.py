"""Health samples while their components still arrive.

A sample is made of four events, which may reach the log hours apart.  The stream
keeps the open samples of each server and writes a row anew whenever a
component completes or changes it, so that readers see at any time what is known
and what is missing.  Servers keep their own clocks: one that is days behind the
others loses nothing, which a watermark over the whole stream could not promise.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators import extract as X
from healthlens.plans import history as H
from healthlens.session import where_dealt
from healthlens.sources.events import xml_is_valid
from healthlens.streaming.stream import DEFAULT_LATENESS, _source

#: What a row shows of each component: column -> attribute of its payload.
METRICS = {
    S.QUERY_PROCESSING: {"max_workers": "_maxWorkers", "workers_idle": "_workersIdle", "pending_tasks": "_pendingTasks"},
    S.SYSTEM: {"sql_cpu_utilization": "_sqlCpuUtilization", "os_cpu_utilization": "_systemCpuUtilization"},
    S.RESOURCE: {"out_of_memory_exceptions": "_outOfMemoryExceptions"},
    S.IO_SUBSYSTEM: {"interval_long_ios": "_intervalLongIos"},
}
METRIC_COLUMNS = [c for columns in METRICS.values() for c in columns]
_VALUES = [T.StructField(c, T.LongType()) for c in METRIC_COLUMNS]


def _sample(time_type: T.DataType) -> T.StructType:
    return T.StructType(
        [T.StructField("sql_instance", T.StringType()), T.StructField("event_time", time_type),
         T.StructField("missing", T.ArrayType(T.StringType())), *_VALUES]
    )


LIVE_SAMPLE = _sample(T.TimestampType())
# Inside the stateful step times are epoch milliseconds, which know no time zone.
_CHANGE = _sample(T.LongType())
#: A kept component of an open sample.  Its text decides between two at one time.
_KEPT = T.StructType(
    [T.StructField("event_time", T.LongType()), T.StructField("component", T.StringType()),
     T.StructField("raw_time", T.LongType()), T.StructField("text", T.BinaryType()), *_VALUES]
)
#: Events up to half a minute later than a sample's minute belong to it.
HALF_MINUTE = E.MINUTE_MS // 2


class OpenSamples(StatefulProcessor):
    """Keeps a server's components until none that belongs to their sample can come.

    The state of a server covers the lateness, whatever the age of the stream.
    Events from before that are copies of known ones and change nothing.
    """

    def __init__(self, lateness: dt.timedelta):
        self.lateness = int(lateness.total_seconds() * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", T.StructType([T.StructField("latest", T.LongType())]))
        self.open = handle.getListState("open", _KEPT)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.clock.get()[0] if self.clock.exists() else None
        kept = {(r[0], r[1]): tuple(r) for r in self.open.get()} if self.open.exists() else {}
        latest, changed = before, set()
        for row in rows:
            if before is not None and row.raw_time < before - self.lateness:
                continue
            latest = max(latest or row.raw_time, row.raw_time)
            place = (row.event_time, row.component)
            old = kept.get(place)
            text = row.event_data.encode()
            if old is None or row.raw_time < old[2] or row.raw_time == old[2] and text < zlib.decompress(old[3]):
                kept[place] = (*place, row.raw_time, zlib.compress(text), *[row[c] for c in METRIC_COLUMNS])
                changed.add(row.event_time)
        for minute in sorted(changed):
            parts = {c: kept.get((minute, c)) for c in S.COMPONENTS}
            values = [next((v for v in column if v is not None), None) for column in zip(*[p[4:] for p in parts.values() if p])]
            missing = [c for c, p in parts.items() if p is None]
            yield Row(**dict(zip(_CHANGE.names, (key[0], minute, missing, *values))))
        if latest is not None:
            self.clock.update((latest,))
            still_open = [v for v in kept.values() if v[0] + HALF_MINUTE >= latest - self.lateness]
            if still_open:
                self.open.put(still_open)
            else:
                self.open.clear()

    def close(self) -> None:
        pass


def component_events(raw: DataFrame) -> DataFrame:
    """One row per valid event of a component, with what a live sample shows of it."""
    parsed = X.parsed_events(raw)
    metrics = []
    for component, columns in METRICS.items():
        for column, attribute in columns.items():
            value = E.parse_long(X.payload_of(component)[attribute])
            if column == "os_cpu_utilization":
                value = value - E.parse_long(X.payload_of(component)["_sqlCpuUtilization"])
            metrics.append(F.when(F.col("component") == component, value).alias(column))
    valid = where_dealt(parsed, xml_is_valid(F.col("p"), F.col("event_data")))
    times = [F.unix_millis(c).alias(c) for c in ("event_time", "raw_time")]
    return valid.select("sql_instance", "component", *times, "event_data", *metrics)


@contextmanager
def _large_state(spark: SparkSession):
    """State on disk, which keyed state of this kind needs, for queries started within."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def live_samples_stream(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str,
    lateness: dt.timedelta = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
) -> None:
    """Takes in every file that has arrived and writes the samples it changes.

    `table` is created if it is missing and holds each state that a sample went
    through; `live_samples` reads the newest.  A repeated batch replaces its own rows.
    """
    H._create(spark, table, [*LIVE_SAMPLE.fields, T.StructField("batch_id", T.LongType())], "batch_id", None)

    def write(batch: DataFrame, batch_id: int) -> None:
        H.overwrite_partition(spark, table, batch, "batch_id", str(int(batch_id)))

    changes = (
        component_events(_source(spark, source_dir, max_files_per_trigger))
        .groupBy("sql_instance")
        .transformWithState(OpenSamples(lateness), _CHANGE, "Update", "None")
        .withColumn("event_time", F.timestamp_millis("event_time"))
    )
    with _large_state(spark):
        query = (
            changes.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()


def live_samples(spark: SparkSession, table: str) -> DataFrame:
    """One row per server and sample minute as known now: the components still
    `missing`, and the metrics of the others."""
    newest = F.max_by(F.struct(*[f.name for f in LIVE_SAMPLE.fields]), "batch_id").alias("s")
    return spark.table(table).groupBy("sql_instance", "event_time").agg(newest).select("s.*")
