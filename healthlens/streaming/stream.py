"""Structured Streaming: staging feeds and keeping the history current.

Both jobs read exported event files as they arrive.  The staging job is a
plain file-sink query, whose commit log makes every batch land exactly once.
The history job stages each micro-batch, together with the earlier events that
are still needed, under its batch id and runs the incremental history load over
them.  A replayed batch overwrites its own rows, and what came before the last
two batches is dropped, so the work of a batch does not grow with the stream's
age.  Samples whose later data may still be on its way are held back until the
stream has moved past them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthlens import schemas as S
from healthlens.operators.feeds import all_feeds
from healthlens.plans import history as H
from healthlens.plans.staging import PARTITIONS, gathered_rows
from healthlens.session import scratch_path
from healthlens.sources.events import event_scan

DEFAULT_LATENESS = dt.timedelta(hours=4)


def _source(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(S.RAW_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def stage_events_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Stages the nine feeds of newly arrived files until none are left."""
    feeds = gathered_rows(all_feeds(_source(spark, source_dir, max_files_per_trigger), spread=True))
    query = (
        feeds.writeStream.format("parquet")
        .partitionBy(*PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def _create_staging(spark: SparkSession, staging: str, location: str | None) -> None:
    fields = list(S.RAW_EVENTS.fields) + [T.StructField("batch_id", T.LongType())]
    H._create(spark, staging, fields, "batch_id", location)


def _ready_before(staged: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Per server, the time up to which its samples are complete: `lateness`
    before its latest valid event in the health session, which holds everything
    a sample is made of.  Other sessions' files come at their own times."""
    seconds = int(lateness.total_seconds())
    return (
        event_scan(staged.filter(F.col("session") == S.HEALTH_SESSION))
        .groupBy("sql_instance")
        .agg(F.max("raw_time").alias("latest"))
        .select("sql_instance", (F.col("latest") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))).alias("ready_before"))
    )


def _write(rows: DataFrame) -> str:
    target = scratch_path(rows.sparkSession, "open-events")
    rows.write.parquet(target)
    return target


def history_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    staging_table: str,
    staging_location: str | None = None,
    retention_days: int | None = 30,
    now=None,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
    source_complete: bool = False,
) -> None:
    """Consumes every file that has arrived so far.

    Samples newer than ``lateness`` before a server's latest event stay
    staged until later files move past them; with ``source_complete`` (no
    more files will come) they are loaded at the end as well.
    """
    H.history_create(spark, table)
    _create_staging(spark, staging_table, staging_location)

    state = H.ensure_wait_state(spark, table)

    def staged(batch_id: int) -> DataFrame:
        return spark.table(staging_table).filter(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")

    def batches() -> list[int]:
        return sorted(int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {staging_table}").collect())

    def process(batch: DataFrame, batch_id: int) -> None:
        needed = H.not_yet_read(staged(batch_id - 1), spark.table(state)).select(*S.RAW_COLUMNS)
        # The batch belongs to a session of its own, so what is added to it is read there.
        earlier = batch.sparkSession.read.schema(S.RAW_EVENTS).parquet(_write(needed))
        H.overwrite_partition(spark, staging_table, batch.select(*S.RAW_COLUMNS).unionByName(earlier), "batch_id", str(int(batch_id)))
        H.drop_partitions(spark, staging_table, "batch_id", [str(b) for b in batches() if b < batch_id - 1])
        events = staged(batch_id)
        H.history_load(spark, events, table, retention_days, now, ready_before=_ready_before(events, lateness))

    query = (
        _source(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if source_complete:
        for latest in batches()[-1:]:
            H.history_load(spark, staged(latest), table, retention_days, now)
