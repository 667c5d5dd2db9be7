import uuid

from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.plans import history as H
from healthlens.plans import report as R
from healthlens.session import scratch_path
from healthlens.sources import events as EV

NOW = "2026-10-20T00:00:00Z"


def _seed(spark, tables):
    location = scratch_path(spark, "test-history")
    stored = EV.read_table(spark, f"{tables}/diag_history.parquet", S.REPORT)
    stored.withColumn("event_date", E.date_of(F.col("event_time"))).select(*S.HISTORY_COLUMNS).write.partitionBy(
        "event_date"
    ).parquet(location)
    table = f"t_history_{uuid.uuid4().hex[:8]}"
    assert H.history_create(spark, table, location)
    assert not H.history_create(spark, table, location)
    return table, stored


def test_create_and_retention(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    table, stored = _seed(spark, tables)
    assert spark.table(table).count() == stored.count()
    H.history_retention(spark, table, 0, NOW)
    assert spark.table(table).count() == stored.count()
    H.history_retention(spark, table, 30, NOW)
    bound = E.ts_lit(E.to_utc("2026-09-20T00:00:00Z", E.OPEN_FROM))
    want = stored.filter(F.col("event_time") >= bound)
    got = spark.table(table).select(*S.REPORT_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_retention_inside_a_day(spark, data_dir):
    table, stored = _seed(spark, f"{data_dir}/sf0.001")
    H.history_retention(spark, table, 30, "2026-10-20T12:30:00Z")
    bound = E.ts_lit(E.to_utc("2026-09-20T12:30:00Z", E.OPEN_FROM))
    want = stored.filter(F.col("event_time") >= bound)
    got = spark.table(table).select(*S.REPORT_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_load_is_idempotent_and_keyed(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    table, stored = _seed(spark, tables)
    raw = EV.read_raw_events(spark, f"{tables}/raw_events.parquet")
    H.history_load(spark, raw, table, 30, NOW)
    first = spark.table(table).select(*S.REPORT_COLUMNS).cache()
    assert first.groupBy("sql_instance", "event_time").count().filter("count > 1").count() == 0
    H.history_load(spark, raw, table, 30, NOW)
    again = spark.table(table).select(*S.REPORT_COLUMNS)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    # New rows are report rows after each server's stored cut-off.
    cut = stored.groupBy("sql_instance").agg(F.max("event_time").alias("cutoff"))
    rep = R.health_report_compact(raw).join(cut, "sql_instance", "left").filter(
        F.col("cutoff").isNull() | (F.col("event_time") > F.col("cutoff"))
    )
    new = first.join(stored.select("sql_instance", "event_time"), ["sql_instance", "event_time"], "left_anti")
    assert new.count() == rep.filter(F.col("event_time") >= F.lit("2026-09-20").cast("timestamp")).count()
