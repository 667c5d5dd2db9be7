"""Fleet analyses built on the report and its detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthlens.functions import expressions as E


def hourly_cpu_profile(report: DataFrame) -> DataFrame:
    """CPU use per server and hour of day over all report samples."""
    return report.groupBy("sql_instance", "event_hour").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(F.col("sql_cpu_utilization").cast("double")).alias("avg_sql_cpu"),
        F.avg(F.col("os_cpu_utilization").cast("double")).alias("avg_os_cpu"),
        F.max("sql_cpu_utilization").alias("max_sql_cpu"),
    )


def top_waits_per_server(deltas: DataFrame, k: int = 5) -> DataFrame:
    """Each server's wait types with the largest total growth of average wait."""
    totals = deltas.groupBy("sql_instance", "wait_type").agg(
        F.sum("average_wait_time_delta").alias("total_delta"), F.count(F.lit(1)).alias("appearances")
    )
    w = Window.partitionBy("sql_instance").orderBy(F.col("total_delta").desc(), F.col("wait_type").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("sql_instance", "rank", "wait_type", "total_delta", "appearances")
    )


def top_cpu_requests(requests: DataFrame, k: int = 10) -> DataFrame:
    """Each server's most CPU-expensive intensive requests.

    A rank filter over ``row_number`` lets Spark keep only the best ``k``
    rows per server in every map task before the shuffle, so a busy server
    sends ``k`` rows per task rather than all of its requests.
    """
    w = Window.partitionBy("sql_instance").orderBy(
        F.col("cpu_time_ms").desc(),
        F.col("event_time").asc(),
        F.col("session_id").asc(),
        F.col("request_id").asc(),
        F.col("task_address").asc(),
    )
    return (
        requests.filter(F.col("cpu_time_ms").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("sql_instance", "rank", "event_time", "session_id", "request_id", "command", "cpu_time_ms", "cpu_utilization")
    )


def sample_collisions(components: DataFrame) -> DataFrame:
    """Server minutes where a component was recorded more than once, with the
    number of rows and of distinct payload texts."""
    return (
        components.filter(F.col("component").isNotNull())
        .groupBy("sql_instance", "event_time", "component")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.sha2("event_data", 256)).alias("payloads"))
        .filter(F.col("rows") > 1)
    )


#: Report columns compared with a server's history.
BASELINE_METRICS = (
    "sql_cpu_utilization", "pending_tasks", "available_physical_memory", "max_wait_time_delta", "blocking_tasks_list",
)


def _metric_values(report: DataFrame, stored: bool) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in BASELINE_METRICS])
    rows = report.select("sql_instance", "event_time", F.inline(pairs)).filter(F.col("value").isNotNull())
    return rows.withColumn("stored", F.lit(stored))


def baseline_deviations(report: DataFrame, history: DataFrame, fewest: int = 10, limit: float = 3.0) -> DataFrame:
    """Report values more than ``limit`` standard deviations from the server's
    earlier stored values of the same hour of day.

    New and stored values share one window per server, metric and hour, in which
    running figures replace a join of every sample with its whole history.
    Fewer than ``fewest`` stored values are no baseline.  A value that differs from
    equal stored ones has no score but is returned.
    """
    earlier = (
        Window.partitionBy("sql_instance", "metric", E.hour_of(F.col("event_time")))
        .orderBy(F.unix_micros("event_time"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    past = F.when(F.col("stored"), F.col("value"))
    rows = _metric_values(report, False).unionByName(_metric_values(history, True)).select(
        "*",
        F.count(past).over(earlier).alias("n"),
        F.avg(past).over(earlier).alias("baseline_mean"),
        F.stddev_samp(past).over(earlier).alias("spread"),
        F.min(past).over(earlier).alias("low"),
        F.max(past).over(earlier).alias("high"),
    )
    equal = F.col("low") == F.col("high")
    scored = rows.filter(~F.col("stored") & (F.col("n") >= fewest)).withColumn(
        "baseline_stddev", F.when(equal, F.lit(0.0)).otherwise(F.col("spread"))
    ).withColumn("score", F.when(~equal, (F.col("value") - F.col("baseline_mean")) / F.col("baseline_stddev")))
    return scored.filter((F.abs("score") > limit) | (equal & (F.col("value") != F.col("low")))).select(
        "sql_instance", "event_time", "metric", "value", "baseline_mean", "baseline_stddev", "score"
    )


def server_coverage(components: DataFrame, aligned: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Per server: first and last sample minute, sampled minutes, complete and
    incomplete ones, and quarantined raw rows."""
    minutes = (
        components.filter(F.col("component").isNotNull())
        .groupBy("sql_instance")
        .agg(
            F.min("event_time").alias("first_sample"),
            F.max("event_time").alias("last_sample"),
            F.countDistinct("event_time").alias("minutes"),
        )
    )
    complete = aligned.groupBy("sql_instance").agg(F.count(F.lit(1)).alias("complete"))
    bad = quarantined.groupBy("sql_instance").agg(F.count(F.lit(1)).alias("quarantined"))
    return (
        minutes.join(complete, "sql_instance", "left")
        .join(bad, "sql_instance", "left")
        .select(
            "sql_instance",
            "first_sample",
            "last_sample",
            "minutes",
            F.coalesce("complete", F.lit(0)).cast("bigint").alias("complete"),
            (F.col("minutes") - F.coalesce("complete", F.lit(0))).cast("bigint").alias("incomplete"),
            F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"),
        )
    )
