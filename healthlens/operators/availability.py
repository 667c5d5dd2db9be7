"""Availability of databases that are kept on several replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthlens.operators.incidents import incident_events
from healthlens.session import written
from healthlens.sources.events import well_formed, with_times

SYNCHRONIZED = "SYNCHRONIZED"
DATABASE = ["sql_instance", "database_id"]


def last_event_times(raw: DataFrame, events: DataFrame) -> DataFrame:
    """The time of the last valid event of each server that ``events`` has rows of.

    Only what is as late as a server's latest row can be its last event, so little
    of the log is parsed.
    """
    latest = written(events.groupBy("sql_instance").agg(F.max("raw_time").alias("latest")), "latest")
    late = with_times(raw.select("sql_instance", "event_data")).join(latest, "sql_instance").filter("raw_time >= latest")
    return late.filter(well_formed(F.col("event_data"))).groupBy("sql_instance").agg(F.max("raw_time").alias("last_time"))


def unsynchronised_time(raw: DataFrame) -> DataFrame:
    """The longest periods in which none of a database's replicas was synchronised.

    A sweep over each database's changes: every replica adds one to the number of
    synchronised replicas when it becomes synchronised and takes it back when it
    stops being so.  Where the number is 0 there is an outage, however many replicas
    are down.  A replica counts from its first event on and keeps its last state
    until the server's last event.
    """
    states = incident_events(raw, ("replica_sync_state",)).select(
        "sql_instance", F.col("amount").alias("database_id"), F.col("detail").alias("replica"), "raw_time",
        F.coalesce(F.col("label") == SYNCHRONIZED, F.lit(False)).alias("good"),
    )
    states = written(states.filter("database_id is not null and replica is not null"), "replica-states")
    of_replica = Window.partitionBy(*DATABASE, "replica").orderBy("raw_time")
    # Of several states at one instant the bad one counts.
    instants = states.groupBy(*DATABASE, "replica", "raw_time").agg(F.min("good").cast("int").alias("good"))
    before = F.lag("good").over(of_replica)
    changes = instants.select(
        *DATABASE, "raw_time", (F.col("good") - F.coalesce(before, F.lit(0))).alias("more_good"), before.isNull().cast("int").alias("more_known")
    )
    last = last_event_times(raw, states)
    ends = states.select(*DATABASE).distinct().join(last, "sql_instance").select(
        *DATABASE, F.col("last_time").alias("raw_time"), F.lit(0).alias("more_good"), F.lit(0).alias("more_known")
    )
    by_time = Window.partitionBy(*DATABASE).orderBy("raw_time")
    line = (
        changes.unionByName(ends)
        .groupBy(*DATABASE, "raw_time")
        .agg(F.sum("more_good").alias("more_good"), F.sum("more_known").alias("more_known"))
        .withColumn("down", F.sum("more_good").over(by_time) == 0)
        .withColumn("known", F.sum("more_known").over(by_time))
        .withColumn("is_last", F.lead("raw_time").over(by_time).isNull())
        .withColumn("known_before", F.lag("known").over(by_time))
        .withColumn("was_down", F.coalesce(F.lag("down").over(by_time), F.lit(False)))
    )
    # Only where an outage begins or ends, and at the end of what is known.
    turns = line.filter(F.col("is_last") | (F.col("down") != F.col("was_down")))
    next_turn = F.lead(F.struct("raw_time", "known_before", "is_last")).over(by_time)
    return (
        turns.withColumn("next", next_turn)
        .filter("down and not was_down and next is not null")
        .select(
            *DATABASE,
            F.col("raw_time").alias("started"),
            F.col("next.raw_time").alias("ended"),
            (F.unix_millis("next.raw_time") - F.unix_millis("raw_time")).alias("duration_ms"),
            F.col("next.known_before").alias("replicas"),
            F.col("next.is_last").alias("still_open"),
        )
    )
