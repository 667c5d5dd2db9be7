"""Staging the nine event feeds as one partitioned table.

Staged rows are valid events of the feeds, written once and partitioned by
session, event name and date, so later reports prune by partition instead
of re-reading every exported file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAGED = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("sql_instance", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("raw_time", T.TimestampType()),
        T.StructField("event_data", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)
STAGED_COLUMNS = ["feed", "sql_instance", "session", "object_name", "file_name", "raw_time", "event_date", "event_data"]
PARTITIONS = ["session", "object_name", "event_date"]


def staged_rows(feeds: DataFrame) -> DataFrame:
    return feeds.select(*[f.name for f in STAGED.fields])


def gathered_rows(feeds: DataFrame) -> DataFrame:
    """Staged rows of which those of a partition meet in few tasks, so that few files
    are written.  Adaptive execution splits a large partition."""
    return staged_rows(feeds).hint("rebalance", *[F.col(c) for c in PARTITIONS])


def write_staged(feeds: DataFrame, target: str) -> None:
    gathered_rows(feeds).write.partitionBy(*PARTITIONS).parquet(target)


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(STAGED).parquet(target).select(*STAGED_COLUMNS)
