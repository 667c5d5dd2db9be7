"""Session settings the jobs rely on, and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "healthlens", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Where it names none, as in tests, a folder in the warehouse is used, which
    all executors reach too.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/healthlens-{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows as they are now, written once to the shared checkpoint folder.

    Several branches of a plan can read them without running what made them
    again, lost executors cost nothing, and as nothing is cached by plan, the
    next call sees whatever has arrived since.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written once as Parquet files in the shared scratch folder.

    Unlike after a checkpoint, Spark knows their size when it decides whether to
    broadcast them, and reads only the columns that are used.
    """
    target = scratch_path(df.sparkSession, name)
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def where_dealt(df: DataFrame, condition: Column) -> DataFrame:
    """The rows that meet a costly condition, tested where the rows have been dealt out to.

    Spark tests a filter before it deals rows out, so that a single large file would
    keep one task busy.  An explode stays in its place.
    """
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_met")).drop("_met")


def in_small_parts(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by the keys to the session's number of shuffle partitions.

    Adaptive execution merges partitions by their compressed size, and repetitive rows
    grow many times over when they are sorted.  A number that is asked for stays.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
