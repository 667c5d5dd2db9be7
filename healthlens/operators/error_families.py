"""Kinds of error messages, mined from the messages themselves.

Messages of one kind differ in names and numbers.  Among messages with the same
error number and number of words, a word that many share at its place belongs to
the kind; the others are gaps.  No list of patterns is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlens.operators.incidents import incident_events
from healthlens.session import written

ERROR_FEEDS = ("errors", "availability_errors")
GAP = "<*>"
#: A word stays if all messages of its group have it, or this share and this number of them.
SHARE, LEAST = 5, 10


def frequent_words(messages: DataFrame) -> DataFrame:
    """Per ``family`` of messages the words that stay, each with its place.

    At most SHARE words can stay at a place, so a family's row is small.
    """
    different = messages.select("family", "message", "words").distinct()
    totals = different.groupBy("family").agg(F.count("*").alias("total"))
    counts = different.select("family", F.posexplode("words").alias("place", "word")).groupBy("family", "place", "word").agg(F.count("*").alias("n"))
    common = counts.join(totals, "family").filter(
        (F.col("n") == F.col("total")) | ((F.col("n") >= LEAST) & (F.col("n") * SHARE >= F.col("total")))
    )
    return common.groupBy("family").agg(F.collect_list(F.struct("place", "word")).alias("common"))


def error_families(raw: DataFrame) -> DataFrame:
    """How often, where and since when each kind of error message occurs.

    ``template`` has a kind's words, with ``<*>`` for those that vary.  Events
    recorded in both sessions count once; those without a word are left out.
    """
    events = incident_events(raw, ERROR_FEEDS, once_in=()).select(
        "sql_instance", "raw_time", F.col("label").alias("error_number"), F.col("amount").alias("severity"), F.col("detail").alias("message"),
        F.filter(F.split("detail", "[ \t\r\n]+"), lambda w: w != "").alias("words"),
    )
    # As a struct, a missing error number equals another.
    family = F.struct("error_number", F.size("words").alias("size")).alias("family")
    events = written(events.filter(F.size("words") > 0).select("*", family), "error-messages")
    joined = events.join(written(frequent_words(events), "frequent-words"), "family", "left")
    known = F.coalesce("common", F.array().cast("array<struct<place:int,word:string>>"))
    words = F.transform("words", lambda w, i: F.when(F.array_contains(known, F.struct(i.alias("place"), w.alias("word"))), w).otherwise(GAP))
    return (
        joined.select("*", F.array_join(words, " ").alias("template"))
        .groupBy("error_number", "template")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("sql_instance").alias("servers"),
            F.min("raw_time").alias("first_seen"),
            F.max("raw_time").alias("last_seen"),
            F.max("severity").alias("highest_severity"),
        )
    )
