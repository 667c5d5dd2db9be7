"""Reading exported events and separating valid events from malformed rows.

A raw row is a valid event when the 24 characters after its first
``timestamp="`` read ``YYYY-MM-DDTHH:MM:SS.fffZ`` and its body is a
well-formed XML document whose root element is ``event``.  Every other row is
set aside in the quarantine output with the reason, so that no later job has
to cope with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from healthlens import schemas as S
from healthlens.functions import expressions as E

_END_TAG = "</event>"

# What may hold tags that are none, and the start and end tags of event elements.
NO_TAGS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
_ROOT_IS_EVENT = r"(?s)^\s*(?:<\?xml[^>]*\?>\s*)?(?:<event[^<]*/>|<event[\s>].*</event\s*>)\s*$"
_EVENT_TAGS = r"""<event(?:[\s/](?:[^<>"']|"[^"]*"|'[^']*')*)?>|</event\s*>"""

# A tag with a name space prefix.
_PREFIXED_TAG = r"<([\p{L}_][\w.-]*):"


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Exported events from Parquet files, read with the declared schema."""
    return spark.read.schema(S.RAW_EVENTS).parquet(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def with_times(events: DataFrame) -> DataFrame:
    """Adds raw_time (NULL when the time text is not valid), the sample
    minute, its hour and its date."""
    raw_time = E.event_timestamp(F.col("event_data"))
    return (
        events.withColumn("raw_time", raw_time)
        .withColumn("event_time", E.round_to_minute(F.col("raw_time")))
        .withColumn("event_hour", E.hour_of(F.col("event_time")))
        .withColumn("event_date", E.date_of(F.col("event_time")))
    )


def _prefixes_declared(event_data: Column) -> Column:
    """True when every prefix of a tag is declared, which the parser does not check."""
    tags = F.regexp_replace(event_data, NO_TAGS, "")
    prefixes = F.regexp_extract_all(tags, F.lit(_PREFIXED_TAG), F.lit(1))
    declared = F.forall(prefixes, lambda p: F.contains(tags, F.concat(F.lit("xmlns:"), p, F.lit("="))))
    return F.when(event_data.rlike(_PREFIXED_TAG), declared).otherwise(F.lit(True))


def _one_event(event_data: Column) -> Column:
    """True when the text is one event element, with nothing but a declaration,
    comments and white space around it.  Events may be nested in its payload."""
    bare = F.regexp_replace(event_data, NO_TAGS, "")

    def follow(seen: Column, tag: Column) -> Column:
        step = F.when(tag.endswith("/>"), 0).when(tag.startswith("</"), -1).otherwise(1)
        depth = seen["depth"] + step
        return F.struct(depth.alias("depth"), (seen["roots"] + (depth == 0).cast("int")).alias("roots"))

    nothing = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))
    seen = F.aggregate(F.regexp_extract_all(bare, F.lit(_EVENT_TAGS), F.lit(0)), nothing, follow)
    # The usual form needs no pattern: one start tag that ends with a quoted value
    # begins the text, and the only end tag ends it.
    start = F.substring_index(event_data, ">", 1)
    plain = (
        start.startswith("<event ") & start.endswith('"') & ~start.endswith('="')
        & (F.instr(event_data, _END_TAG) == F.length(event_data) - len(_END_TAG) + 1)
    )
    return F.when(plain, F.lit(True)).otherwise(
        bare.rlike(_ROOT_IS_EVENT) & (seen == F.struct(F.lit(0).alias("depth"), F.lit(1).alias("roots")))
    )


def xml_is_valid(parsed: Column, event_data: Column) -> Column:
    """True when the parse found no corruption and the root element is event."""
    return parsed.getField(S.CORRUPT_RECORD).isNull() & _one_event(event_data) & _prefixes_declared(event_data)


def well_formed(event_data: Column) -> Column:
    parsed = F.from_xml(event_data, S.WELL_FORMED_EVENT, S.XML_OPTIONS)
    return xml_is_valid(parsed, event_data)


def _reason(df: DataFrame) -> Column:
    return (
        F.when(F.col("raw_time").isNull(), F.lit("timestamp"))
        .when(~well_formed(F.col("event_data")), F.lit("xml"))
    )


def event_scan(raw: DataFrame) -> DataFrame:
    """Valid events with raw_time, event_time, event_hour and event_date.

    The time check runs first and needs no parsing, so only rows with a good
    time reach the XML check.
    """
    timed = with_times(raw)
    return timed.filter(F.col("raw_time").isNotNull()).filter(well_formed(F.col("event_data")))


def event_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that are not valid events, unchanged, with the reason
    ``timestamp`` or ``xml``."""
    timed = with_times(raw)
    return (
        timed.withColumn("reason", _reason(timed))
        .filter(F.col("reason").isNotNull())
        .select(*S.RAW_COLUMNS, "reason")
    )


def write_quarantine(raw: DataFrame, target: str) -> None:
    """Adds the quarantined rows to the Parquet files below `target`, by reason."""
    event_quarantine(raw).write.mode("append").partitionBy("reason").parquet(target)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    fields = [*S.RAW_EVENTS.fields, StructField("reason", StringType())]
    return read_table(spark, target, StructType(fields))
