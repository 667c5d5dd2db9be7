"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time arithmetic works on epoch milliseconds, which keeps
minute rounding, hours and dates independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_MARKER = 'timestamp="'
# The exact text form of an event time: 24 characters, UTC, milliseconds.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Rounding offset: 29.998 s rounds down, 29.999 s rounds up.
ROUNDING_OFFSET_MS = 30_001

OPEN_FROM = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
OPEN_TO = dt.datetime(2099, 12, 31, tzinfo=dt.timezone.utc)


def to_utc(value: dt.datetime | dt.date | str | None, default: dt.datetime) -> dt.datetime:
    """A range bound as an aware UTC datetime; naive values are taken as UTC."""
    if value is None:
        return default
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def timestamp_text(event_data: Column) -> Column:
    """The 24 characters after the first ``timestamp="``, NULL without one."""
    pos = F.instr(event_data, TIMESTAMP_MARKER)
    return F.when(pos > 0, F.substring(event_data, pos + len(TIMESTAMP_MARKER), 24))


def event_timestamp(event_data: Column) -> Column:
    """Raw event time read from the text, without parsing the XML.

    NULL unless the text has exactly the form ``YYYY-MM-DDTHH:MM:SS.fffZ``
    and names a real instant.
    """
    text = timestamp_text(event_data)
    return F.when(
        text.rlike(TIMESTAMP_TEXT_PATTERN), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    )


def _floor_to(ms: Column, step: int) -> Column:
    return ms - F.pmod(ms, F.lit(step))


def round_to_minute(ts: Column) -> Column:
    """Nearest minute of a timestamp: plus 30.001 s, truncated to the minute."""
    ms = F.unix_millis(ts) + F.lit(ROUNDING_OFFSET_MS)
    return F.timestamp_millis(_floor_to(ms, MINUTE_MS))


def hour_of(ts: Column) -> Column:
    """UTC hour of day, 0-23."""
    ms = F.unix_millis(ts)
    return (F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def date_of(ts: Column) -> Column:
    """UTC calendar date."""
    ms = F.unix_millis(ts)
    return F.date_from_unix_date((_floor_to(ms, DAY_MS) / F.lit(DAY_MS)).cast("int"))


def minus_days(ts: Column, days: int) -> Column:
    return ts - F.make_dt_interval(F.lit(days))


def time_bucket(ts: Column, bucket_ms: int) -> Column:
    """Index of the fixed-size time bucket holding ``ts``."""
    ms = F.unix_millis(ts)
    return (_floor_to(ms, bucket_ms) / F.lit(bucket_ms)).cast("long")


_INTEGER_TEXT = r"^-?[0-9]+$"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _parsed(text: Column, dtype: str) -> Column:
    # Nearly all numbers have no white space around them and need no trimming.
    t = _trimmed(text)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(dtype)).when(t.rlike(_INTEGER_TEXT), t.try_cast(dtype))


def parse_long(text: Column) -> Column:
    """Attribute text as bigint: an optional minus and digits after trimming
    white space, NULL otherwise or when the number does not fit."""
    return _parsed(text, "bigint")


def parse_int(text: Column) -> Column:
    return _parsed(text, "int")


def positive_delta(current: Column, previous: Column) -> Column:
    """Increase from ``previous`` to ``current``; 0 when it is not positive
    or either side is NULL."""
    return F.when(current > previous, current - previous).otherwise(F.lit(0).cast("bigint"))


def integer_average(column: str) -> Column:
    """Mean of the non-NULL values of a column, truncated toward zero; NULL if
    there are none.  Integral division keeps bigint precision."""
    return F.expr(f"sum(`{column}`) div count(`{column}`)")


def zero_fill(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def sum_non_null(values: Column) -> Column:
    """Sum of the non-NULL elements of an array of bigint; NULL when none."""
    return F.aggregate(
        values,
        F.lit(None).cast("bigint"),
        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0).cast("bigint")) + x),
    )


def xml_element_pattern(tag: str) -> str:
    """Regular expression for one element and its subtree, by tag name.

    Handles normal, self-closing and missing elements and keeps the source
    text (entities included).  It assumes the element does not nest inside
    itself, which holds for every element this library cuts out.
    """
    return rf"(?s)<{tag}(?:\s[^>]*?)?(?:/>|(?<!/)>.*?</{tag}\s*>)"


def xml_fragment(xml: Column, tag: str) -> Column:
    """The first ``tag`` element with its subtree as source text; NULL if absent."""
    return F.nullif(F.regexp_extract(xml, xml_element_pattern(tag), 0), F.lit(""))


def xml_fragments(xml: Column, tag: str) -> Column:
    """Every ``tag`` element with its subtree, in document order."""
    return F.regexp_extract_all(xml, F.lit(xml_element_pattern(tag)), F.lit(0))
