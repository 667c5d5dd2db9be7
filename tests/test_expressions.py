import datetime as dt

from pyspark.sql import functions as F

from healthlens.functions import expressions as E


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_rounding_edges(spark):
    rows = [("2024-01-01T10:05:29.998Z",), ("2024-01-01T10:05:29.999Z",), ("2024-01-01T23:59:30.000Z",)]
    df = spark.createDataFrame(rows, "s string").select(
        E.round_to_minute(F.try_to_timestamp("s", F.lit(E.TIMESTAMP_FORMAT))).alias("m")
    )
    got = [r["m"] for r in df.collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 10, 6), dt.datetime(2024, 1, 2, 0, 0)]


def test_hour_and_date_of_rounded_time(spark):
    df = spark.createDataFrame([("2024-01-01T23:59:30.000Z",)], "s string").select(
        E.round_to_minute(F.try_to_timestamp("s", F.lit(E.TIMESTAMP_FORMAT))).alias("m")
    )
    r = df.select(E.hour_of(F.col("m")).alias("h"), E.date_of(F.col("m")).alias("d")).first()
    assert (r["h"], r["d"]) == (0, dt.date(2024, 1, 2))


def test_event_timestamp_requires_exact_form(spark):
    good = 'x timestamp="2026-10-12T00:45:40.999Z" y'
    assert _one(spark, E.event_timestamp(F.col("s")), good) == dt.datetime(2026, 10, 12, 0, 45, 40, 999000)
    for bad in ['timestamp="2026-10-12T06:30:40.999+00:00"', 'timestamp="2026-13-12T00:45:40.999Z"', "no time", 'timestamp="2026-10-12"']:
        assert _one(spark, E.event_timestamp(F.col("s")), bad) is None


def test_parse_long(spark):
    cases = {" 42 ": 42, "-7": -7, "": None, "n/a": None, "-": None, "1.5": None, "+3": None,
             "99999999999999999999": None, "9223372036854775807": 9223372036854775807}
    for text, want in cases.items():
        assert _one(spark, E.parse_long(F.col("s")), text) == want, text


def test_positive_delta_and_zero_for_nulls(spark):
    df = spark.createDataFrame([(5, 3), (3, 5), (None, 1), (1, None)], "c bigint, p bigint")
    got = [r[0] for r in df.select(E.positive_delta(F.col("c"), F.col("p"))).collect()]
    assert got == [2, 0, 0, 0]


def test_xml_fragment_keeps_entities_and_empty_elements(spark):
    xml = '<q><pendingTasks/><blockingTasks><r>a &amp; b</r></blockingTasks></q>'
    assert _one(spark, E.xml_fragment(F.col("s"), "blockingTasks"), xml) == "<blockingTasks><r>a &amp; b</r></blockingTasks>"
    assert _one(spark, E.xml_fragment(F.col("s"), "pendingTasks"), xml) == "<pendingTasks/>"
    assert _one(spark, E.xml_fragment(F.col("s"), "topWaits"), xml) is None
