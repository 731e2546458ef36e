"""Scalar column functions on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from snaphist.functions import (
    format_time,
    join_labels,
    localize,
    midnight_of,
    noon_of,
    normalize_key,
    normalize_text,
    parse_coordinate,
    parse_timestamp,
    text_or_empty,
    to_wall_clock,
)


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize_text(spark):
    assert one(spark, " DESVÍO  Sur\t", normalize_text("v")) == "desvío  sur"
    assert one(spark, " 　Río \x1c", normalize_text("v")) == "río"
    assert one(spark, "a\nb ", normalize_text("v")) == "a\nb"
    assert one(spark, None, normalize_text("v")) is None


def test_normalize_text_is_idempotent(spark):
    value = " \tPeña  Baja "
    assert one(spark, one(spark, value, normalize_text("v")), normalize_text("v")) == one(spark, value, normalize_text("v"))


def test_normalize_key(spark):
    assert one(spark, "Fecha Reporte:", normalize_key("v")) == "fecha_reporte"
    assert one(spark, " Clima: ", normalize_key("v")) == "_clima_"


def test_join_labels(spark):
    df = spark.createDataFrame([(None, "B "), ("A ", "B")], "a string, b string")
    assert [r[0] for r in df.select(join_labels("a", "b")).collect()] == ["none - b", "a  - b"]


def test_text_or_empty(spark):
    assert one(spark, None, text_or_empty("v")) == ""
    assert one(spark, "", text_or_empty("v")) == ""
    assert one(spark, " \t ", text_or_empty("v")) == ""
    long = "Tramo " * 5000
    assert one(spark, long, text_or_empty("v")) == long.lower().strip()


def test_parse_timestamp(spark):
    value, ok = parse_timestamp("v")
    cases = {
        "2024-03-01 08:00:00": (dt.datetime(2024, 3, 1, 8), True),
        "2024-03-01T08:00:00": (dt.datetime(2024, 3, 1, 8), True),
        " 2024-03-01 08:00:00 ": (dt.datetime(2024, 3, 1, 8), True),
        "": (None, True),
        "  ": (None, True),
        None: (None, True),
        "01/03/2024 08:00": (None, False),
        "2024-02-30 08:00:00": (None, False),
    }
    for text, expected in cases.items():
        assert (one(spark, text, value), one(spark, text, ok)) == expected, text


def test_parse_coordinate(spark):
    value, ok = parse_coordinate("v")
    assert one(spark, "-17.000005", value) == -17.00001
    assert one(spark, " -66.2 ", value) == -66.2
    assert one(spark, "  ", value) is None and one(spark, "  ", ok)
    assert one(spark, "-17,5", value) is None and not one(spark, "-17,5", ok)
    assert one(spark, "norte", ok) is False


def test_wall_clock_and_localize(spark):
    instant = dt.datetime(2024, 1, 1, 4, 0, tzinfo=dt.timezone.utc)
    got = spark.createDataFrame([(instant,)], "v timestamp").select(to_wall_clock("v").alias("r")).first()["r"]
    assert got == dt.datetime(2024, 1, 1, 0, 0)
    local = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0),)], "v timestamp_ntz")
    micros = local.select(F.unix_micros(localize("v")).alias("r")).first()["r"]
    assert micros == int(dt.datetime(2024, 1, 1, 4, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_noon_midnight_and_format_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "v timestamp_ntz")
        row = df.select(
            noon_of("v").alias("noon"), midnight_of("v").alias("mid"),
            format_time("v", "secs").alias("s"), format_time("v", "day").alias("d"), format_time("v", "iso").alias("i"),
        ).first()
        assert row["noon"] == dt.datetime(2024, 3, 10, 12)
        assert row["mid"] == dt.datetime(2024, 3, 10)
        assert (row["s"], row["d"], row["i"]) == ("2024-03-10 02:30:00", "2024-03-10", "2024-03-10T02:30:00-04:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
