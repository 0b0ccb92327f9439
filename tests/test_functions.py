"""Scalar helpers: cents rounding, key parsing, partition sizing, bit interleaving."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemill.functions.keys import parse_bigint_key
from tidemill.functions.sizing import wave_partitions


@pytest.mark.parametrize(
    "mb,cores,expected",
    [(167_000, 128, 1408), (16_384, 128, 128), (16_385, 128, 256), (0, 4, 4)],
)
def test_wave_partitions(mb, cores, expected):
    assert wave_partitions(mb, cores) == expected


def test_parse_keys_from_text(spark):
    texts = [" 12 ", "+0042", "", "None", "1.5", "99999999999999999999", "-7", None, "\t5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(parse_bigint_key(F.col("t")).alias("k")).collect()]
    assert got == [12, 42, None, None, None, None, -7, None, 5]


def test_wall_clock_micros_ignore_the_session_zone(spark):
    import datetime as dt

    from tidemill.functions.times import ntz_micros

    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),), (dt.datetime(2026, 3, 8, 3, 10),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r.m for r in df.select(ntz_micros(F.col("t")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    base = dt.datetime(1970, 1, 1)
    assert got == [int((dt.datetime(2026, 3, 8, 2, 30) - base).total_seconds() * 1e6), int((dt.datetime(2026, 3, 8, 3, 10) - base).total_seconds() * 1e6)]
