"""Texts at the edge of what parses, and quarantined values read back."""

import os

import pytest
from pyspark.sql import functions as F

from rowgate.functions.parsing import parse_bigint, parse_double, parse_timestamp
from rowgate.sources.sinks import read_csv, write_csv

IDS = {
    "22": 22, "+22": 22, "-22.": -22, "22.0": 22, ".0": 0, "0e5": 0, "2.2e1": 22, "220e-1": 22, "1e3": 1000,
    "9223372036854775807": 9223372036854775807, "9223372036854775807.0": 9223372036854775807,
    "9223372036854775808": None, "22\n": None, "1e-19": None, "22.0000000000000000001": None, "22e-1": None,
    "1e-99999999999": None, "1e99999999999": None, "0e-99999999999": 0, "": None, ".": None, "10d": None,
}


def test_ids_with_a_fraction_or_a_line_break_are_null(spark):
    df = spark.createDataFrame(list(IDS.items()), "text string, wanted long")
    assert {r.text: r.id for r in df.select("text", parse_bigint("text").alias("id")).collect()} == IDS


def test_a_line_break_after_a_number_or_date_is_not_parsed(spark):
    df = spark.createDataFrame([("2.5\n", "2024-01-01\n")], "number string, day string")
    assert tuple(df.select(parse_double("number"), parse_timestamp("day")).first()) == (None, None)


def test_csv_values_read_back_equal(spark, out_dir):
    texts = ["", None, " x ", 'say "so"', '"', "back\\slash", "\\", "two\nlines", "two\r\nlines", "\r", "a,b", "#", "NA"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id long, first string, last string")
    path = os.path.join(out_dir, "rows.csv")
    write_csv(df.repartition(2), path)
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_hours_and_lateness_do_not_depend_on_the_time_zone(spark, out_dir, zone):
    from rowgate.streaming.live import HourlyBetCounts

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Both bets span the hour that New York skips in March.
        rows = spark.sql(
            """SELECT * FROM VALUES ('2024-03-10 01:15:00', '1', TIMESTAMP_NTZ '2024-03-10 07:15:00'),
            ('2024-03-10 01:45:00', '2', TIMESTAMP_NTZ '2024-03-10 08:00:00') AS t(bet_datetime, betting_amount, received_at)"""
        )
        hours = HourlyBetCounts(spark, out_dir).hourly(rows)
        assert dict(hours.dtypes)["window_start"] == "timestamp_ntz"
        found = hours.select(F.col("window_start").cast("string"), "bets", "late_bets", "total_betting_amount").collect()
        assert list(map(tuple, found)) == [("2024-03-10 01:00:00", 1, 1, 1.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
