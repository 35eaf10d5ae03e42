"""CSV files held as text lines: header binding, quoting, tokens, rejection."""

import random

from pyspark.sql import functions as F

from rowgate.operators.csv_text import ingest_lines, malformed_lines, rejected_files, require_columns_per_file, split_fields
from rowgate.operators.numbering import undelivered_bets

HEADER = "bet_id,customer_id,bet_datetime,bet_num,betting_amount,price,category,stake_type,bet_result,payout,house_return"
SHUFFLED = "customer_id,bet_num,bet_id,bet_datetime,category,stake_type,bet_result,betting_amount,price,payout,house_return,note"

# Made-up CSV files for the test.
LINES = [
    ("good.csv", 1, HEADER),
    ("good.csv", 2, '1,c1,2024-01-01 10:00:00,1,10,2,sports,cash,no-return,0,10'),
    ("good.csv", 3, '2," c1 ",2024-01-02,2,NA,"2.0",sports,"ca""sh",no-return,,N/A'),
    ("good.csv", 4, '3,c2,2024-01-03,3'),
    ("moved.csv", 1, SHUFFLED),
    ("moved.csv", 2, 'c9,4,9,2024-02-01T08:00:00,racing,bonus,return,5,3,10,-10,"a, quoted note"'),
    ("short_header.csv", 1, "bet_id,customer_id,bet_datetime,bet_num,betting_amount,category,stake_type,bet_result,house_return"),
    ("short_header.csv", 2, "5,c5,2024-01-01,1,1,sports,cash,no-return,1"),
    ("long_row.csv", 1, HEADER),
    ("long_row.csv", 2, "6,c6,2024-01-01,1,1,2,sports,cash,no-return,0,1,extra"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_missing_columns_per_file(spark):
    got = {r.file_name: r.missing_columns for r in require_columns_per_file(_lines(spark)).collect()}
    assert got["good.csv"] == [] and got["moved.csv"] == [] and got["long_row.csv"] == []
    assert got["short_header.csv"] == ["price", "payout"]


def test_malformed_lines(spark):
    got = {(r.file_name, r.line_no): (r.fields, r.header_fields) for r in malformed_lines(_lines(spark)).collect()}
    assert got == {("good.csv", 4): (4, 11), ("long_row.csv", 2): (12, 11)}


def test_rejected_files(spark):
    got = {r.file_name: r.reason for r in rejected_files(_lines(spark)).collect()}
    assert set(got) == {"short_header.csv", "long_row.csv"}
    assert got["short_header.csv"].startswith("missing columns")


def test_ingest_binds_by_name_and_blanks_tokens(spark):
    rows = {(r.file_name, r.line_no): r for r in ingest_lines(_lines(spark)).collect()}
    assert set(rows) == {("good.csv", 2), ("good.csv", 3), ("good.csv", 4), ("moved.csv", 2)}
    quoted = rows[("good.csv", 3)]
    assert quoted.customer_id == " c1 " and quoted.betting_amount is None and quoted.price == 2.0
    assert quoted.stake_type == 'ca"sh' and quoted.payout is None and quoted.house_return is None
    short = rows[("good.csv", 4)]
    assert short.bet_num == 3.0 and short.price is None and short.house_return is None
    moved = rows[("moved.csv", 2)]
    assert (moved.bet_id, moved.customer_id, moved.bet_num, moved.payout) == (9, "c9", 4.0, 10.0)


def test_fields_end_at_commas_followed_by_an_even_number_of_quotes(spark):
    rng = random.Random(2)
    lines = ["", ",", '"', '","', '"a,b",c', *("".join(rng.choices('a,"é', k=rng.randint(1, 14))) for _ in range(500))]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    for line, fields in found.collect():
        ends = [i for i, c in enumerate(line) if c == "," and line.count('"', i) % 2 == 0]
        assert fields == [line[a + 1 : b] for a, b in zip([-1, *ends], [*ends, len(line)])]


def test_gaps_reach_over_slices(spark):
    numbers = {"a": [1, 2, 5, 25, 26, 40], "b": [3], "c": [1, 2, 3], "d": [0.5, 2.0000001, 2.0, 2.5, float("nan"), -1.0, 2.0**60]}
    bets = spark.createDataFrame([(c, float(n)) for c, own in numbers.items() for n in own] + [(None, 7.0)], "customer_id string, bet_num double")
    found = sorted(tuple(r) for r in undelivered_bets(bets, slice_width=4).collect())
    assert found == [("a", 3, 4, 2), ("a", 6, 24, 19), ("a", 27, 39, 13), ("b", 1, 2, 2), ("d", 1, 1, 1)]
