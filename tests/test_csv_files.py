"""Reading bet CSV files from storage: binding, tokens, strict mode, round trip."""

import os

import pytest
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.contract import MissingColumnsError
from rowgate.plans import jobs
from rowgate.sources.csv_files import LongRowError, read_bets_csv, read_text_csv
from rowgate.sources.sinks import latest_run, publish_run, quarantine_schema, read_csv

HEADER = "note,bet_id,customer_id,bet_datetime,bet_num,betting_amount,price,category,stake_type,bet_result,payout,house_return"

# Made-up bet rows for the test.
ROWS = [
    '"a, b",1,c1,2024-01-01 10:00:00.123456,1,10,2,sports,cash,no-return,0,10',
    'x,2," c1 ",2024-01-02,2,NA,#N/A,sports,"say ""cash""",no-return,,null',
    'y,3,c2,2024-01-03,3,5,3,racing,bonus,return,10.0',
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_reads_by_header_with_tokens(spark, out_dir):
    folder = os.path.join(out_dir, "in")
    _write(folder, "bets.csv", [HEADER, *ROWS])
    rows = {r.bet_id: r for r in read_bets_csv(spark, folder).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].bet_datetime.microsecond == 123456
    two = rows[2]
    assert two.customer_id == " c1 " and two.betting_amount is None and two.price is None
    assert two.stake_type == 'say "cash"' and two.payout is None and two.house_return is None
    assert rows[3].house_return is None and rows[3].payout == 10.0
    assert read_text_csv(spark, folder).columns[0] == "note"


def test_strict_mode_refuses_long_rows(spark, out_dir):
    folder = os.path.join(out_dir, "long")
    _write(folder, "bets.csv", [HEADER, ROWS[0] + ",extra"])
    with pytest.raises(LongRowError):
        read_bets_csv(spark, folder)
    assert read_bets_csv(spark, folder, strict=False).count() == 1


def test_missing_columns_are_named(spark, out_dir):
    folder = os.path.join(out_dir, "narrow")
    _write(folder, "bets.csv", ["bet_id,customer_id", "1,c1"])
    with pytest.raises(MissingColumnsError, match="bet_datetime, bet_num"):
        read_bets_csv(spark, folder)


def test_csv_validation_round_trip(spark, out_dir):
    folder = os.path.join(out_dir, "job")
    _write(folder, "bets.csv", [HEADER, *ROWS])
    report = jobs.validation_job(read_text_csv(spark, folder), os.path.join(out_dir, "out")).first()
    assert report.total_bets_input == 3
    run = latest_run(spark, os.path.join(out_dir, "out"))
    back = read_csv(spark, os.path.join(run, "invalid_bets.csv"), quarantine_schema())
    written = {r.bet_id: r for r in back.collect()}
    assert written[2].customer_id == " c1 "
    assert report.total_invalid_bets == len(written)
    valid = spark.read.parquet(os.path.join(run, "valid_bets.parquet"))
    assert valid.columns == list(betting.BET_COLUMNS)
    assert valid.filter(F.col("bet_id") == 1).count() == 1


def test_a_stopped_run_leaves_the_latest_outputs(spark, out_dir):
    def write(run):
        spark.range(3).write.parquet(os.path.join(run, "rows"))
        return spark.read.parquet(os.path.join(run, "rows"))

    def stopped(run):
        write(run)
        raise RuntimeError("stopped")

    assert publish_run(spark, out_dir, write).count() == 3
    first = latest_run(spark, out_dir)
    with pytest.raises(RuntimeError, match="stopped"):
        publish_run(spark, out_dir, stopped)
    assert latest_run(spark, out_dir) == first
    publish_run(spark, out_dir, write)
    assert latest_run(spark, out_dir) > first
