"""Readers for the bet tables.

Every reader returns a lazy DataFrame: Catalyst prunes the Parquet scan to the
columns a query uses and pushes its filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowgate.operators.contract import coerce_bets, normalize_typed_bets


def table_path(folder: str, name: str) -> str:
    """Location of table `name` stored as `<folder>/<name>.parquet`."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_bet_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bet feed: business fields as delivered text, plus feed_file and
    received_at."""
    return read_table(spark, folder, "bet_feed")


def read_typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The bet feed typed to the contract (eleven columns)."""
    return coerce_bets(read_bet_feed(spark, folder))


def read_bet_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ledger from a second system, with settled_at."""
    return read_table(spark, folder, "bet_ledger")


def read_typed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger's eleven contract columns, NaN read as NULL."""
    return normalize_typed_bets(read_bet_ledger(spark, folder))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV files as (file_name, line_no, line) rows."""
    return read_table(spark, folder, "feed_lines")
