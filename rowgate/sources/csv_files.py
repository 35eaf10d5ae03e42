"""Reading bet CSV files from storage.

Every column is read as text: typing is left to `coerce_bets`, so a bad value
becomes NULL instead of failing the read. Columns bind by header name. The
tokens a spreadsheet or a pandas export writes for a missing value become
NULL in every column. Spark pads a short row with NULLs but silently cuts a
long one, so the strict mode (on by default) counts fields in a separate text
pass and refuses files holding a row longer than the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.functions.parsing import MISSING_TOKENS, blank_missing_tokens
from rowgate.operators.contract import coerce_bets
from rowgate.operators.csv_text import field_count

# Extra spellings of a missing value found in exported CSV files, read as NULL
# in addition to MISSING_TOKENS.
EXPORT_MISSING_TOKENS = ("#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-nan", "1.#IND", "1.#QNAN")


class LongRowError(ValueError):
    """Raised when a CSV row has more fields than its header."""


def read_text_csv(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """All-text DataFrame of CSV files with a header line.

    With several files, headers must agree (`enforceSchema=false` makes a
    differing header an error at read time). `multi_line` allows quoted
    newlines; it stops Spark from splitting files and rules out the strict
    field count.
    """
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("enforceSchema", "false")
        .option("inferSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    if strict and not multi_line:
        widest = (
            spark.read.text(path)
            .select(field_count(F.col("value")).alias("fields"))
            .agg(F.max("fields"))
            .first()[0]
        )
        if widest is not None and widest > len(df.columns):
            raise LongRowError(
                f"A row has {widest} fields but the header has {len(df.columns)}: {path}"
            )
    tokens = tuple(MISSING_TOKENS) + EXPORT_MISSING_TOKENS
    return df.select(*[blank_missing_tokens(F.col(f"`{c}`"), tokens).alias(c) for c in df.columns])


def read_bets_csv(
    spark: SparkSession, path: str, strict: bool = True, multi_line: bool = False
) -> DataFrame:
    """Bet CSV files typed to the contract; fails naming missing columns."""
    return coerce_bets(read_text_csv(spark, path, strict, multi_line))
