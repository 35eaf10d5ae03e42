"""Writers and read-back helpers for the job outputs.

Outputs are Spark output directories with the names of single files. Every run
of a job writes to a new folder inside the job's own, and counts once all its
outputs are there. So a run after a stop replaces all outputs at once, and
nothing is overwritten.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate import betting

VALID_BETS = "valid_bets.parquet"
INVALID_BETS = "invalid_bets.csv"
REPORT = "validation_report.json"
FEATURES = "customer_features.parquet"

# CSV options that make values read back equal to the written ones: no
# whitespace trimming, '"' as escape, a mark for NULL that sets it apart from
# empty text, line breaks inside quotes, and times to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet output directory."""
    df.write.option("compression", "snappy").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV output directory with a header."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV output written by `write_csv`."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def quarantine_schema() -> T.StructType:
    """Schema of the quarantine CSV."""
    from rowgate.operators.contract import BET_SCHEMA

    return T.StructType(
        list(BET_SCHEMA.fields)
        + [
            T.StructField(betting.EXPECTED_PAYOUT, T.DoubleType()),
            T.StructField(betting.EXPECTED_HOUSE_RETURN, T.DoubleType()),
            T.StructField(betting.INVALID_REASONS, T.StringType()),
        ]
    )


def write_report_json(report_json: DataFrame, path: str) -> None:
    """Write the one-row `json` column as one text file holding the object."""
    report_json.coalesce(1).write.text(path)


def report_json_schema() -> T.StructType:
    """Schema of the nested JSON report."""
    totals = [T.StructField(c, T.LongType()) for c in betting.REPORT_TOTALS]
    rules = T.StructType([T.StructField(r, T.LongType()) for r in betting.RULE_NAMES])
    window = T.StructType(
        [
            T.StructField(c, T.StringType() if c == "window_definition" else T.DoubleType() if c.startswith("pct_") else T.LongType())
            for c in betting.REPORT_WINDOW
        ]
    )
    return T.StructType(
        totals
        + [
            T.StructField("invalid_by_rule", rules),
            T.StructField("first_20_window_health", window),
        ]
    )


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as one flat row in report column order."""
    nested = spark.read.schema(report_json_schema()).option("multiLine", "true").json(path)
    return nested.select(
        *[F.col(c) for c in betting.REPORT_TOTALS],
        *[F.col(f"invalid_by_rule.{r}").alias(r) for r in betting.RULE_NAMES],
        *[F.col(f"first_20_window_health.{c}").alias(c) for c in betting.REPORT_WINDOW],
    )


def output_path(output_dir: str, name: str) -> str:
    """Location of one named output inside an output directory."""
    return os.path.join(output_dir, name)


def publish_run(spark: SparkSession, output_dir: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Let `write` fill the folder of a new run, then make that run the latest."""
    run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    result = write(output_path(output_dir, run))
    spark.range(1).select(F.lit(run).alias("run")).write.json(os.path.join(output_dir, "complete", run))
    return result


def latest_run(spark: SparkSession, output_dir: str) -> str:
    """Folder of the job's latest complete run."""
    complete = spark.read.schema("run STRING").option("recursiveFileLookup", "true").json(os.path.join(output_dir, "complete"))
    return output_path(output_dir, complete.agg(F.max("run")).first()[0])
