"""Small bet tables built by the tests."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession

from rowgate import betting


def text_frame(spark: SparkSession, rows: list[dict], columns=None) -> DataFrame:
    """All-string DataFrame; missing keys are NULL."""
    columns = columns or list(betting.BET_COLUMNS)
    data = [tuple(r.get(c) for c in columns) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame(data, schema)


def csv_rows(text: str, null_tokens=("",)) -> list[dict]:
    """Parse a CSV block into dicts; empty fields become None."""
    reader = csv.DictReader(io.StringIO(text.strip()))
    return [{k: (None if v in null_tokens else v) for k, v in r.items()} for r in reader]
