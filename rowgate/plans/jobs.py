"""File-to-file jobs: validation, feature build and both together.

The validation job writes the annotated table once, so its three outputs do not
repeat the scan, the parsing and the uniqueness joins; only the one report row
reaches the driver. Each run has a folder of its own in the job's `output_dir`;
`sinks.latest_run` finds the latest complete one.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.contract import coerce_bets, normalize_typed_bets
from rowgate.operators.customer_value import customer_value_labels
from rowgate.operators.features import customer_features, sort_features
from rowgate.operators.repair import annotate_repaired
from rowgate.operators.report import report_as_nested_json, validation_report
from rowgate.operators.rules import (
    annotate_with_flags,
    feature_window,
    quarantine_rows,
    valid_rows,
)
from rowgate.operators.sequence import written_copy
from rowgate.sources import sinks


@dataclass
class ValidationOutputs:
    """Where a validation run wrote its outputs."""

    valid_path: str
    quarantine_path: str
    report_path: str


def validate_and_write(typed: DataFrame, run_dir: str) -> tuple[DataFrame, ValidationOutputs]:
    """Validate a typed bet table and write its three outputs.

    Returns the report read back from the written JSON, and the output paths.
    Bad rows never fail the job.
    """
    annotated = written_copy(annotate_with_flags(typed), "annotated-bets")
    outputs = ValidationOutputs(
        valid_path=sinks.output_path(run_dir, sinks.VALID_BETS),
        quarantine_path=sinks.output_path(run_dir, sinks.INVALID_BETS),
        report_path=sinks.output_path(run_dir, sinks.REPORT),
    )
    sinks.write_parquet(valid_rows(annotated), outputs.valid_path)
    sinks.write_csv(quarantine_rows(annotated), outputs.quarantine_path)
    sinks.write_report_json(report_as_nested_json(validation_report(annotated)), outputs.report_path)
    return sinks.read_report_json(typed.sparkSession, outputs.report_path), outputs


def validation_job(raw: DataFrame, output_dir: str) -> DataFrame:
    """Raw bet text in; valid Parquet, quarantine CSV and JSON report out.

    Fails before any work, naming every missing column, if the contract is
    not met. Returns the report as one row.
    """
    typed = coerce_bets(raw)
    return sinks.publish_run(raw.sparkSession, output_dir, lambda run: validate_and_write(typed, run)[0])


def typed_validation_job(typed: DataFrame, output_dir: str) -> DataFrame:
    """Like `validation_job` for a table that is already typed."""
    bets = normalize_typed_bets(typed)
    return sinks.publish_run(typed.sparkSession, output_dir, lambda run: validate_and_write(bets, run)[0])


def feature_job(
    spark: SparkSession,
    valid_bets_path: str,
    output_dir: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Features from a bet table taken as already validated; written and
    returned read back, ordered by customer with NULL last."""
    valid = spark.read.parquet(valid_bets_path)
    return sinks.publish_run(spark, output_dir, lambda run: build_features_from_valid(valid, run, generated_at))


def build_features_from_valid(
    valid: DataFrame, run_dir: str, generated_at: datetime | None = None
) -> DataFrame:
    """Feature table of rows taken as valid, written as Parquet."""
    window = valid.filter(
        valid["bet_num"].between(1.0, float(betting.WINDOW_SIZE))
    ).select(*betting.FEATURE_INPUT_COLUMNS)
    return _write_features(customer_features(window, generated_at=generated_at), run_dir)


def _write_features(features: DataFrame, run_dir: str) -> DataFrame:
    path = sinks.output_path(run_dir, sinks.FEATURES)
    sinks.write_parquet(sort_features(features), path)
    return sort_features(features.sparkSession.read.parquet(path))


def raw_to_features(raw: DataFrame, output_dir: str, generated_at: datetime | None = None) -> DataFrame:
    """Raw feed straight to the feature table in one lazy plan; only the
    feature table is written."""
    annotated = annotate_with_flags(coerce_bets(raw))
    features = customer_features(feature_window(annotated), generated_at=generated_at)
    return sinks.publish_run(raw.sparkSession, output_dir, lambda run: _write_features(features, run))


def validate_then_features(
    raw: DataFrame, output_dir: str, generated_at: datetime | None = None
) -> DataFrame:
    """Validation with its three outputs, then features from the written
    valid bets read back without checking them again."""
    typed = coerce_bets(raw)

    def write(run: str) -> DataFrame:
        _, outputs = validate_and_write(typed, run)
        return build_features_from_valid(raw.sparkSession.read.parquet(outputs.valid_path), run, generated_at)

    return sinks.publish_run(raw.sparkSession, output_dir, write)


def repair_job(raw: DataFrame, output_dir: str) -> DataFrame:
    """Repair the form of raw bet text, then write the valid bets as Parquet and
    those that still fail as CSV. Returns the valid ones."""

    def write(run: str) -> DataFrame:
        annotated = written_copy(annotate_repaired(raw), "repaired-bets")
        valid = annotated.filter(F.col(betting.IS_VALID)).select(*betting.BET_COLUMNS, "repaired_columns", "recovered")
        path = sinks.output_path(run, "repaired_bets.parquet")
        sinks.write_parquet(valid, path)
        sinks.write_csv(quarantine_rows(annotated), sinks.output_path(run, "unrepaired_bets.csv"))
        return raw.sparkSession.read.parquet(path)

    return sinks.publish_run(raw.sparkSession, output_dir, write)


def value_label_job(raw: DataFrame, output_dir: str) -> DataFrame:
    """The table for learning customer value from the raw feed, written as Parquet."""

    def write(run: str) -> DataFrame:
        valid = written_copy(valid_rows(annotate_with_flags(coerce_bets(raw))), "valid-bets")
        path = sinks.output_path(run, "customer_value_labels.parquet")
        sinks.write_parquet(customer_value_labels(valid, raw.agg(F.max("received_at")).first()[0]), path)
        return raw.sparkSession.read.parquet(path)

    return sinks.publish_run(raw.sparkSession, output_dir, write)


def csv_file_validation_job(
    spark: SparkSession, csv_path: str, output_dir: str, strict: bool = True
) -> DataFrame:
    """Validation of bet CSV files on storage, read by header name with the
    missing-value tokens; long rows refuse the read in strict mode."""
    from rowgate.sources.csv_files import read_text_csv

    return validation_job(read_text_csv(spark, csv_path, strict=strict), output_dir)
