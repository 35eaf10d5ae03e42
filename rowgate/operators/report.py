"""Data quality report and per-customer quality profile.

Both come from one grouped aggregate per customer: row counts, per-rule counts
and window flags. The aggregate combines map-side, so a customer with a large
share of the rows costs one partial row per task. The report then sums those
rows into one. This replaces several exact distinct counts, each of which
would expand the rows, with one shuffle of one row per customer and task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.rules import flag_column, in_feature_window, in_health_window


COUNTS = ("rows", "valid_rows", "window_rows", "window_invalid_rows", "feature_rows", *betting.RULE_NAMES)


def customer_counts(annotated: DataFrame, size: int = betting.WINDOW_SIZE, also: Sequence[str] = ()) -> DataFrame:
    """Counts of each customer's rows, valid rows, window rows and failures per rule; of each
    customer and values of `also`, if that is given. They can be added up, see `combined_counts`."""
    valid = F.col(betting.IS_VALID)
    win = in_health_window(size)
    return annotated.groupBy("customer_id", *also).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(win).alias("window_rows"),
        F.count_if(win & ~valid).alias("window_invalid_rows"),
        F.count_if(valid & in_feature_window(size)).alias("feature_rows"),
        F.bool_or(F.coalesce(F.col("bet_num") == F.lit(1.0), F.lit(False)) & ~valid).alias(
            "invalid_first_bet"
        ),
        *[F.count_if(F.col(flag_column(r))).alias(r) for r in betting.RULE_NAMES],
    )


def combined_counts(counts: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row for each customer, and values of `also`, from several tables of `customer_counts`."""
    return counts.groupBy("customer_id", *also).agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.bool_or("invalid_first_bet").alias("invalid_first_bet")
    )


def customer_quality_profile(annotated: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """One row per customer (NULL as one group) with its quality counts."""
    per = customer_counts(annotated, size)
    return per.select(
        "customer_id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("valid_rows").cast("bigint").alias("valid_rows"),
        (F.col("rows") - F.col("valid_rows")).cast("bigint").alias("invalid_rows"),
        F.col("window_rows").cast("bigint").alias("window_rows"),
        F.col("window_invalid_rows").cast("bigint").alias("window_invalid_rows"),
        F.col("feature_rows").cast("bigint").alias("feature_rows"),
        F.col("invalid_first_bet"),
    )


def validation_report(annotated: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """The one-row quality report, flat, in report column order.

    Input: an annotation that keeps its rule flags. Empty input gives zeros
    and a ratio of 0.0.
    """
    return report_from_counts(customer_counts(annotated, size), size)


def report_from_counts(per: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """The report from one row of counts for each customer."""
    known = F.col("customer_id").isNotNull()

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    summed = per.agg(
        total("rows").alias("total_bets_input"),
        total("valid_rows").alias("total_valid_bets"),
        F.count_if(known).alias("unique_customers_input"),
        F.count_if(known & (F.col("valid_rows") > 0)).alias("unique_customers_with_valid_bets"),
        F.count_if(known & (F.col("valid_rows") == 0)).alias("users_removed_all_bets_invalid"),
        *[total(r).alias(r) for r in betting.RULE_NAMES],
        F.count_if(known & (F.col("window_invalid_rows") > 0)).alias(
            "users_with_at_least_1_invalid_bet_in_first_20"
        ),
        total("window_rows").alias("total_bets_in_first_20_window"),
        total("window_invalid_rows").alias("invalid_bets_in_first_20_window"),
        F.count_if(known & F.coalesce(F.col("invalid_first_bet"), F.lit(False))).alias(
            "users_with_invalid_first_bet"
        ),
    )
    ratio = F.coalesce(
        F.try_divide(
            F.col("invalid_bets_in_first_20_window").cast("double"),
            F.col("total_bets_in_first_20_window").cast("double"),
        ),
        F.lit(0.0),
    )
    derived = {
        "total_invalid_bets": (F.col("total_bets_input") - F.col("total_valid_bets")).cast("bigint"),
        "window_definition": F.lit(betting.window_definition(size)),
        "pct_invalid_bets_in_first_20_window": ratio,
    }
    out = []
    for c in betting.REPORT_COLUMNS:
        expr = derived.get(c, F.col(c))
        if c not in ("window_definition", "pct_invalid_bets_in_first_20_window"):
            expr = expr.cast("bigint")
        out.append(expr.alias(c))
    return summed.select(*out)


def report_as_nested_json(report: DataFrame) -> DataFrame:
    """One string column `json`: the report as a pretty JSON object, nested
    like the written report (rule counts and window health grouped)."""
    nested = F.struct(
        *[F.col(c) for c in betting.REPORT_TOTALS],
        F.struct(*[F.col(r) for r in betting.RULE_NAMES]).alias("invalid_by_rule"),
        F.struct(*[F.col(c) for c in betting.REPORT_WINDOW]).alias("first_20_window_health"),
    )
    return report.select(F.to_json(nested, {"pretty": "true"}).alias("json"))


def report_row_to_dict(row) -> dict:
    """Nest a collected one-row report like the written JSON object."""
    flat = row.asDict()
    out = {c: flat[c] for c in betting.REPORT_TOTALS}
    out["invalid_by_rule"] = {r: flat[r] for r in betting.RULE_NAMES}
    out["first_20_window_health"] = {c: flat[c] for c in betting.REPORT_WINDOW}
    return out


def report_to_json_text(row) -> str:
    """The nested report as indented JSON text."""
    return json.dumps(report_row_to_dict(row), indent=2)
