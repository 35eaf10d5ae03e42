"""The validation rule set and the annotation of every row with its failures.

Each rule is a named boolean Column that is true when the row fails. Nine of
the eleven rules look only at their own row; the two uniqueness rules look
across rows and are computed by `rowgate.operators.uniqueness` without a
row shuffle. All rules run on every row; one failure does not stop the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.functions.checks import greater_than, one_of, positive_integer, within_tolerance
from rowgate.functions.settlement import expected_house_return, expected_payout, formulas_apply
from rowgate.operators.uniqueness import (
    DEFAULT_BROADCAST_LIMIT_BYTES,
    attach_repeat_flag,
    find_repeated_key_sets,
)

FLAG_PREFIX = "_fails_"


def flag_column(rule: str) -> str:
    """Name of the internal boolean column holding one rule's result."""
    return FLAG_PREFIX + rule


def bet_num_ok(tolerance: float = betting.TOLERANCE) -> Column:
    """bet_num is a positive integer within the tolerance."""
    return positive_integer("bet_num", tolerance)


def formula_guard() -> Column:
    """Whether the payout and house-return formulas are checked for a row."""
    return formulas_apply(
        "betting_amount",
        "price",
        "stake_type",
        "bet_result",
        betting.ALLOWED_STAKE_TYPES,
        betting.ALLOWED_BET_RESULTS,
    )


def with_expected_values(df: DataFrame) -> DataFrame:
    """Add expected_payout and expected_house_return."""
    payout = expected_payout("betting_amount", "price", "stake_type", "bet_result")
    df = df.withColumn(betting.EXPECTED_PAYOUT, payout)
    return df.withColumn(
        betting.EXPECTED_HOUSE_RETURN,
        expected_house_return(
            "betting_amount", F.col(betting.EXPECTED_PAYOUT), "stake_type", "bet_result"
        ),
    )


def row_rules(tolerance: float = betting.TOLERANCE) -> dict[str, Column]:
    """The rules that look only at their own row, keyed by rule name.

    Needs the expected-value columns from `with_expected_values`.
    """
    guard = formula_guard()
    return {
        "invalid_bet_datetime": F.col("bet_datetime").isNull(),
        "bet_num_not_positive_integer": ~bet_num_ok(tolerance),
        "betting_amount_not_gt_0": ~greater_than("betting_amount", 0.0),
        "price_not_gt_1": ~greater_than("price", 1.0),
        "invalid_category": ~one_of("category", betting.ALLOWED_CATEGORIES),
        "invalid_stake_type": ~one_of("stake_type", betting.ALLOWED_STAKE_TYPES),
        "invalid_bet_result": ~one_of("bet_result", betting.ALLOWED_BET_RESULTS),
        "payout_mismatch": guard
        & ~within_tolerance("payout", betting.EXPECTED_PAYOUT, tolerance),
        "house_return_mismatch": guard
        & ~within_tolerance("house_return", betting.EXPECTED_HOUSE_RETURN, tolerance),
    }


def pair_eligible(tolerance: float = betting.TOLERANCE) -> Column:
    """Rows that take part in the (customer_id, bet_num) uniqueness rule."""
    return F.col("customer_id").isNotNull() & bet_num_ok(tolerance)


def with_rule_flags(
    typed: DataFrame,
    tolerance: float = betting.TOLERANCE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add the expected values and one internal flag column per rule."""
    by_id, by_pair = find_repeated_key_sets(
        typed,
        [
            (["bet_id"], flag_column("duplicate_bet_id"), None),
            (["customer_id", "bet_num"], flag_column("duplicate_customer_bet_num"), pair_eligible(tolerance)),
        ],
    )
    df = attach_repeat_flag(typed, by_id, None, broadcast_limit_bytes)
    df = attach_repeat_flag(df, by_pair, pair_eligible(tolerance), broadcast_limit_bytes)
    return with_row_flags(df, tolerance)


def with_row_flags(df: DataFrame, tolerance: float = betting.TOLERANCE) -> DataFrame:
    """Add the expected values and the flags of the rules that look at one row."""
    df = with_expected_values(df)
    rules = row_rules(tolerance)
    return df.withColumns({flag_column(name): expr for name, expr in rules.items()})


def reasons_from_flags(rules=betting.RULE_NAMES) -> Column:
    """Failed rule names in rule order, joined by ','; '' when none failed."""
    return F.concat_ws(",", *[F.when(F.col(flag_column(r)), F.lit(r)) for r in rules])


def valid_from_flags(rules=betting.RULE_NAMES) -> Column:
    """True when no rule failed."""
    failed = F.lit(False)
    for r in rules:
        failed = failed | F.col(flag_column(r))
    return ~failed


def annotate_with_flags(
    typed: DataFrame,
    tolerance: float = betting.TOLERANCE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Annotated rows that keep the per-rule flag columns for reporting."""
    return with_outcome(with_rule_flags(typed, tolerance, broadcast_limit_bytes))


def with_outcome(flagged: DataFrame) -> DataFrame:
    """Add reasons and validity to rows that hold a flag for every rule."""
    df = flagged.withColumns(
        {betting.INVALID_REASONS: reasons_from_flags(), betting.IS_VALID: valid_from_flags()}
    )
    ordered = list(betting.ANNOTATED_COLUMNS) + [flag_column(r) for r in betting.RULE_NAMES]
    extra = [c for c in df.columns if c not in ordered]
    return df.select(*ordered, *extra)


def drop_flags(df: DataFrame) -> DataFrame:
    """Remove the internal flag columns."""
    return df.drop(*[c for c in df.columns if c.startswith(FLAG_PREFIX)])


def annotate_bets(
    typed: DataFrame,
    tolerance: float = betting.TOLERANCE,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Tag every row with expected values, its failed rules and a validity flag."""
    return drop_flags(annotate_with_flags(typed, tolerance, broadcast_limit_bytes))


def rule_failures(annotated: DataFrame, rule: str) -> DataFrame:
    """Rows failing one rule, from an annotation that keeps its flags."""
    return annotated.filter(F.col(flag_column(rule)))


def valid_rows(annotated: DataFrame) -> DataFrame:
    """Rows that fail no rule, with the eleven typed columns."""
    return annotated.filter(F.col(betting.IS_VALID)).select(*betting.BET_COLUMNS)


def quarantine_rows(annotated: DataFrame) -> DataFrame:
    """Rows that fail a rule, with expected values and reasons."""
    return annotated.filter(~F.col(betting.IS_VALID)).select(*betting.QUARANTINE_COLUMNS)


def in_health_window(size: int = betting.WINDOW_SIZE, tolerance: float = betting.TOLERANCE) -> Column:
    """Rows in the raw first-N health window: a positive integer bet_num up to N."""
    return bet_num_ok(tolerance) & (F.col("bet_num") <= F.lit(float(size)))


def in_feature_window(size: int = betting.WINDOW_SIZE) -> Column:
    """Rows numbered 1 to N inclusive, on the raw value; never NULL."""
    return F.coalesce(F.col("bet_num").between(F.lit(1.0), F.lit(float(size))), F.lit(False))


def health_window(annotated: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """Rows, valid or not, in the health window: customer_id, bet_num, is_valid."""
    return annotated.filter(in_health_window(size)).select(
        "customer_id", "bet_num", betting.IS_VALID
    )


def feature_window(annotated: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """Valid rows numbered 1 to N, without bet_id: the input of the features."""
    return annotated.filter(F.col(betting.IS_VALID) & in_feature_window(size)).select(
        *betting.FEATURE_INPUT_COLUMNS
    )
