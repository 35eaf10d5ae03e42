"""The betting preset: the data contract that configures the generic operators.

Column names, allowed labels, rule names and report keys are the public
contract of the bet tables and their outputs, so they live here in one place.
"""

from __future__ import annotations

# The eleven required input columns, in contract order.
BET_COLUMNS = (
    "bet_id",
    "customer_id",
    "bet_datetime",
    "bet_num",
    "betting_amount",
    "price",
    "category",
    "stake_type",
    "bet_result",
    "payout",
    "house_return",
)

# Columns parsed as doubles; bet_id is parsed as a 64-bit integer and
# bet_datetime as a timestamp without zone.
DOUBLE_COLUMNS = ("bet_num", "betting_amount", "price", "payout", "house_return")
TEXT_COLUMNS = ("customer_id", "category", "stake_type", "bet_result")
PARSED_COLUMNS = ("bet_id", "bet_datetime") + DOUBLE_COLUMNS

# Allowed labels; compared exactly, with no trimming or case folding.
ALLOWED_CATEGORIES = ("sports", "racing")
ALLOWED_STAKE_TYPES = ("cash", "bonus")
ALLOWED_BET_RESULTS = ("return", "no-return")

# Size of the first-N window and the absolute tolerance of numeric checks.
WINDOW_SIZE = 20
TOLERANCE = 1e-6

# Rule names, in the order they appear in invalid_reasons and in the report.
RULE_NAMES = (
    "duplicate_bet_id",
    "invalid_bet_datetime",
    "bet_num_not_positive_integer",
    "duplicate_customer_bet_num",
    "betting_amount_not_gt_0",
    "price_not_gt_1",
    "invalid_category",
    "invalid_stake_type",
    "invalid_bet_result",
    "payout_mismatch",
    "house_return_mismatch",
)

# Extra columns the annotation adds.
EXPECTED_PAYOUT = "expected_payout"
EXPECTED_HOUSE_RETURN = "expected_house_return"
INVALID_REASONS = "invalid_reasons"
IS_VALID = "is_valid"

QUARANTINE_COLUMNS = BET_COLUMNS + (EXPECTED_PAYOUT, EXPECTED_HOUSE_RETURN, INVALID_REASONS)
ANNOTATED_COLUMNS = QUARANTINE_COLUMNS + (IS_VALID,)
FEATURE_INPUT_COLUMNS = tuple(c for c in BET_COLUMNS if c != "bet_id")


def window_definition(size: int = WINDOW_SIZE) -> str:
    """Text stored in the report to say which rows the health window covers."""
    return f"raw bet_num between 1 and {size} inclusive"


# Report columns, in report order, and their JSON nesting.
REPORT_TOTALS = (
    "total_bets_input",
    "total_valid_bets",
    "total_invalid_bets",
    "unique_customers_input",
    "unique_customers_with_valid_bets",
    "users_removed_all_bets_invalid",
)
REPORT_WINDOW = (
    "window_definition",
    "users_with_at_least_1_invalid_bet_in_first_20",
    "total_bets_in_first_20_window",
    "invalid_bets_in_first_20_window",
    "pct_invalid_bets_in_first_20_window",
    "users_with_invalid_first_bet",
)
REPORT_COLUMNS = REPORT_TOTALS + RULE_NAMES + REPORT_WINDOW

FEATURE_COLUMNS = (
    "customer_id",
    "first_bet_datetime",
    "twentieth_bet_datetime",
    "bets_used",
    "total_betting_amount",
    "mean_betting_amount",
    "mean_price",
    "pct_racing",
    "pct_cash",
    "pct_return",
    "total_payout",
    "total_house_return",
    "feature_generated_at",
)
