"""Reference SQL (DuckDB dialect) for the exact named queries.

Each constant states, independently of the Spark code, what one named query
returns over views named after the tables (bet_feed, bet_ledger). Tests run
them in DuckDB and compare with the Spark results. They use window functions
freely because they only serve as a specification on small data.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO = r"([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"


def _double(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_NUMBER}') THEN TRY_CAST({c} AS DOUBLE) "
        f"WHEN lower({c}) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) "
        f"WHEN lower({c}) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) END"
    )


def _bigint(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) "
        f"WHEN regexp_full_match({c}, '{_NUMBER}') AND TRY_CAST({c} AS DOUBLE) = floor(TRY_CAST({c} AS DOUBLE)) "
        f"AND abs(TRY_CAST({c} AS DOUBLE)) < 9.0e15 THEN CAST(TRY_CAST({c} AS DOUBLE) AS BIGINT) END"
    )


def _timestamp(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '{_ISO}') "
        f"THEN TRY_CAST(regexp_extract({c}, '^{_ISO}$', 1) AS TIMESTAMP) END"
    )


TYPED_FEED_SQL = f"""
SELECT {_bigint('bet_id')} AS bet_id, customer_id, {_timestamp('bet_datetime')} AS bet_datetime,
       {_double('bet_num')} AS bet_num, {_double('betting_amount')} AS betting_amount,
       {_double('price')} AS price, category, stake_type, bet_result,
       {_double('payout')} AS payout, {_double('house_return')} AS house_return,
       feed_file, received_at
FROM bet_feed
"""

def _isnan(c: str) -> str:
    return f"coalesce(lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan'), false)"


TYPED_LEDGER_SQL = f"""
SELECT bet_id, customer_id, bet_datetime,
       CASE WHEN {_isnan('bet_num')} THEN NULL ELSE bet_num END AS bet_num,
       CASE WHEN {_isnan('betting_amount')} THEN NULL ELSE betting_amount END AS betting_amount,
       CASE WHEN {_isnan('price')} THEN NULL ELSE price END AS price,
       category, stake_type, bet_result,
       CASE WHEN {_isnan('payout')} THEN NULL ELSE payout END AS payout,
       CASE WHEN {_isnan('house_return')} THEN NULL ELSE house_return END AS house_return,
       NULL AS feed_file, settled_at AS received_at
FROM bet_ledger
"""

_COLS = (
    "bet_id, customer_id, bet_datetime, bet_num, betting_amount, price, "
    "category, stake_type, bet_result, payout, house_return"
)


def _close(a: str, b: str) -> str:
    return (
        f"coalesce({a} IS NOT NULL AND {b} IS NOT NULL AND NOT {_isnan(a)} AND NOT {_isnan(b)} "
        f"AND ({a} = {b} OR abs({a} - {b}) <= 1e-6), false)"
    )


def annotated_sql(typed_sql: str) -> str:
    """Typed rows with expected values, one boolean per rule, reasons and is_valid."""
    return f"""
WITH typed AS ({typed_sql}),
e AS (
  SELECT *,
    CASE WHEN bet_result = 'no-return' THEN 0.0
         WHEN bet_result = 'return' AND stake_type = 'cash' THEN betting_amount * price
         WHEN bet_result = 'return' AND stake_type = 'bonus' THEN betting_amount * (price - 1.0)
    END AS expected_payout,
    coalesce(bet_num > 0 AND (bet_num % 1) <= 1e-6, false) AS pos_int,
    (betting_amount IS NOT NULL AND price IS NOT NULL
     AND coalesce(stake_type IN ('cash', 'bonus'), false)
     AND coalesce(bet_result IN ('return', 'no-return'), false)) AS guard
  FROM typed
),
e2 AS (
  SELECT *,
    CASE WHEN bet_result = 'no-return' AND stake_type = 'cash' THEN betting_amount
         WHEN bet_result = 'no-return' AND stake_type = 'bonus' THEN 0.0
         WHEN bet_result = 'return' AND stake_type = 'cash' THEN betting_amount - expected_payout
         WHEN bet_result = 'return' AND stake_type = 'bonus' THEN -expected_payout
    END AS expected_house_return
  FROM e
),
f AS (
  SELECT *,
    count(*) OVER (PARTITION BY bet_id) > 1 AS duplicate_bet_id,
    bet_datetime IS NULL AS invalid_bet_datetime,
    NOT pos_int AS bet_num_not_positive_integer,
    (customer_id IS NOT NULL AND pos_int
     AND count(*) OVER (PARTITION BY customer_id, bet_num) > 1) AS duplicate_customer_bet_num,
    NOT coalesce(betting_amount > 0, false) AS betting_amount_not_gt_0,
    NOT coalesce(price > 1, false) AS price_not_gt_1,
    NOT coalesce(category IN ('sports', 'racing'), false) AS invalid_category,
    NOT coalesce(stake_type IN ('cash', 'bonus'), false) AS invalid_stake_type,
    NOT coalesce(bet_result IN ('return', 'no-return'), false) AS invalid_bet_result,
    guard AND NOT {_close('payout', 'expected_payout')} AS payout_mismatch,
    guard AND NOT {_close('house_return', 'expected_house_return')} AS house_return_mismatch
  FROM e2
)
SELECT *,
  concat_ws(',',
    CASE WHEN duplicate_bet_id THEN 'duplicate_bet_id' END,
    CASE WHEN invalid_bet_datetime THEN 'invalid_bet_datetime' END,
    CASE WHEN bet_num_not_positive_integer THEN 'bet_num_not_positive_integer' END,
    CASE WHEN duplicate_customer_bet_num THEN 'duplicate_customer_bet_num' END,
    CASE WHEN betting_amount_not_gt_0 THEN 'betting_amount_not_gt_0' END,
    CASE WHEN price_not_gt_1 THEN 'price_not_gt_1' END,
    CASE WHEN invalid_category THEN 'invalid_category' END,
    CASE WHEN invalid_stake_type THEN 'invalid_stake_type' END,
    CASE WHEN invalid_bet_result THEN 'invalid_bet_result' END,
    CASE WHEN payout_mismatch THEN 'payout_mismatch' END,
    CASE WHEN house_return_mismatch THEN 'house_return_mismatch' END) AS invalid_reasons,
  NOT (duplicate_bet_id OR invalid_bet_datetime OR bet_num_not_positive_integer
       OR duplicate_customer_bet_num OR betting_amount_not_gt_0 OR price_not_gt_1
       OR invalid_category OR invalid_stake_type OR invalid_bet_result
       OR payout_mismatch OR house_return_mismatch) AS is_valid
FROM f
"""


ANNOTATED_FEED_SQL = annotated_sql(TYPED_FEED_SQL)
ANNOTATED_LEDGER_SQL = annotated_sql(TYPED_LEDGER_SQL)

_A = f"WITH a AS ({ANNOTATED_FEED_SQL})"
_WIN = "a.pos_int AND a.bet_num <= 20"
_FEAT = "a.is_valid AND a.bet_num BETWEEN 1 AND 20"


def _report_sql(annotated: str) -> str:
    return f"""
WITH a AS ({annotated}),
c AS (
  SELECT customer_id, count(*) AS n, count_if(is_valid) AS v,
         count_if(pos_int AND bet_num <= 20 AND NOT is_valid) AS wi,
         bool_or(bet_num = 1 AND NOT is_valid) AS f1
  FROM a GROUP BY customer_id
)
SELECT
  (SELECT count(*) FROM a)::BIGINT AS total_bets_input,
  (SELECT count_if(is_valid) FROM a)::BIGINT AS total_valid_bets,
  (SELECT count_if(NOT is_valid) FROM a)::BIGINT AS total_invalid_bets,
  (SELECT count(*) FROM c WHERE customer_id IS NOT NULL)::BIGINT AS unique_customers_input,
  (SELECT count(*) FROM c WHERE customer_id IS NOT NULL AND v > 0)::BIGINT AS unique_customers_with_valid_bets,
  (SELECT count(*) FROM c WHERE customer_id IS NOT NULL AND v = 0)::BIGINT AS users_removed_all_bets_invalid,
  (SELECT count_if(duplicate_bet_id) FROM a)::BIGINT AS duplicate_bet_id,
  (SELECT count_if(invalid_bet_datetime) FROM a)::BIGINT AS invalid_bet_datetime,
  (SELECT count_if(bet_num_not_positive_integer) FROM a)::BIGINT AS bet_num_not_positive_integer,
  (SELECT count_if(duplicate_customer_bet_num) FROM a)::BIGINT AS duplicate_customer_bet_num,
  (SELECT count_if(betting_amount_not_gt_0) FROM a)::BIGINT AS betting_amount_not_gt_0,
  (SELECT count_if(price_not_gt_1) FROM a)::BIGINT AS price_not_gt_1,
  (SELECT count_if(invalid_category) FROM a)::BIGINT AS invalid_category,
  (SELECT count_if(invalid_stake_type) FROM a)::BIGINT AS invalid_stake_type,
  (SELECT count_if(invalid_bet_result) FROM a)::BIGINT AS invalid_bet_result,
  (SELECT count_if(payout_mismatch) FROM a)::BIGINT AS payout_mismatch,
  (SELECT count_if(house_return_mismatch) FROM a)::BIGINT AS house_return_mismatch,
  'raw bet_num between 1 and 20 inclusive' AS window_definition,
  (SELECT count(*) FROM c WHERE customer_id IS NOT NULL AND wi > 0)::BIGINT
    AS users_with_at_least_1_invalid_bet_in_first_20,
  (SELECT count_if(pos_int AND bet_num <= 20) FROM a)::BIGINT AS total_bets_in_first_20_window,
  (SELECT count_if(pos_int AND bet_num <= 20 AND NOT is_valid) FROM a)::BIGINT
    AS invalid_bets_in_first_20_window,
  coalesce((SELECT count_if(pos_int AND bet_num <= 20 AND NOT is_valid)::DOUBLE
            / nullif(count_if(pos_int AND bet_num <= 20), 0) FROM a), 0.0)
    AS pct_invalid_bets_in_first_20_window,
  (SELECT count(*) FROM c WHERE customer_id IS NOT NULL AND f1)::BIGINT AS users_with_invalid_first_bet
"""


VALIDATION_REPORT_SQL = _report_sql(ANNOTATED_FEED_SQL)
TYPED_LEDGER_REPORT_SQL = _report_sql(ANNOTATED_LEDGER_SQL)

COERCE_BETS_SQL = f"SELECT {_COLS} FROM ({TYPED_FEED_SQL})"

ANNOTATE_BETS_SQL = (
    f"{_A} SELECT {_COLS}, expected_payout, expected_house_return, invalid_reasons, is_valid FROM a"
)
VALID_ROWS_SQL = f"{_A} SELECT {_COLS} FROM a WHERE is_valid"
QUARANTINE_ROWS_SQL = (
    f"{_A} SELECT {_COLS}, expected_payout, expected_house_return, invalid_reasons FROM a WHERE NOT is_valid"
)
TYPED_QUARANTINE_ROWS_SQL = (
    f"WITH a AS ({ANNOTATED_LEDGER_SQL}) "
    f"SELECT {_COLS}, expected_payout, expected_house_return, invalid_reasons FROM a WHERE NOT is_valid"
)
HEALTH_WINDOW_SQL = f"{_A} SELECT customer_id, bet_num, is_valid FROM a WHERE {_WIN}"
FEATURE_WINDOW_SQL = (
    f"{_A} SELECT customer_id, bet_datetime, bet_num, betting_amount, price, category, "
    f"stake_type, bet_result, payout, house_return FROM a WHERE {_FEAT}"
)


def rule_rows_sql(rule: str, extra: str = "") -> str:
    """Rows failing one rule, with the eleven columns and optional extras."""
    return f"{_A} SELECT {_COLS}{extra} FROM a WHERE {rule}"


FORMULA_GUARD_SQL = f"{_A} SELECT {_COLS}, guard AS checked FROM a"
EXPECTED_PAYOUT_SQL = f"{_A} SELECT {_COLS}, expected_payout FROM a"
EXPECTED_HOUSE_RETURN_SQL = f"{_A} SELECT {_COLS}, expected_house_return FROM a"

ROW_TOTALS_SQL = f"""{_A}
SELECT count(*)::BIGINT AS total_bets_input, count_if(is_valid)::BIGINT AS total_valid_bets,
       count_if(NOT is_valid)::BIGINT AS total_invalid_bets FROM a"""
CUSTOMERS_INPUT_SQL = f"{_A} SELECT count(DISTINCT customer_id)::BIGINT AS unique_customers_input FROM a"
CUSTOMERS_VALID_SQL = (
    f"{_A} SELECT count(DISTINCT customer_id)::BIGINT AS unique_customers_with_valid_bets FROM a WHERE is_valid"
)
CUSTOMERS_REMOVED_SQL = f"""{_A}
SELECT count(*)::BIGINT AS users_removed_all_bets_invalid FROM (
  SELECT customer_id FROM a WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING NOT bool_or(is_valid))"""
INVALID_BY_RULE_SQL = f"""{_A}
SELECT count_if(duplicate_bet_id)::BIGINT AS duplicate_bet_id,
       count_if(invalid_bet_datetime)::BIGINT AS invalid_bet_datetime,
       count_if(bet_num_not_positive_integer)::BIGINT AS bet_num_not_positive_integer,
       count_if(duplicate_customer_bet_num)::BIGINT AS duplicate_customer_bet_num,
       count_if(betting_amount_not_gt_0)::BIGINT AS betting_amount_not_gt_0,
       count_if(price_not_gt_1)::BIGINT AS price_not_gt_1,
       count_if(invalid_category)::BIGINT AS invalid_category,
       count_if(invalid_stake_type)::BIGINT AS invalid_stake_type,
       count_if(invalid_bet_result)::BIGINT AS invalid_bet_result,
       count_if(payout_mismatch)::BIGINT AS payout_mismatch,
       count_if(house_return_mismatch)::BIGINT AS house_return_mismatch
FROM a"""
WINDOW_TOTALS_SQL = f"""{_A}
SELECT count_if({_WIN})::BIGINT AS total_bets_in_first_20_window,
       count_if({_WIN} AND NOT is_valid)::BIGINT AS invalid_bets_in_first_20_window FROM a"""
WINDOW_INVALID_RATIO_SQL = f"""{_A}
SELECT coalesce(count_if({_WIN} AND NOT is_valid)::DOUBLE / nullif(count_if({_WIN}), 0), 0.0)
       AS pct_invalid_bets_in_first_20_window FROM a"""
WINDOW_CUSTOMERS_AFFECTED_SQL = f"""{_A}
SELECT count(DISTINCT customer_id)::BIGINT AS users_with_at_least_1_invalid_bet_in_first_20
FROM a WHERE {_WIN} AND NOT is_valid"""
INVALID_FIRST_BET_SQL = f"""{_A}
SELECT count(DISTINCT customer_id)::BIGINT AS users_with_invalid_first_bet
FROM a WHERE bet_num = 1 AND NOT is_valid"""
CUSTOMER_QUALITY_PROFILE_SQL = f"""{_A}
SELECT customer_id, count(*)::BIGINT AS rows, count_if(is_valid)::BIGINT AS valid_rows,
       count_if(NOT is_valid)::BIGINT AS invalid_rows, count_if({_WIN})::BIGINT AS window_rows,
       count_if({_WIN} AND NOT is_valid)::BIGINT AS window_invalid_rows,
       count_if({_FEAT})::BIGINT AS feature_rows,
       coalesce(bool_or(bet_num = 1 AND NOT is_valid), false) AS invalid_first_bet
FROM a GROUP BY customer_id"""

_FW = f"{_A}, w AS (SELECT * FROM a WHERE {_FEAT})"
FIRST_BET_DATETIME_SQL = f"""{_FW}
SELECT customer_id, first(bet_datetime ORDER BY bet_num, bet_datetime) AS first_bet_datetime
FROM w GROUP BY customer_id"""
TWENTIETH_BET_DATETIME_SQL = f"""{_FW}
SELECT customer_id, max(CASE WHEN bet_num = 20 THEN bet_datetime END) AS twentieth_bet_datetime
FROM w GROUP BY customer_id"""
VALID_BET_ORDER_SQL = f"""{_FW}
SELECT customer_id, bet_num, bet_datetime,
       row_number() OVER (PARTITION BY customer_id ORDER BY bet_num, bet_datetime)::BIGINT AS valid_bet_order
FROM w"""
WINDOW_COVERAGE_SQL = f"""{_FW},
k AS (SELECT customer_id, count(*)::BIGINT AS bets_used, list(DISTINCT floor(bet_num)::INT) AS cov
      FROM w GROUP BY customer_id)
SELECT customer_id, bets_used,
       list_filter(range(1, 21)::INT[], lambda x: NOT list_contains(cov, x)) AS missing_bet_nums,
       len(list_filter(range(1, 21)::INT[], lambda x: NOT list_contains(cov, x))) = 0 AS complete
FROM k"""
BETS_USED_HISTOGRAM_SQL = f"""{_FW},
feat AS (SELECT customer_id, count(*) AS bets_used,
                max(CASE WHEN bet_num = 20 THEN bet_datetime END) AS t20
         FROM w WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT bets_used::BIGINT AS bets_used, count(*)::BIGINT AS customers, count(t20)::BIGINT AS with_twentieth
FROM feat GROUP BY bets_used"""
BET_ORDER_TIME_CONFLICTS_SQL = f"""{_A},
v AS (SELECT customer_id, bet_num, bet_datetime,
             lag(bet_num) OVER (PARTITION BY customer_id ORDER BY bet_num) AS prev_bet_num,
             lag(bet_datetime) OVER (PARTITION BY customer_id ORDER BY bet_num) AS prev_bet_datetime
      FROM a WHERE is_valid AND customer_id IS NOT NULL)
SELECT * FROM v WHERE bet_datetime < prev_bet_datetime"""
TOP_CUSTOMERS_BY_BETS_SQL = f"""{_A},
t AS (SELECT count(*) AS total FROM a),
c AS (SELECT customer_id, count(*)::BIGINT AS bets, count_if(is_valid)::BIGINT AS valid_bets
      FROM a WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT row_number() OVER (ORDER BY bets DESC, customer_id)::BIGINT AS rank, customer_id, bets,
       valid_bets, bets / (SELECT total FROM t)::DOUBLE AS share
FROM c ORDER BY bets DESC, customer_id LIMIT 10"""

_RULES = (
    "duplicate_bet_id", "invalid_bet_datetime", "bet_num_not_positive_integer",
    "duplicate_customer_bet_num", "betting_amount_not_gt_0", "price_not_gt_1",
    "invalid_category", "invalid_stake_type", "invalid_bet_result", "payout_mismatch",
    "house_return_mismatch",
)
_UNPIVOT = " UNION ALL ".join(f"SELECT a.*, '{r}' AS rule FROM a WHERE {r}" for r in _RULES)
RULE_FAILURES_BY_DAY_SQL = f"""{_A},
r AS (SELECT CAST(bet_datetime AS DATE) AS bet_date, count(*) AS n FROM a GROUP BY 1),
f AS ({_UNPIVOT})
SELECT CAST(f.bet_datetime AS DATE) AS bet_date, rule, count(*)::BIGINT AS failures,
       any_value(r.n)::BIGINT AS rows
FROM f JOIN r ON CAST(f.bet_datetime AS DATE) IS NOT DISTINCT FROM r.bet_date
GROUP BY 1, 2"""
RULE_FAILURES_BY_FEED_FILE_SQL = f"""{_A}
SELECT feed_file, min(received_at) AS first_received_at, count(*)::BIGINT AS rows,
       count_if(is_valid)::BIGINT AS valid_rows, count_if(NOT is_valid)::BIGINT AS invalid_rows,
       count_if(NOT is_valid) / count(*)::DOUBLE AS invalid_share
FROM a GROUP BY feed_file"""
REASON_COMBINATIONS_SQL = f"""{_A}
SELECT invalid_reasons, count(*)::BIGINT AS rows, len(string_split(invalid_reasons, ','))::INT AS rules
FROM a WHERE NOT is_valid GROUP BY invalid_reasons"""
_PAIRS = [(x, y) for i, x in enumerate(_RULES) for y in _RULES[i + 1:]]
RULE_COOCCURRENCE_SQL = f"""{_A},
p AS ({" UNION ALL ".join(f"SELECT '{x}' AS rule_a, '{y}' AS rule_b, count_if({x} AND {y})::BIGINT AS rows FROM a" for x, y in _PAIRS)})
SELECT rule_a, rule_b, rows FROM p WHERE rows > 0"""
DUPLICATE_BET_GROUPS_SQL = f"""{_A},
v AS (SELECT bet_id, customer_id, count(*) AS n FROM a
      GROUP BY bet_id, customer_id, bet_datetime, bet_num, betting_amount, price, category,
               stake_type, bet_result, payout, house_return)
SELECT bet_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_versions,
       count(DISTINCT customer_id)::BIGINT AS customers, count(*) = 1 AS exact_repeat
FROM v GROUP BY bet_id HAVING sum(n) >= 2"""
EXACT_REPEATED_ROWS_SQL = f"""
SELECT {_COLS}, count(*)::BIGINT AS copies, count(DISTINCT feed_file)::BIGINT AS files
FROM bet_feed GROUP BY ALL HAVING count(*) >= 2"""
LATE_ARRIVALS_BY_DAY_SQL = f"""
WITH t AS (SELECT received_at, {_timestamp('bet_datetime')} AS bt FROM bet_feed)
SELECT CAST(received_at AS DATE) AS received_date, count(*)::BIGINT AS rows, count(bt)::BIGINT AS timed_rows,
       count_if(date_diff('microsecond', bt, received_at) > 86400000000)::BIGINT AS late_rows,
       max(date_diff('microsecond', bt, received_at)) / 3600000000.0 AS max_delay_hours
FROM t GROUP BY 1"""
SETTLEMENT_TOTALS_BY_SEGMENT_SQL = f"""{_A}
SELECT category, stake_type, bet_result, count(*)::BIGINT AS bets,
       count(DISTINCT customer_id)::BIGINT AS customers, sum(betting_amount) AS total_betting_amount,
       sum(payout) AS total_payout, sum(house_return) AS total_house_return
FROM a WHERE is_valid GROUP BY 1, 2, 3"""
CUSTOMER_LIFETIME_SETTLEMENT_SQL = f"""{_A}
SELECT customer_id, count(*)::BIGINT AS bets, sum(betting_amount) AS total_betting_amount,
       sum(payout) AS total_payout, sum(house_return) AS total_house_return
FROM a WHERE is_valid GROUP BY 1"""
DAILY_HOUSE_RETURN_SQL = f"""{_A}
SELECT CAST(bet_datetime AS DATE) AS bet_date, count(*)::BIGINT AS bets,
       count(DISTINCT customer_id)::BIGINT AS customers, sum(betting_amount) AS total_betting_amount,
       sum(payout) AS total_payout, sum(house_return) AS total_house_return,
       sum(house_return) / nullif(sum(betting_amount), 0) AS house_margin
FROM a WHERE is_valid GROUP BY 1"""
_PARSED = ("bet_id", "bet_datetime", "bet_num", "betting_amount", "price", "payout", "house_return")


def _parsed(c: str) -> str:
    if c == "bet_id":
        return _bigint(c)
    if c == "bet_datetime":
        return _timestamp(c)
    return _double(c)


UNPARSABLE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count_if({c} IS NULL)::BIGINT AS raw_nulls,
       count_if({c} IS NOT NULL AND ({_parsed(c)}) IS NULL)::BIGINT AS unparsable FROM bet_feed"""
    for c in _PARSED
)

UNDELIVERED_BETS_SQL = f"""{_A},
d AS (SELECT DISTINCT customer_id, floor(bet_num)::BIGINT AS n FROM a
      WHERE customer_id IS NOT NULL AND pos_int AND bet_num >= 1 AND bet_num < 9007199254740992),
p AS (SELECT customer_id, n, coalesce(lag(n) OVER (PARTITION BY customer_id ORDER BY n), 0) AS before FROM d)
SELECT customer_id, before + 1 AS first_bet_num, n - 1 AS last_bet_num, n - 1 - before AS bets FROM p WHERE n - 1 > before"""

PAYOUT_CORRECTIONS_SQL = f"""{_A},
w AS (SELECT customer_id, payout, expected_payout,
        payout IS NOT NULL AND NOT isinf(payout) AND NOT isinf(expected_payout) AS resolved
      FROM a WHERE invalid_reasons IN ('payout_mismatch', 'payout_mismatch,house_return_mismatch'))
SELECT customer_id, count(*) AS wrong_bets, count(*) FILTER (WHERE NOT resolved) AS unresolved_bets,
  coalesce(sum(expected_payout - payout) FILTER (WHERE resolved AND expected_payout > payout), 0.0) AS underpaid,
  coalesce(sum(payout - expected_payout) FILTER (WHERE resolved AND payout > expected_payout), 0.0) AS overpaid
FROM w GROUP BY customer_id"""

CUSTOMER_RETENTION_BY_MONTH_SQL = f"""{_A},
v AS (SELECT customer_id, date_trunc('month', bet_datetime) AS m, house_return,
        date_trunc('month', min(bet_datetime) OVER (PARTITION BY customer_id)) AS c
      FROM a WHERE is_valid AND customer_id IS NOT NULL),
s AS (SELECT c, count(DISTINCT customer_id) AS customers FROM v GROUP BY c)
SELECT c::DATE AS cohort_month, datediff('month', c, m) AS months_later, any_value(customers) AS customers,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(customers) AS retention,
  sum(house_return) AS total_house_return
FROM v JOIN s USING (c) GROUP BY c, m"""
