"""Quality and business breakdowns over annotated bets.

Each breakdown is one grouped aggregate with per-rule or per-pair
conditional counts, then a `stack` into rows. Rows are never exploded per
rule, and every aggregate combines map-side, so a hot day, file or segment
costs one partial row per task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.rules import flag_column


def _stack_rules(df: DataFrame, keys: list[str], prefix: str, value: str) -> DataFrame:
    args = ", ".join(f"'{r}', `{prefix}{r}`" for r in betting.RULE_NAMES)
    return df.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(betting.RULE_NAMES)}, {args}) AS (rule, {value})")


def bet_date() -> Column:
    """Calendar date of the typed bet time (no zone conversion)."""
    return F.to_date("bet_datetime")


def rule_failures_by_day(annotated: DataFrame) -> DataFrame:
    """bet_date, rule, failures, rows for every (day, rule) with a failure."""
    per_day = annotated.groupBy(bet_date().alias("bet_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(flag_column(r))).alias(f"_n_{r}") for r in betting.RULE_NAMES],
    )
    stacked = _stack_rules(per_day, ["bet_date", "rows"], "_n_", "failures")
    return stacked.filter(F.col("failures") > 0).select(
        "bet_date", "rule", F.col("failures").cast("bigint"), F.col("rows").cast("bigint")
    )


def rule_failures_by_feed_file(annotated: DataFrame) -> DataFrame:
    """Per feed_file: first arrival, rows, valid and invalid rows, invalid share."""
    valid = F.col(betting.IS_VALID)
    per = annotated.groupBy("feed_file").agg(
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(valid).cast("bigint").alias("valid_rows"),
    )
    return per.select(
        "feed_file",
        "first_received_at",
        "rows",
        "valid_rows",
        (F.col("rows") - F.col("valid_rows")).alias("invalid_rows"),
        ((F.col("rows") - F.col("valid_rows")) / F.col("rows").cast("double")).alias("invalid_share"),
    )


def reason_combinations(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per exact invalid_reasons string, with its rule count."""
    return quarantine.groupBy(betting.INVALID_REASONS).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    ).withColumn("rules", F.size(F.split(F.col(betting.INVALID_REASONS), ",")).cast("int"))


def rule_cooccurrence(annotated: DataFrame) -> DataFrame:
    """Rows failing both rules, for every ordered pair failed together."""
    pairs = list(combinations(betting.RULE_NAMES, 2))
    counts = annotated.agg(
        *[
            F.count_if(F.col(flag_column(a)) & F.col(flag_column(b))).alias(f"{a}__{b}")
            for a, b in pairs
        ]
    )
    args = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    stacked = counts.selectExpr(f"stack({len(pairs)}, {args}) AS (rule_a, rule_b, rows)")
    return stacked.filter(F.col("rows") > 0).select(
        "rule_a", "rule_b", F.col("rows").cast("bigint")
    )


def duplicate_bet_groups(typed: DataFrame) -> DataFrame:
    """Per bet id seen twice or more (NULL ids as one group): copies, distinct
    versions over the eleven columns, distinct customers, exact_repeat.

    Versions are counted by grouping on (bet_id, all columns) first, so a hot
    id is pre-aggregated before the second shuffle.
    """
    versions = typed.groupBy(*betting.BET_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("bet_id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )
    return per_id.filter(F.col("copies") >= 2).withColumn(
        "exact_repeat", F.col("distinct_versions") == 1
    )


def exact_repeated_rows(raw: DataFrame) -> DataFrame:
    """Raw records delivered more than once with identical text."""
    return (
        raw.groupBy(*betting.BET_COLUMNS)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.count_distinct("feed_file").cast("bigint").alias("files"),
        )
        .filter(F.col("copies") >= 2)
    )


def late_arrivals_by_day(typed_with_arrival: DataFrame, lateness_hours: float = 24.0) -> DataFrame:
    """Per arrival day: rows, rows with a time, late rows, largest delay."""
    # The difference of times without zone is the same in every session time zone.
    delay = F.col("received_at") - F.col("bet_datetime")
    day, hour, minute, second = (F.extract(F.lit(part), delay) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole_minutes = (day.cast("bigint") * 24 + hour) * 60 + minute
    delay_us = whole_minutes * 60_000_000 + (second * 1_000_000).cast("bigint")
    limit_us = int(lateness_hours * 3600 * 1_000_000)
    return typed_with_arrival.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("bet_datetime").cast("bigint").alias("timed_rows"),
        F.count_if(delay_us > F.lit(limit_us)).cast("bigint").alias("late_rows"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def settlement_totals_by_segment(valid: DataFrame) -> DataFrame:
    """Valid bets per (category, stake_type, bet_result): counts and sums."""
    return valid.groupBy("category", "stake_type", "bet_result").agg(
        F.count(F.lit(1)).cast("bigint").alias("bets"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("betting_amount").alias("total_betting_amount"),
        F.sum("payout").alias("total_payout"),
        F.sum("house_return").alias("total_house_return"),
    )


def customer_lifetime_settlement(valid: DataFrame) -> DataFrame:
    """Totals of each customer's valid bets, whatever their number; NULL customers form one group."""
    return valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("bets"),
        F.sum("betting_amount").alias("total_betting_amount"),
        F.sum("payout").alias("total_payout"),
        F.sum("house_return").alias("total_house_return"),
    )


def daily_house_return(valid: DataFrame) -> DataFrame:
    """Valid bets per day: turnover, payouts, house result and margin."""
    per = valid.groupBy(bet_date().alias("bet_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bets"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.sum("betting_amount").alias("total_betting_amount"),
        F.sum("payout").alias("total_payout"),
        F.sum("house_return").alias("total_house_return"),
    )
    return per.withColumn(
        "house_margin", F.try_divide(F.col("total_house_return"), F.col("total_betting_amount"))
    )


def top_customers_by_bets(annotated: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with most rows: rank, customer_id, bets, valid_bets, share.

    A distributed top-k (each task keeps k rows); the total row count is one
    scalar aggregate.
    """
    per = (
        annotated.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("bets"),
            F.count_if(F.col(betting.IS_VALID)).cast("bigint").alias("valid_bets"),
        )
    )
    top = per.orderBy(F.desc("bets"), F.asc("customer_id")).limit(k)
    total = annotated.agg(F.count(F.lit(1)).alias("_total")).first()["_total"]
    rank = F.row_number().over(Window.orderBy(F.desc("bets"), F.asc("customer_id")))
    return top.select(
        rank.cast("bigint").alias("rank"),
        "customer_id",
        "bets",
        "valid_bets",
        (F.col("bets") / F.lit(float(max(total, 1)))).alias("share"),
    )


def quarantine_review_sample(annotated: DataFrame, k: int = 5) -> DataFrame:
    """For each rule, the first k failing rows by a fixed order.

    One distributed top-k per rule (each task keeps k rows), then a union of
    at most k rows per rule.
    """
    order = [
        F.asc_nulls_last("bet_id"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("bet_num"),
        F.asc_nulls_last("bet_datetime"),
        F.asc_nulls_last(betting.INVALID_REASONS),
    ]
    cols = ["bet_id", "customer_id", "bet_num", "bet_datetime", betting.INVALID_REASONS]
    parts = []
    for rule in betting.RULE_NAMES:
        picked = annotated.filter(F.col(flag_column(rule))).select(*cols).orderBy(*order).limit(k)
        parts.append(picked.withColumn("rule", F.lit(rule)))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    pick = F.row_number().over(Window.partitionBy("rule").orderBy(*order)).cast("int")
    return merged.withColumn("pick", pick).select("rule", "pick", *cols)


def payout_corrections(annotated: DataFrame) -> DataFrame:
    """What each customer was paid too little or too much on bets that are sound apart from their settlement.

    Input: an annotation that keeps its rule flags. Amounts that cannot be told,
    as the payout is missing or infinite, are counted as unresolved.
    """
    settlement = ("payout_mismatch", "house_return_mismatch")
    sound = ~F.greatest(*[F.col(flag_column(r)) for r in betting.RULE_NAMES if r not in settlement])
    wrong = annotated.filter(F.col(flag_column("payout_mismatch")) & sound)
    short = F.col(betting.EXPECTED_PAYOUT) - F.col("payout")
    infinite = F.greatest(F.abs("payout"), F.abs(betting.EXPECTED_PAYOUT)) == F.lit(float("inf"))
    resolved = F.col("payout").isNotNull() & ~infinite

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(resolved & (amount > 0), amount)), F.lit(0.0))

    return wrong.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("wrong_bets"),
        F.count_if(~resolved).alias("unresolved_bets"),
        total(short).alias("underpaid"),
        total(-short).alias("overpaid"),
    )


def customer_retention_by_month(valid: DataFrame) -> DataFrame:
    """Per month of first bets and months since: how many of the cohort still bet, and their house return.

    Bets are first summed per customer and month, so what follows sees at most a
    row for each month of a customer.
    """
    month = F.trunc(F.to_date("bet_datetime"), "month").alias("month")
    monthly = valid.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", month).agg(F.sum("house_return").alias("house_return"))
    begun = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = begun.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("house_return").alias("total_house_return")
    )
    # All of a cohort bet in its first month.
    customers = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("customers", customers).select(
        "cohort_month", "months_later", "customers", "active_customers",
        (F.col("active_customers") / F.col("customers")).alias("retention"), "total_house_return",
    )
