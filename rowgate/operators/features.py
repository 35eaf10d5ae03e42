"""Per-customer features over each customer's valid bets numbered 1 to N.

The feature table is one grouped aggregate. Every column, including the time
of the lowest-numbered bet (`min_by`), is an aggregate that combines map-side,
so no sort or window is needed and a large group costs one partial row per
task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.rules import in_feature_window, in_health_window
from rowgate.operators.sequence import previous_in_groups, running_totals, written_copy


def generation_instant(at: datetime | None = None) -> Column:
    """One fixed UTC instant as a timestamp literal.

    Taken once on the driver, so every row and every action sees the same
    value (current_timestamp() would change between actions).
    """
    at = at or datetime.now(timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    return F.lit(at).cast("timestamp")


def _within(cond: Column | None, value: Column) -> Column:
    return value if cond is None else F.when(cond, value)


def _share(flag: Column, cond: Column | None) -> Column:
    return F.avg(_within(cond, F.when(flag, F.lit(1.0)).otherwise(F.lit(0.0))))


def first_bet_time(cond: Column | None = None) -> Column:
    """Time of the row with the lowest bet_num; ties take the earliest
    non-NULL time. Rows outside `cond` are ignored."""
    order = F.struct(F.col("bet_num"), F.col("bet_datetime").isNull(), F.col("bet_datetime"))
    return F.min_by("bet_datetime", _within(cond, order))


def nth_bet_time(size: int = betting.WINDOW_SIZE, cond: Column | None = None) -> Column:
    """Latest time among rows numbered exactly N; NULL if there is none."""
    hit = F.col("bet_num") == F.lit(float(size))
    if cond is not None:
        hit = cond & hit
    return F.max(F.when(hit, F.col("bet_datetime")))


def feature_aggregates(size: int = betting.WINDOW_SIZE, cond: Column | None = None) -> list[Column]:
    """The feature columns (without customer_id and the stamp) as aggregates.

    With `cond`, only rows where it holds contribute, so the features can be
    computed in the same aggregate as other per-customer figures.
    """
    count = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    return [
        first_bet_time(cond).alias("first_bet_datetime"),
        nth_bet_time(size, cond).alias("twentieth_bet_datetime"),
        count.cast("bigint").alias("bets_used"),
        F.sum(_within(cond, F.col("betting_amount"))).cast("double").alias("total_betting_amount"),
        F.avg(_within(cond, F.col("betting_amount"))).cast("double").alias("mean_betting_amount"),
        F.avg(_within(cond, F.col("price"))).cast("double").alias("mean_price"),
        _share(F.col("category") == "racing", cond).alias("pct_racing"),
        _share(F.col("stake_type") == "cash", cond).alias("pct_cash"),
        _share(F.col("bet_result") == "return", cond).alias("pct_return"),
        F.sum(_within(cond, F.col("payout"))).cast("double").alias("total_payout"),
        F.sum(_within(cond, F.col("house_return"))).cast("double").alias("total_house_return"),
    ]


def customer_features(
    window_rows: DataFrame,
    size: int = betting.WINDOW_SIZE,
    generated_at: datetime | None = None,
) -> DataFrame:
    """One feature row per customer (NULL customer as one group) from the rows
    of the feature window."""
    agg = window_rows.groupBy("customer_id").agg(*feature_aggregates(size))
    return agg.withColumn("feature_generated_at", generation_instant(generated_at)).select(
        *betting.FEATURE_COLUMNS
    )


def sort_features(features: DataFrame) -> DataFrame:
    """Order by customer_id in binary order, NULL customer last."""
    return features.orderBy(F.asc_nulls_last("customer_id"))


def first_bet_datetime(window_rows: DataFrame) -> DataFrame:
    """customer_id, first_bet_datetime."""
    return window_rows.groupBy("customer_id").agg(first_bet_time().alias("first_bet_datetime"))


def twentieth_bet_datetime(window_rows: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """customer_id, twentieth_bet_datetime."""
    return window_rows.groupBy("customer_id").agg(nth_bet_time(size).alias("twentieth_bet_datetime"))


def valid_bet_order(window_rows: DataFrame) -> DataFrame:
    """Number each customer's window rows 1, 2, 3, ... by bet_num, then time.

    A known customer has one valid row for each bet_num, so a plain window does.
    Rows without a customer are one group of any size and are numbered in ranges.
    """
    rows = written_copy(window_rows.select("customer_id", "bet_num", "bet_datetime"), "window-rows")
    order = [F.col("bet_num").asc(), F.col("bet_datetime").asc_nulls_last()]
    known = rows.filter(F.col("customer_id").isNotNull()).withColumn(
        "valid_bet_order", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)).cast("bigint")
    )
    unknown = rows.filter(F.col("customer_id").isNull())
    return known.unionByName(running_totals(unknown, order, {"valid_bet_order": F.lit(1)}))


def window_coverage(window_rows: DataFrame, size: int = betting.WINDOW_SIZE) -> DataFrame:
    """Which of the sequence numbers 1..N have no row, per customer.

    The set of covered integers has at most N values, so collecting it is
    bounded even for a very large group.
    """
    per = window_rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("bets_used"),
        F.collect_set(F.floor("bet_num").cast("int")).alias("_covered"),
    )
    missing = F.filter(
        F.sequence(F.lit(1), F.lit(size)), lambda k: ~F.array_contains(F.col("_covered"), k)
    )
    return per.select(
        "customer_id",
        "bets_used",
        missing.alias("missing_bet_nums"),
        (F.size(missing) == 0).alias("complete"),
    )


def bet_order_time_conflicts(valid: DataFrame) -> DataFrame:
    """Valid bets dated earlier than the customer's previous valid bet by bet_num.

    Considers all bet numbers of non-NULL customers, whose bet_num values are
    distinct after validation.
    """
    rows = valid.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "bet_num", "bet_datetime"
    )
    with_prev = previous_in_groups(rows, "customer_id", "bet_num", ["bet_num", "bet_datetime"])
    return with_prev.filter(F.col("bet_datetime") < F.col("prev_bet_datetime")).select(
        "customer_id", "bet_num", "bet_datetime", "prev_bet_num", "prev_bet_datetime"
    )


def bets_used_histogram(features: DataFrame) -> DataFrame:
    """Customers per bets_used value, and how many of them have an Nth bet."""
    return (
        features.filter(F.col("customer_id").isNotNull())
        .groupBy("bets_used")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.count("twentieth_bet_datetime").cast("bigint").alias("with_twentieth"),
        )
    )


def feature_cohorts_by_month(features: DataFrame) -> DataFrame:
    """Mean features per month of the customer's first valid window bet."""
    return (
        features.filter(F.col("customer_id").isNotNull())
        .withColumn("cohort_month", F.trunc(F.to_date("first_bet_datetime"), "month"))
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.avg(F.col("bets_used").cast("double")).alias("mean_bets_used"),
            F.avg("total_betting_amount").alias("mean_total_betting_amount"),
            F.avg("pct_racing").alias("mean_pct_racing"),
            F.avg("pct_return").alias("mean_pct_return"),
            F.sum("total_house_return").alias("total_house_return"),
        )
    )


DRIFT_FEATURES = (
    "bets_used",
    "total_betting_amount",
    "mean_betting_amount",
    "mean_price",
    "pct_racing",
    "pct_cash",
    "pct_return",
    "total_payout",
    "total_house_return",
)


def feature_drift_by_month(features: DataFrame, errors: float = 3.0) -> DataFrame:
    """Each monthly cohort's feature means beside those of the month before.

    A feature has shifted when its mean moved by more than `errors` standard
    errors. NULL, NaN and infinite values are left out. Only the monthly
    figures, one row per month and feature, go through the window.
    """
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in DRIFT_FEATURES)
    monthly = (
        features.filter(F.col("customer_id").isNotNull())
        .withColumn("cohort_month", F.trunc(F.to_date("first_bet_datetime"), "month"))
        .selectExpr("cohort_month", f"stack({len(DRIFT_FEATURES)}, {pairs}) AS (feature, value)")
        .filter(F.abs("value") < F.lit(float("inf")))
        .groupBy("cohort_month", "feature")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.avg("value").alias("mean"),
            F.var_samp("value").alias("_variance"),
        )
    )
    earlier = F.lag(F.struct("cohort_month", "customers", "mean", "_variance")).over(
        Window.partitionBy("feature").orderBy("cohort_month")
    )
    compared = monthly.withColumn("_earlier", earlier).withColumn(
        "_before", F.when(F.col("_earlier.cohort_month") == F.add_months("cohort_month", -1), F.col("_earlier"))
    )
    error = F.sqrt(
        F.col("_variance") / F.col("customers") + F.col("_before._variance") / F.col("_before.customers")
    )
    change = F.col("mean") - F.col("_before.mean")
    in_errors = F.when(error > 0, change / error)
    return compared.select(
        "cohort_month",
        "feature",
        "customers",
        "mean",
        F.col("_before.mean").alias("previous_mean"),
        change.alias("change"),
        in_errors.alias("change_in_errors"),
        F.coalesce(F.abs(in_errors) > F.lit(errors), F.lit(False)).alias("shifted"),
    )


def features_with_window_health(
    annotated: DataFrame,
    size: int = betting.WINDOW_SIZE,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Feature rows with the customer's window_invalid_rows and invalid_first_bet.

    Features and health come from one grouped aggregate over the annotated
    rows, so there is a single shuffle and no join. Customers without a valid
    window bet give no row.
    """
    valid = F.col(betting.IS_VALID)
    in_features = valid & in_feature_window(size)
    agg = annotated.groupBy("customer_id").agg(
        *feature_aggregates(size, in_features),
        F.count_if(in_health_window(size) & ~valid).cast("bigint").alias("window_invalid_rows"),
        F.bool_or(F.coalesce(F.col("bet_num") == F.lit(1.0), F.lit(False)) & ~valid).alias(
            "invalid_first_bet"
        ),
    )
    return (
        agg.filter(F.col("bets_used") > 0)
        .withColumn("feature_generated_at", generation_instant(generated_at))
        .select(*betting.FEATURE_COLUMNS, "window_invalid_rows", "invalid_first_bet")
    )
