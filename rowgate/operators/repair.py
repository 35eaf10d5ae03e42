"""Repair of bet text that is off only in its form."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.operators.contract import coerce_bets
from rowgate.operators.rules import annotate_with_flags
from rowgate.operators.sequence import written_copy

NUMBER_COLUMNS = ("bet_id", *betting.DOUBLE_COLUMNS)
GROUPED_NUMBER = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"


def repaired_text(name: str) -> Column:
    """The text of a contract column without outer white space; labels and customers
    in lower case (A-Z only), numbers without thousands separators."""
    text = F.btrim(F.col(name), F.lit(" \t\r\n"))
    if name in betting.TEXT_COLUMNS:
        return F.translate(text, ascii_uppercase, ascii_lowercase)
    if name in NUMBER_COLUMNS:
        return F.when(text.rlike(GROUPED_NUMBER), F.translate(text, ",", "")).otherwise(text)
    return text


def annotate_repaired(raw: DataFrame) -> DataFrame:
    """Annotated bets of the repaired feed, with `repaired_columns` and `recovered`.

    The repaired feed is validated as a whole: customers whose ids now agree are
    one. `recovered` tells valid rows that fail without the repair; for it only the
    numbers of the rows that fail are joined.
    """
    rows = written_copy(raw.select(*betting.BET_COLUMNS).withColumn("_row", F.monotonically_increasing_id()), "bets-to-repair")
    failed = written_copy(
        annotate_with_flags(coerce_bets(rows, keep=["_row"])).filter(~F.col(betting.IS_VALID)).select("_row"), "failed-unrepaired"
    ).withColumn("_failed", F.lit(True))
    changed = [F.when(~F.col(c).eqNullSafe(repaired_text(c)), F.lit(c)) for c in betting.BET_COLUMNS]
    repaired = rows.select(
        *[repaired_text(c).alias(c) for c in betting.BET_COLUMNS], "_row", F.concat_ws(",", *changed).alias("repaired_columns")
    )
    annotated = annotate_with_flags(coerce_bets(repaired, keep=["_row", "repaired_columns"]))
    recovered = F.col(betting.IS_VALID) & F.col("_failed").isNotNull()
    return annotated.join(failed, "_row", "left").withColumn("recovered", recovered).drop("_row", "_failed")
