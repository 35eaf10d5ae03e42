"""Column contract: required columns, projection and typing of bet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowgate import betting
from rowgate.functions.parsing import nan_to_null, parse_bigint, parse_double, parse_timestamp


class MissingColumnsError(ValueError):
    """Raised before any work when a table lacks required columns."""


def missing_columns(columns: Sequence[str], required: Sequence[str] = betting.BET_COLUMNS) -> list[str]:
    """Required names absent from `columns`, in contract order; case matters."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = betting.BET_COLUMNS) -> DataFrame:
    """Fail, naming every missing column in contract order, or return df."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")
    return df


def project_contract(df: DataFrame, required: Sequence[str] = betting.BET_COLUMNS) -> DataFrame:
    """Keep the required columns in contract order and drop the rest."""
    return require_columns(df, required).select(*required)


BET_SCHEMA = T.StructType(
    [
        T.StructField("bet_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("bet_datetime", T.TimestampNTZType()),
        T.StructField("bet_num", T.DoubleType()),
        T.StructField("betting_amount", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("stake_type", T.StringType()),
        T.StructField("bet_result", T.StringType()),
        T.StructField("payout", T.DoubleType()),
        T.StructField("house_return", T.DoubleType()),
    ]
)


def typed_column(name: str, source=None):
    """Typed value of one contract column parsed from its text form."""
    c = F.col(name) if source is None else source
    if name == "bet_id":
        return parse_bigint(c)
    if name == "bet_datetime":
        return parse_timestamp(c)
    if name in betting.DOUBLE_COLUMNS:
        return parse_double(c)
    return c.cast("string")


def coerce_bets(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type a bet table delivered as text.

    Checks the contract first, keeps the eleven columns (plus any `keep`
    columns, after them), parses numbers and times, and turns unparsable
    values into NULL. Text columns are copied unchanged. A narrow projection:
    no shuffle, and Catalyst prunes the scan to these columns.
    """
    require_columns(df)
    return df.select(*[typed_column(c).alias(c) for c in betting.BET_COLUMNS], *keep)


def normalize_typed_bets(df: DataFrame) -> DataFrame:
    """Bring an already typed bet table to the contract without re-parsing.

    Only NaN in a double column becomes NULL; everything else is kept as typed.
    Columns that arrive as text are parsed as in `coerce_bets`.
    """
    df = project_contract(df)
    types = dict(df.dtypes)
    cols = []
    for name, field in zip(betting.BET_COLUMNS, BET_SCHEMA.fields):
        dtype = types[name]
        if dtype == "string" and name not in betting.TEXT_COLUMNS:
            cols.append(typed_column(name).alias(name))
        elif dtype in ("double", "float"):
            cols.append(nan_to_null(F.col(name).cast("double")).alias(name))
        else:
            cols.append(F.col(name).cast(field.dataType).alias(name))
    return df.select(*cols)


def unparsable_values(raw: DataFrame) -> DataFrame:
    """Per parsed column: rows, NULL texts, and non-NULL texts that fail to parse.

    One pass with one global aggregate (partial aggregation per task), then a
    `stack` to seven rows.
    """
    raw = require_columns(raw)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in betting.PARSED_COLUMNS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(
            F.count_if(F.col(name).isNotNull() & typed_column(name).isNull()).alias(f"{name}__bad")
        )
    totals = raw.agg(*aggs)
    stack_args = ", ".join(
        f"'{n}', `{n}__nulls`, `{n}__bad`" for n in betting.PARSED_COLUMNS
    )
    return totals.selectExpr(
        f"stack({len(betting.PARSED_COLUMNS)}, {stack_args}) AS (column_name, raw_nulls, unparsable)",
        "rows",
    ).select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("raw_nulls").cast("bigint").alias("raw_nulls"),
        F.col("unparsable").cast("bigint").alias("unparsable"),
    )
