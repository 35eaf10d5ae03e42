"""Tolerant parsers from delivered text to typed values, as Column expressions.

Every parser returns NULL for text it does not accept instead of raising, so a
bad value never fails a job. They use only built-in expressions, so they stay
inside whole-stage code generation and do not depend on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a fraction alone), optional exponent. Java forms such as '10d',
# hex floats and grouped digits such as '1,250.00' are rejected.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity and NaN spellings accepted in any case.
POSITIVE_INFINITY_TEXT = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY_TEXT = ("-inf", "-infinity")
NAN_TEXT = ("nan", "+nan", "-nan")
# yyyy-MM-dd, optionally followed by ' ' or 'T' and HH:mm:ss[.fraction], then
# an optional zone offset that is dropped without conversion.
ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)?)"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)

# Tokens a CSV reader treats as a missing value, in every column.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "n/a",
    "#N/A",
    "<NA>",
    "-NaN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a double NaN into NULL; other values pass through unchanged."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_double(text: Column | str) -> Column:
    """Parse text as a double; unparsable text and NaN become NULL."""
    text = _col(text)
    lowered = F.lower(text)
    return (
        F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
        .when(lowered.isin(*POSITIVE_INFINITY_TEXT), F.lit(float("inf")))
        .when(lowered.isin(*NEGATIVE_INFINITY_TEXT), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def parse_bigint(text: Column | str) -> Column:
    """Parse text as a 64-bit integer id.

    Accepts integers and numbers whose fraction is zero ('22' and '22.0' give
    the same id). Values with a non-zero fraction or outside 64 bits are NULL.
    Whether there is a fraction is read from the digits and the exponent, so no
    rounding hides a small one, and ids above 2^53 keep every digit. No part is
    used twice: the JVM compiles only short code, and all columns are typed in one step.
    """
    text = _col(text)
    digits = F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9.]+)", 1), r"\.", "")
    zeros = F.length(F.regexp_extract(digits, r"(0*)\z", 1))
    decimals = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1).try_cast("double"), F.lit(0.0))
    zero = text.rlike(r"^[+-]?[0.]+([eE]|\z)")
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint")).when(
        text.rlike(DECIMAL_NUMBER),
        F.when(zero, F.lit(0)).when(zeros - decimals + exponent >= 0, text.try_cast("decimal(38,0)").try_cast("bigint")),
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date or date-time as a timestamp without zone.

    A trailing zone offset is ignored, fractions beyond microseconds are cut,
    and other forms or impossible dates give NULL.
    """
    text = _col(text)
    core = F.regexp_extract(text, ISO_TIMESTAMP, 1)
    return F.when(text.rlike(ISO_TIMESTAMP), core.try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def blank_missing_tokens(text: Column | str, tokens=MISSING_TOKENS) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text."""
    text = _col(text)
    return F.when(text.isin(*tokens), F.lit(None).cast("string")).otherwise(text)
