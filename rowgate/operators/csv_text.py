"""CSV files held as text lines: header binding, field counts and typing.

Input rows are (file_name, line_no, line), line 1 being the header; a line holds
no line break. Splitting, unquoting and binding are built-in expressions, and the
time for a line follows its length. Only the header of each file
(one row per file, a few hundred bytes) is joined back to the data lines, on
file_name; a file holds a bounded number of lines, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate import betting
from rowgate.functions.parsing import MISSING_TOKENS
from rowgate.operators.contract import typed_column

def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line, quotes still on.

    A comma ends a field if an even number of quotes follows. Between quotes,
    that holds for all commas of a stretch or for none, so those that end a field
    become line breaks, which a line cannot hold, and the line is split there.
    """

    def marked(stretches: Column) -> Column:
        last = F.size(stretches) - 1
        outside = F.transform(
            stretches, lambda s, i: F.when((last - i) % 2 == 0, F.translate(s, ",", "\n")).otherwise(s)
        )
        return F.split(F.array_join(outside, '"'), "\n", -1)

    # As an argument of the outer function, the stretches are found once for a line.
    quoted = F.transform(F.array(F.split(line, '"', -1)), marked)[0]
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and turn '""' inside them into '"'."""
    quote = F.lit('"')
    enclosed = (F.length(field) >= 2) & F.startswith(field, quote) & F.endswith(field, quote)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(enclosed, F.replace(inner, F.lit('""'), quote)).otherwise(field)


def field_count(line: Column) -> Column:
    """Number of commas outside double quotes, plus one."""
    return F.size(split_fields(line)).cast("bigint")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, header (unquoted names), header_fields."""
    head = lines.filter(F.col("line_no") == 1)
    return head.select(
        "file_name",
        F.transform(split_fields(F.col("line")), unquote).alias("header"),
        field_count(F.col("line")).alias("header_fields"),
    )


def missing_header_columns(header: Column, required: Sequence[str] = betting.BET_COLUMNS) -> Column:
    """Required names not exactly equal to a header name, in contract order."""
    wanted = F.array(*[F.lit(c) for c in required])
    return F.filter(wanted, lambda c: ~F.array_contains(header, c))


def require_columns_per_file(lines: DataFrame) -> DataFrame:
    """file_name, missing_columns (empty when the header has every column).

    Files whose header line is absent list every column as missing.
    """
    files = lines.select("file_name").distinct()
    h = headers(lines)
    joined = files.join(h, "file_name", "left")
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    return joined.select("file_name", missing_header_columns(header).alias("missing_columns"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    h = headers(lines).select("file_name", "header_fields")
    data = lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", field_count(F.col("line")).alias("fields")
    )
    return (
        data.join(h, "file_name", "inner")
        .filter(F.col("fields") != F.col("header_fields"))
        .select("file_name", "line_no", "fields", "header_fields")
    )


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Per file: header, header_fields, missing_columns, max data-line fields,
    and `reason` (NULL when the file is accepted)."""
    is_header, line = F.col("line_no") == 1, F.col("line")
    v = (
        lines.groupBy("file_name")
        .agg(
            F.max(F.when(is_header, line)).alias("_head"),
            F.max(F.when(F.col("line_no") > 1, field_count(line))).alias("max_fields"),
        )
        .select(
            "file_name",
            F.transform(split_fields(F.col("_head")), unquote).alias("header"),
            F.when(F.col("_head").isNotNull(), field_count(F.col("_head"))).alias("header_fields"),
            "max_fields",
        )
    )
    missing = missing_header_columns(F.coalesce(F.col("header"), F.array().cast("array<string>")))
    v = v.withColumn("missing_columns", missing)
    reason = (
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")))
        .when(
            F.coalesce(F.col("max_fields") > F.col("header_fields"), F.lit(False)),
            F.lit("row longer than header"),
        )
    )
    return v.withColumn("reason", reason)


def rejected_files(lines: DataFrame) -> DataFrame:
    """file_name, reason for files that cannot be ingested."""
    return file_verdicts(lines).filter(F.col("reason").isNotNull()).select("file_name", "reason")


def ingest_lines(lines: DataFrame, required: Sequence[str] = betting.BET_COLUMNS) -> DataFrame:
    """Typed bet rows from accepted files: file_name, line_no, eleven columns.

    Fields bind to columns by header name; extra columns are dropped; missing
    trailing fields are NULL; missing-value tokens (quoted or not) are NULL.
    """
    places = F.array(*[F.array_position(F.col("header"), F.lit(name)).cast("int") for name in required])
    accepted = file_verdicts(lines).filter(F.col("reason").isNull()).select("file_name", places.alias("_places"))
    data = lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("_fields")
    )

    def text_at(place: Column) -> Column:
        text = unquote(F.get("_fields", place - 1))
        return F.when(~text.isin(*MISSING_TOKENS), text)

    # One array for all columns keeps the generated code small.
    bound = data.join(accepted, "file_name").select("file_name", "line_no", F.transform("_places", text_at).alias("_texts"))
    texts = bound.select("file_name", "line_no", *[F.col("_texts")[i].alias(c) for i, c in enumerate(required)])
    return texts.select("file_name", "line_no", *[typed_column(c).alias(c) for c in required])
