"""Removal of long lines that many documents repeat, such as menus and notices.

Lines are exploded and normalised, and known by the SHA-256 of what is left. A
digest that enough documents have loses its lines everywhere but in one
document; the others' remaining lines are put together again by position. All
steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import broadcast_if_few, stored

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5


def _ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay. `lower` does the same on plain ASCII, but faster."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _without(text: Column, dropped: Column) -> Column:
    """`text` less the lines at the sorted positions `dropped`: the stretches between them, joined."""

    def kept(lines: Column) -> Column:
        begins = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
        ends = F.concat(dropped, F.array(F.size(lines)))
        stretches = F.transform(
            F.arrays_zip(begins.alias("begin"), ends.alias("end")),
            lambda s: F.slice(lines, s["begin"] + 1, s["end"] - s["begin"]),
        )
        return F.array_join(F.flatten(stretches), "\n")

    # As an argument of the outer function, the text is split once, not once for each stretch.
    return F.transform(F.array(F.split(text, "\n")), kept)[0]


def without_common_lines(
    df: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """One row for each row of `df`: (key, n_lines, n_dropped, kept), with the text that stays in `kept`.

    Lines end at \\n and are equal if they are the same without ASCII white space
    at both ends and with A-Z in lower case. Lines of `least_length` characters
    or more that `least_documents` keys or more have are dropped, except in the
    largest key that has them. Null and empty texts are one empty line. Rows
    that share a key count as one document, and each gets its own result. A row
    without a key keeps its lines and counts for none. Other columns are left out.
    """
    rows = df.select(df[key].alias("key"), F.coalesce(df[text].cast("string"), F.lit("")).alias("text"))
    line = F.btrim("line", F.lit(WHITE))
    lines = (
        rows.filter("key is not null")
        .select("key", F.xxhash64("text").alias("version"), F.posexplode(F.split(_ascii_lower(F.col("text")), "\n")).alias("position", "line"))
        .withColumn("line", line)
        .filter(F.length("line") >= least_length)
        .select("key", "version", "position", F.unhex(F.sha2("line", 256)).alias("digest"))
    )
    common = stored(
        lines.select("digest", "key").distinct().groupBy("digest")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("key").alias("holder"))
        .filter(F.col("documents") >= least_documents)
        .select("digest", "holder"),
        "common-lines",
    )
    dropped = (
        lines.join(broadcast_if_few(common), "digest")
        .filter("key <> holder")
        .groupBy("key", "version")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    marked = rows.withColumn("version", F.xxhash64("text")).join(dropped, ["key", "version"], "left")
    return marked.select(
        F.col("key").alias(key),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("kept"),
    )
