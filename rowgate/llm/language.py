"""Language identification by fusing evidence.

The likelihood of a text comes from counts of hashed byte trigrams, gathered
over all rows that declare a language. To it come a declared language (a markup
attribute or a column), and a prior of the host: language counts by grouped
aggregation, where a host leans on its address suffix and a suffix on the whole
table, the more so the fewer rows it has.

The likelihoods also tell texts in none of the languages: a background that
gives every trigram the same chance explains those better than any profile.
"""

from __future__ import annotations

import html as markup
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import broadcast_if_few, stored, text_slices

BUCKETS = 1 << 13
SLICE_BYTES = 1_000_000
MOST_TRIGRAMS = 200  # trigrams of a text overlap, so a long text is not as sure as its length says
DECLARED_RIGHT = 0.9
SMOOTHING_ROWS = 10.0
LEAST_PROBABILITY = 0.5
CHANCE_LOSS = 5.0  # a text of n trigrams may fall short of the background by this times the root of n


def markup_language(html: str | Column) -> Column:
    """The two-letter language that the html element declares, or null."""
    found = F.lower(F.regexp_extract(html, r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2})", 1))
    return F.when(found != "", found)


def markup_text(html: str | Column) -> Column:
    """What a page says: without tags, comments, scripts and styles, and with its character references resolved."""
    tags = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[/!?]?[a-z][^>]*>"
    resolved = F.udf(lambda text: None if text is None else markup.unescape(text), "string")
    return resolved(F.regexp_replace(html, tags, " "))


def address_host(url: str | Column) -> Column:
    """The host of an address, or null."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(found != "", found)


def address_suffix(host: str | Column) -> Column:
    """What follows the last dot of a host."""
    return F.substring_index(host, ".", -1)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashed trigrams of all texts, each text's begin and size among them, whether it has letters,
    whether a trigram is part of a word: a letter between letters, white space or a text's end).
    Texts stand between two zero bytes, so none sees its neighbour."""
    parts = [(t or "").lower().encode() for t in texts]
    data = np.frombuffer(b"\0\0" + b"\0\0".join(parts) + b"\0\0", np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    begins = np.cumsum(sizes + 1) - sizes
    code = data.astype(np.uint32)
    mixed = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA77)) ^ (code[2:] * np.uint32(0xC2B2AE3D))
    letter = (data >= 0x80) | ((data >= 97) & (data <= 122))
    letters = np.r_[0, np.cumsum(letter)]
    plain = letter | (data == 0) | (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    hashed = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(19)
    return hashed, begins, sizes, letters[begins + sizes] > letters[begins], plain[:-2] & letter[1:-1] & plain[2:]


def fit_profiles(df: DataFrame, languages: Sequence[str], text: str = "text", declared: str = "lang") -> np.ndarray:
    """Log probability of each trigram bucket by language, from every row that
    declares one of `languages`. The result has len(languages) * BUCKETS values."""
    names = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), BUCKETS), np.int64)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                grams, begins, sizes, *_ = _trigrams(part.column("text").to_pylist())
                for i, name in enumerate(part.column("declared").to_pylist()):
                    own = grams[begins[i] : begins[i] + sizes[i]]
                    total[names[name]] += np.bincount(own, minlength=BUCKETS)
        language, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[language, bucket])],
            ["language", "bucket", "n"],
        )

    rows = df.select(F.col(text).alias("text"), F.col(declared).alias("declared")).filter(
        F.col("declared").isin(*languages) & F.col("text").isNotNull()
    )
    counts = np.full((len(languages), BUCKETS), 0.5)
    sums = rows.mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n"))
    for language, bucket, n in sums.collect():
        counts[language, bucket] += n
    return np.log(counts / counts.sum(1, keepdims=True))


def _normal(scores: Column) -> Column:
    """Probabilities from log scores."""
    raised = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(
    df: DataFrame,
    profiles: np.ndarray,
    languages: Sequence[str],
    text: str = "text",
    key: str = "doc_id",
    declared: str | Column | None = None,
    host: str | Column | None = None,
    suffix: str | Column | None = None,
) -> DataFrame:
    """(key, language, probability, accepted), one row for each row of `df`.

    `declared`, `host` and `suffix` are columns of evidence; a null one says
    nothing. A row is accepted if its text has letters, its words are not likelier
    under the background than under every profile, and the language has at least
    LEAST_PROBABILITY. A null or empty text gets its language from the other
    evidence and is not accepted. Repeated keys keep a row each.
    """
    languages = list(languages)
    # A profile that no text was counted for is as flat as the background and explains nothing.
    gains = [own + np.log(BUCKETS) if np.ptp(own) else np.full(BUCKETS, -np.log(BUCKETS)) for own in profiles]

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                grams, begins, sizes, letters, in_word = _trigrams(part.column("text").to_pylist())
                bounds = np.stack([begins, begins + sizes], 1).ravel()
                weight = np.minimum(sizes, MOST_TRIGRAMS) / sizes
                scores = [np.add.reduceat(np.append(own[grams], 0.0), bounds)[::2] * weight for own in profiles]
                total = lambda values: np.add.reduceat(np.append(np.where(in_word, values, 0.0), 0.0), bounds)[::2]
                gain = np.max([total(own[grams]) for own in gains], axis=0)
                known = letters & (gain >= -CHANCE_LOSS * np.sqrt(total(1.0)))
                flat = np.stack(scores, 1).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(scores), dtype=np.int32), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("key", "declared", "host", "suffix")), lists, pa.array(known)],
                    ["key", "declared", "host", "suffix", "scores", "known"],
                )

    def evidence(column: str | Column | None) -> Column:
        column = F.lit(None) if column is None else F.col(column) if isinstance(column, str) else column
        return column.cast("string")

    kind = df.schema[key].dataType.simpleString()
    read = df.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text"), evidence(declared).alias("declared"),
        evidence(host).alias("host"), evidence(suffix).alias("suffix"),
    ).mapInArrow(
        likelihoods, f"key {kind}, declared string, host string, suffix string, scores array<double>, known boolean"
    )
    scored = stored(read, "language-scores")

    # Counts by host, each smoothed by its suffix, each of those by the whole table.
    best = F.array_position("scores", F.array_max("scores"))
    votes = [F.count_if(F.col("known") & (best == i + 1)).alias(f"n{i}") for i in range(len(languages))]
    names = [f"n{i}" for i in range(len(languages))]
    by_host = stored(scored.groupBy("suffix", "host").agg(*votes), "language-hosts")
    whole = by_host.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first()
    base = (np.array([whole[n] for n in names]) + 1.0) / (sum(whole[n] for n in names) + len(names))

    def smoothed(counts: list[Column], prior: Column) -> Column:
        total = sum(counts[1:], counts[0])
        return F.transform(
            F.arrays_zip(F.array(*counts).alias("n"), prior.alias("p")),
            lambda x: (x["n"] + SMOOTHING_ROWS * x["p"]) / (total + SMOOTHING_ROWS),
        )

    by_suffix = by_host.groupBy("suffix").agg(*[F.sum(n).alias(n) for n in names])
    suffixes = by_suffix.select(
        F.col("suffix").alias("s"), smoothed([F.col(n) for n in names], F.lit(base.tolist())).alias("p")
    )
    hosts = by_host.join(suffixes, F.col("suffix").eqNullSafe(F.col("s")))
    hosts = hosts.select(
        F.col("suffix").alias("s"), F.col("host").alias("h"),
        F.when(F.col("host").isNull(), F.col("p")).otherwise(smoothed([F.col(n) for n in names], F.col("p"))).alias("p"),
    )
    hosts = broadcast_if_few(stored(hosts, "language-priors"))
    joined = scored.join(hosts, F.col("suffix").eqNullSafe(F.col("s")) & F.col("host").eqNullSafe(F.col("h")), "left")

    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    said = F.array(*[
        F.when(~F.coalesce(F.col("declared").isin(*languages), F.lit(False)), 0.0)
        .when(F.col("declared") == name, float(np.log(DECLARED_RIGHT))).otherwise(float(np.log(wrong)))
        for name in languages
    ])
    prior = F.transform(F.coalesce("p", F.lit(base.tolist())), lambda p: F.log(p))
    total = F.zip_with(F.zip_with("scores", prior, lambda a, b: a + b), said, lambda a, b: a + b)
    chance = joined.select("key", "known", total.alias("total")).select("key", "known", _normal(F.col("total")).alias("c"))
    top = F.array_max("c")
    return chance.select(
        F.col("key").alias(key),
        F.element_at(F.lit(languages), F.array_position("c", top).cast("int")).alias("language"),
        top.alias("probability"),
        (F.col("known") & (top >= LEAST_PROBABILITY)).alias("accepted"),
    )
