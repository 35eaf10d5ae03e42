"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes (spark, docs, sf_dir) and returns
the documents it keeps, with their columns; the last returns the packed pieces.
run() writes the result of each stage as Parquet to a fresh shared folder and
hands the next stage what it reads back. Rows that share a doc_id but not their
text are told apart in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import exact_dedup, language, packing, similarity_join, substring_dedup, tokens
from rowgate.llm.queries import LANGUAGES
from rowgate.llm.shared import broadcast_if_few, stored, with_row_keys
from rowgate.sources.tables import table_path


ROW = "_row"


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """`rows` less those whose row key is in `dropped`."""
    return rows.join(broadcast_if_few(stored(dropped.select(ROW), "dropped-documents")), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, in an unknown language or without a likely one."""
    rows = with_row_keys(docs, ROW)
    profiles = language.fit_profiles(docs, LANGUAGES)
    found = language.identify_languages(rows, profiles, LANGUAGES, key=ROW, declared="lang", host="source")
    return _without(rows, found.filter("not accepted"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of documents that differ at most in white space."""
    return exact_dedup.without_copies(with_row_keys(docs, ROW), key=ROW).drop(ROW)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by similar five-word shingles."""
    rows = with_row_keys(docs, ROW)
    return _without(rows, similarity_join.similar_texts(rows, key=ROW).filter(f"component_id <> {ROW}"))


def copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    rows = with_row_keys(docs, ROW)
    cut = substring_dedup.without_passages(rows, substring_dedup.repeated_passages(rows, key=ROW), key=ROW).drop(ROW)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).filter(
        F.trim("text") != ""
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, a row for each piece of a document."""
    return packing.pack_documents(docs, tokens.default_ranks("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("copied passages", copied_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
