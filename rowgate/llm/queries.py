"""Named corpus queries over a folder of Parquet tables.

Each function takes the session and the folder and returns a DataFrame. Tables
are documents (doc_id, text, lang, source), pages (page_id, url, html), labels
(doc_id, quality) and embeddings (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgate.llm import (
    archive,
    exact_dedup,
    language,
    line_dedup,
    packing,
    quality,
    similarity_join,
    substring_dedup,
    tokens,
    vector_search,
)
from rowgate.plans.outputs import fresh_output_dir
from rowgate.sources.tables import table_path

LANGUAGES = ("de", "en", "es", "fr")
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    ranks = tokens.default_ranks("byte_bpe_multi_50k.tiktoken")
    encoded = tokens.encode_documents(_table(spark, folder, "documents"), ranks)
    return tokens.decode_documents(encoded, ranks).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document and each page; a row has a doc_id or a page_id.

    Evidence is the text, the declared language, and the other texts of the same
    source or host. Profiles are learned from documents.
    """
    documents, pages = _table(spark, folder, "documents"), _table(spark, folder, "pages")
    profiles = language.fit_profiles(documents, LANGUAGES)
    host = language.address_host("url")
    of_pages = language.identify_languages(
        pages.withColumn("text", language.markup_text("html")), profiles, LANGUAGES, key="page_id",
        declared=language.markup_language("html"), host=host, suffix=language.address_suffix(host),
    )
    return language.identify_languages(documents, profiles, LANGUAGES, declared="lang", host="source").unionByName(
        of_pages, allowMissingColumns=True
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    target = fresh_output_dir(spark, "archive")
    manifest = archive.write_warc(_table(spark, folder, "pages"), target)
    return archive.read_warc(manifest, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document. A fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.fit_from_tables(documents, labels.filter(~held_out))
    return quality.score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector, among all others."""
    vectors = vector_search.whole_components(_table(spark, folder, "embeddings"), "embedding", 256)
    return vector_search.top_scores(vectors, vectors.filter("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokens.default_ranks("byte_bpe_50k.tiktoken"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def unique_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when texts that differ at most in white space are kept once."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing at least 85 percent of their four-word shingles."""
    return similarity_join.similar_texts(_table(spark, folder, "documents"), words=4, least="0.85")


def copied_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of some fifty words or more that an earlier document has too."""
    return substring_dedup.repeated_passages(_table(spark, folder, "documents"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long lines that five documents or more have."""
    found = line_dedup.without_common_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
