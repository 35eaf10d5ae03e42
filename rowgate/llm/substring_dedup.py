"""Passages that an earlier document has too, word for word.

Texts are cut into chunks where a rolling hash of the last GEAR_WORDS words, the
gear hash, is smallest within CUT_WORDS places. Cuts follow the words around them
alone, so an insertion changes only the chunks next to it. Chunks that several
documents have, known by their digests, show where texts may agree.

A passage is repeated if each PASSAGE_WORDS words in a row of it, a window, stand
in an earlier document. Every window that two texts share holds a whole chunk with
the same digest in both. So only windows with a shared chunk are compared, by a
hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgate.llm.shared import BROADCAST_ROWS, stored, text_slices
from rowgate.llm.tokens import slice_hashes

SLICE_BYTES = 250_000
LONG_WORD_BYTES = 256
PASSAGE_WORDS = 50
GEAR_WORDS = 8
CUT_WORDS = (PASSAGE_WORDS - GEAR_WORDS + 3) // 4  # so that two cuts next to each other lie in every window


def _white(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Bytes that begin a word; words stand between ASCII white space."""
    white = _white(data)
    return np.flatnonzero(~white[1:] & white[:-1]) + 1


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word of the texts."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    begins = np.cumsum([1, *(len(p) + 1 for p in parts)])
    words, white = _word_starts(data), _white(data)
    ends = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    hashes = slice_hashes(data, words, ends)
    for i in np.flatnonzero(ends - words > LONG_WORD_BYTES).tolist():  # there, patterned words can share a slice hash
        hashes[i] = int.from_bytes(sha256(data[words[i] : ends[i]].tobytes()).digest()[:8], "little")
    return np.searchsorted(begins, words, side="right") - 1, hashes


def _widened(hashes: np.ndarray, width: int, wanted: int) -> np.ndarray:
    """Hashes of `wanted` words in a row from hashes of `width`, each joined with a later one."""
    while width < wanted:
        step = min(width, wanted - width)
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        hashes, width = mixed ^ (mixed >> np.uint64(32)), width + step
    return hashes


def chunks(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, last word, digest) of every chunk, from each word's text and hash.

    A chunk reaches from one cut to the next, with the words that the hash at its first cut covers.
    """
    if len(owner) < GEAR_WORDS + CUT_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    gear = np.zeros(len(hashes), np.uint64)
    for back in range(GEAR_WORDS):
        gear[back:] += hashes[: len(hashes) - back] << np.uint64(64 // GEAR_WORDS * back)
    mixed = (gear ^ (gear >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    smallest = np.lib.stride_tricks.sliding_window_view(mixed, CUT_WORDS).argmin(axis=1) + np.arange(len(mixed) - CUT_WORDS + 1)
    cuts = smallest[np.append(True, smallest[1:] != smallest[:-1])]
    total = np.cumsum(mixed)
    first, last = cuts[:-1] - GEAR_WORDS + 1, cuts[1:]
    digest = (total[last] - total[cuts[:-1]]) * np.uint64(0x9E3779B97F4A7C15) ^ mixed[cuts[:-1]]
    whole = (first >= 0) & (owner[first] == owner[last])
    return first[whole], last[whole], digest[whole].view(np.int64)


def windows(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every window that lies within one text."""
    if len(owner) < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole = np.flatnonzero(owner[: 1 - PASSAGE_WORDS] == owner[PASSAGE_WORDS - 1 :])
    return whole, _widened(hashes, 1, PASSAGE_WORDS)[whole].view(np.int64)


def repeated_passages(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, first_word, words, earlier_id) of each passage that rows with a smaller key have too.

    Words are counted from 0 and compared without the white space between them. A
    passage is as long as can be and has at least PASSAGE_WORDS words; two may
    overlap by less than that. `earlier_id` is the smallest key whose text has the
    passage's first PASSAGE_WORDS words; what follows may come from other rows. The
    row with the smallest key is not listed for a passage that only it and later
    rows have. Repeats within one text, null and empty texts give no row; other
    columns are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                owner, hashes = _word_hashes(part.column("text").to_pylist())
                first, _, digest = chunks(owner, hashes)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner[first])), pa.array(digest)], ["key", "chunk"]
                )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                owner, hashes = _word_hashes(part.column("text").to_pylist())
                first, last, digest = chunks(owner, hashes)
                lists, found = part.column("chunks"), np.zeros(len(digest), bool)
                begins = np.searchsorted(owner[first], np.arange(part.num_rows + 1))
                for i, (begin, end) in enumerate(zip(begins, begins[1:])):
                    found[begin:end] = np.isin(digest[begin:end], lists[i].values.to_numpy())
                # A window has a chunk if it begins at the chunk's first word or before, and ends at its last or after.
                turns = np.zeros(len(owner) + 1, np.int64)
                np.add.at(turns, np.maximum(last[found] - PASSAGE_WORDS + 1, 0), 1)
                np.add.at(turns, first[found] + 1, -1)
                at, window = windows(owner, hashes)
                wanted = np.cumsum(turns)[at] > 0
                at, window = at[wanted], window[wanted]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner[at])), pa.array(window), pa.array(at - np.searchsorted(owner, owner[at]))],
                    ["key", "digest", "first"],
                )

    def shared(table: DataFrame, by: str) -> DataFrame:
        """(by, earlier) of what several rows have. Stored, so that a join deals both
        sides anew and Spark can split a very common one."""
        ends = table.groupBy(by).agg(F.min("key").alias("earlier"), F.max("key").alias("latest"))
        return stored(ends.filter("earlier < latest").select(by, "earlier"), f"shared-{by}s")

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).filter(
        "key is not null and text is not null"
    )
    known = rows.mapInArrow(cut, "key long, chunk long")
    by_text = known.join(shared(known, "chunk"), "chunk").groupBy("key").agg(F.collect_set("chunk").alias("chunks"))
    compared = stored(
        rows.join(by_text, "key").mapInArrow(candidates, "key long, digest long, first long"), "compared-windows"
    )
    copied = compared.join(shared(compared, "digest"), "digest").filter("key > earlier")
    # Within a passage, a window's place and its rank grow alike.
    run = F.col("first") - F.dense_rank().over(Window.partitionBy("key").orderBy("first"))
    return copied.select("key", "first", "earlier", run.alias("run")).groupBy("key", "run").agg(
        F.min("first").alias("first_word"),
        (F.max("first") - F.min("first") + PASSAGE_WORDS).alias("words"),
        F.min_by("earlier", "first").alias("earlier_id"),
    ).select(F.col("key").alias(key), "first_word", "words", "earlier_id")


def without_passages(df: DataFrame, passages: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`df` with the listed passages cut from its texts; all else is as it was.

    A text of which nothing is left becomes empty, not null.
    """
    columns = df.columns
    listed = stored(passages.select(F.col(key).alias("_key"), "first_word", "words"), "passages")
    spans = listed.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_spans"))
    if listed.count() <= BROADCAST_ROWS:
        spans = F.broadcast(spans)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, spans in zip(batch.column(text).to_pylist(), batch.column("_spans").to_pylist()):
                if value and spans:
                    data = value.encode()
                    starts = _word_starts(np.frombuffer(b" " + data, np.uint8)) - 1
                    ends, kept, at = np.append(starts, len(data)), [], 0
                    for span in spans:  # in order; one may begin within the last
                        kept.append(data[at : ends[span["first_word"]]])
                        at = max(at, ends[span["first_word"] + span["words"]])
                    value = b"".join([*kept, data[at:]]).decode()
                texts.append(value)
            arrays = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, columns)

    joined = df.join(spans, df[key] == F.col("_key"), "left").drop("_key")
    return joined.mapInArrow(cut, df.schema)
