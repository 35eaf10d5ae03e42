"""Stretches of text that repeat with a period, such as a phrase written over and over.

Words that repeat at the same distance, the lag, lie on a diagonal. One pass over
the words lengthens the diagonal on which a word meets its earlier occurrence, and
a diagonal that ends with enough words is a run. To follow only diagonals that can
become runs, an occurrence counts if the next words repeat too: half as many words
as the lag or more, up to twice as many. Within a run, the nearest such occurrence is
always one period back, so one earlier occurrence for each word and width is enough,
and the work grows with n log n even if one word fills the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import text_slices

SLICE_BYTES = 1_000_000
LEAST_WORDS = 6
LEAST_PERIODS = 4


def _numbered_words(texts: list[list[bytes]]) -> np.ndarray:
    """A number for each word of the texts in a row: equal for equal words of one text
    only, with a number of its own after each text."""
    numbers, used = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) + used)
        used += len(known) + 1
        numbers.append(np.array([used - 1]))
    return np.concatenate(numbers)


def _nearest_lags(places: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For windows at ascending `places` with equal names for equal ones: the number of each
    name, the distance to the nearest earlier equal window (0: none), and whether it repeats."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    number, lag, repeated = np.empty(len(names), np.int64), np.zeros(len(names), np.int64), np.zeros(len(names), bool)
    number[order] = np.cumsum(np.append(0, ~same))
    lag[order[1:]] = np.where(same, places[order][1:] - places[order][:-1], 0)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return number, lag, repeated


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each text, by start and period.

    A run is a stretch of words that are equal to those `period` words before, for
    the smallest such period, as long as can be. It has at least LEAST_WORDS words
    and LEAST_PERIODS periods.
    """
    names = _numbered_words(texts)
    begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
    places, width, found = np.arange(len(names)), 1, [[] for _ in texts]
    while len(places):
        # Equal windows of `width` words; their diagonals have lags above width / 2, up to width.
        number, lag, repeated = _nearest_lags(places, names)
        ends = np.ones(len(places), bool)
        ends[:-1] = (lag[1:] != lag[:-1]) | (places[1:] != places[:-1] + 1)
        last = np.flatnonzero(ends)
        first = np.append(0, last[:-1] + 1)
        period = lag[first]
        start, length = places[first] - period, places[last] - places[first] + width + period
        runs = (period > width // 2) & (period <= width) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        owner = np.searchsorted(begins, start[runs], side="right") - 1
        for i, *run in zip(owner.tolist(), (start[runs] - begins[owner]).tolist(), length[runs].tolist(), period[runs].tolist()):
            found[i].append(tuple(run))
        # A window twice as wide can repeat only if both of its halves do.
        half = np.full(begins[-1] + width, -1)
        half[places[repeated]] = number[repeated]
        left = places[repeated]
        left = left[half[left + width] >= 0]
        places, names, width = left, half[left] * len(number) + half[left + width], 2 * width
    return [sorted(runs) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run only repeats, joined by one space."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words[i] for i in np.flatnonzero(kept).tolist()) if runs else b" ".join(words)


def periodic_runs(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each row of `df`: (key, runs, collapsed).

    `runs` holds (start, length, period) in words, by start and period, as `find_runs`
    gives them; words stand between ASCII white space. `collapsed` is the text with
    only the first period of each run, its words joined by one space. Null and empty
    texts have no runs and become empty. Other columns are left out.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = [(value or b"").split() for value in part.column("text").to_pylist()]
                runs = find_runs(texts)
                listed = [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs]
                short = [collapsed(words, own).decode() for words, own in zip(texts, runs)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(listed, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), pa.array(short, pa.string())],
                    ["key", "runs", "collapsed"],
                )

    rows = df.select(df[key].alias("key"), df[text].cast("string").cast("binary").alias("text"))
    kind = df.schema[key].dataType.simpleString()
    found = rows.mapInArrow(search, f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("key", key)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, exactly compared; of equals, the first and then the shortest period. Null without runs."""

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        by = [more, a["start"] - b["start"], a["period"] - b["period"]]
        return F.signum(F.when(by[0] != 0, by[0]).when(by[1] != 0, by[1]).otherwise(by[2])).cast("int")

    return F.try_element_at(F.array_sort(runs, order), F.lit(1))
