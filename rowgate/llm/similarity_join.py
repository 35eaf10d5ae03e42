"""Similarity join of texts by the Jaccard index of their word n-grams.

Two sets that are similar enough share one of the first few elements in any
common order (here by hash). Texts that share such an element form a block
named after the smallest id in it, so texts with many shared elements still
meet in few blocks. In a block, a signature tree finds the pairs: a node holds
the OR of its texts' token bitmaps and the range of their sizes, and two trees
are walked together, leaving out node pairs whose largest possible overlap is
too small. A first walk over bitmaps alone tells which texts have a possible
partner; only for those are the sets themselves compared. Texts already linked
through others are not compared again, so a block gives links of a spanning
forest, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.components import components
from rowgate.llm.shared import broadcast_if_few, group_bounds, sorted_groups, stored, text_slices

SLICE_BYTES = 1_000_000
LEAST_BITS = 256
BLOCK_TEXTS = 16_384
BLOCK_ELEMENTS = 8_000_000
EQUAL_SETS = 1_000_000
SMALL_BLOCK = 32
FRONTIER = 100_000


class WordHashes(dict):
    """Hashes of words seen so far. Each task has its own: a Python worker outlives its tasks, and would keep them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-grams of `words` words.

    A-Z become lower case; words stand between ASCII white space. A text with
    fewer words has its whole sequence as one element; one without words is empty.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return np.unique(total)


def needed(smaller: np.ndarray | int, larger: np.ndarray | int, least: Fraction) -> np.ndarray | int:
    """The smallest overlap of two sets of these sizes whose index reaches `least`."""
    p, q = least.numerator, least.denominator
    return -((-p * (smaller + larger)) // (p + q))


def prefix_length(size: int, least: Fraction) -> int:
    """How many first elements must hold one that a similar set has among its own."""
    return size - -((-least.numerator * size) // least.denominator) + 1


def bitmap(elements: np.ndarray) -> bytes:
    """A bitmap with at least as many bits as there are elements, one set for each element."""
    size = max(LEAST_BITS, 1 << max(0, len(elements) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[(elements >> np.uint64(20)) % np.uint64(size)] = 1
    return np.packbits(bits).tobytes()


class SignatureTree:
    """Texts in size order under nodes with OR-combined bitmaps and size ranges."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray, order: np.ndarray, levels: int = 64):
        slack = sizes - np.bitwise_count(bitmaps).sum(1, dtype=np.int64)
        self.order = order
        self.levels = [(bitmaps[order], sizes[order], sizes[order], slack[order])]
        while len(self.levels[-1][1]) > 1 and len(self.levels) < levels:
            bits, low, high, slack = self.levels[-1]
            pairs = np.arange(0, len(low), 2)
            self.levels.append((
                np.bitwise_or.reduceat(bits, pairs), np.minimum.reduceat(low, pairs),
                np.maximum.reduceat(high, pairs), np.maximum.reduceat(slack, pairs),
            ))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, least: Fraction) -> np.ndarray:
        """Whether two nodes may hold similar texts: the sizes fit, and the bits in
        common, with the elements that share a bit, reach the needed overlap."""
        bits, low, high, slack = self.levels[level]
        p, q = least.numerator, least.denominator
        fit = (q * high[a] >= p * low[b]) & (q * high[b] >= p * low[a])
        at = np.flatnonzero(fit)
        x, y = a[at], b[at]
        common = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64) + np.minimum(slack[x], slack[y])
        fit[at] = common >= needed(low[x], low[y], least)
        return fit

    def pairs(self, least: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of texts that may be similar, a bounded number at a time."""
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            keep = self.possible(level, a, b, least)
            a, b = a[keep], b[keep]
            if not level:
                different = a < b
                if different.any():
                    yield self.order[a[different]], self.order[b[different]]
                continue
            count = len(self.levels[level - 1][1])
            left = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1])
            right = np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
            there = (left <= right) & (right < count)
            left, right = left[there], right[there]
            for begin in range(0, len(left), FRONTIER):
                waiting.append((level - 1, left[begin : begin + FRONTIER], right[begin : begin + FRONTIER]))


def candidate_pairs(
    block: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], least: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Possible pairs in each block of neighbouring rows.

    Texts with bitmaps of one length are looked through together, and with them
    those with longer ones that are small enough for a partner among them; the
    parts of a longer bitmap fold into the shorter.
    """
    lengths = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
    for length in np.unique(lengths).tolist():
        near = (lengths > length) & (sizes * least.numerator <= 8 * length * least.denominator)
        rows = np.flatnonzero((lengths == length) | near)
        own = np.zeros((len(rows), length // 8), np.uint64)
        for longer in np.unique(lengths[rows]).tolist():
            at = np.flatnonzero(lengths[rows] == longer)
            joined = np.frombuffer(b"".join([bitmaps[i] for i in rows[at].tolist()]), np.uint64)
            own[at] = np.bitwise_or.reduce(joined.reshape(len(at), longer // length, -1), axis=1)
        for a, b in _pairs_in_blocks(group_bounds(block[rows]), sizes[rows], own, least):
            yield rows[a], rows[b]


def _pairs_in_blocks(
    bounds: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray, least: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Possible pairs of the rows between each two of `bounds`. Blocks of a few
    texts are one leaf each and are looked through together."""
    count = np.diff(bounds)
    end = np.repeat(bounds[1:], count)
    row = np.flatnonzero(np.repeat(count, count) <= SMALL_BLOCK)
    leaves = SignatureTree(sizes, bitmaps, np.arange(len(sizes)), levels=1)
    for step in range(1, SMALL_BLOCK):
        row = row[row + step < end[row]]
        if not len(row):
            break
        fit = leaves.possible(0, row, row + step, least)
        if fit.any():
            yield row[fit], row[fit] + step
    for block in np.flatnonzero(count > SMALL_BLOCK):
        rows = np.arange(bounds[block], bounds[block + 1])
        order = rows[np.lexsort((bitmaps[rows, 0], sizes[rows]))]
        yield from SignatureTree(sizes, bitmaps, order).pairs(least)


def _sketches(batches: Iterator[pa.RecordBatch], words: int, least: Fraction) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            sizes, digests, prefixes, bitmaps = [], [], [], []
            for text in part.column("text").to_pylist():
                own = shingle_set(text, words, known)
                sizes.append(len(own))
                digests.append(blake2b(own.tobytes(), digest_size=16).digest())
                prefixes.append(own[: prefix_length(len(own), least)].view(np.int64) if len(own) else own.view(np.int64))
                bitmaps.append(bitmap(own))
            offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(prefixes))), pa.array(bitmaps, pa.binary()),
                ],
                ["id", "n", "digest", "prefix", "bits"],
            )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    known = WordHashes()
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            sets = [shingle_set(t, words, known).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "elements"])


def _block_numbers(run: pa.Table) -> np.ndarray:
    """The number of each row's block in a run of whole blocks."""
    bounds = group_bounds(run.column("block").to_numpy(), run.column("part").to_numpy())
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


class _Forest:
    """Which rows are linked so far; a tree is named after its first row."""

    def __init__(self, rows: int):
        self.root = np.arange(rows)

    def roots(self) -> np.ndarray:
        while True:
            above = self.root[self.root]
            if (above == self.root).all():
                return self.root
            self.root = above

    def apart(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
        """The pairs that are in different trees when it is their turn."""
        roots = self.roots()
        different = roots[a] != roots[b]
        for i, j in zip(a[different].tolist(), b[different].tolist()):
            if self._top(i) != self._top(j):
                yield i, j

    def join(self, i: int, j: int) -> None:
        x, y = self._top(i), self._top(j)
        self.root[max(x, y)] = min(x, y)

    def _top(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i


def _with_partner(batches: Iterator[pa.RecordBatch], least: Fraction) -> Iterator[pa.RecordBatch]:
    """The rows that have a possible partner in their block. What possible links
    join becomes a block of its own, named after its smallest id, so texts that
    met in many blocks meet in few from here on."""
    for run in sorted_groups(batches, ["block", "part"]):
        forest = _Forest(run.num_rows)
        for a, b in candidate_pairs(
            _block_numbers(run), run.column("n").to_numpy(), run.column("bits").to_pylist(), least
        ):
            for i, j in forest.apart(a, b):
                forest.join(i, j)
        roots, ids = forest.roots(), run.column("id").to_numpy()
        smallest = np.full(run.num_rows, np.iinfo(np.int64).max)
        np.minimum.at(smallest, roots, ids)
        found = np.flatnonzero(np.bincount(roots, minlength=run.num_rows)[roots] > 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(smallest[roots[found]]), pa.array(run.column("part").to_numpy()[found]), pa.array(ids[found])],
            ["block", "part", "id"],
        )


def _links(batches: Iterator[pa.RecordBatch], least: Fraction) -> Iterator[pa.RecordBatch]:
    """Links of a spanning forest over the similar texts of each block."""
    p, q = least.numerator, least.denominator
    for run in sorted_groups(batches, ["block", "part"]):
        sets = [np.frombuffer(x, np.uint64) for x in run.column("elements").to_pylist()]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        forest, found = _Forest(len(sets)), []
        for a, b in candidate_pairs(_block_numbers(run), sizes, [bitmap(x) for x in sets], least):
            for i, j in forest.apart(a, b):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if q * both >= p * (len(sets[i]) + len(sets[j]) - both):
                    forest.join(i, j)
                    found.append((i, j))
        if found:
            ids = run.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(side)) for side in zip(*found)], ["a", "b"])


def similar_texts(
    df: DataFrame, words: int = 5, least: str = "0.8", text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """(key, n_shingles, component_id) for each row of `df`.

    Two texts are linked when the Jaccard index of their sets of `words`-word
    shingles is at least `least`; a component is named after its smallest key.
    `key` is a distinct integer. A null text or one without words has an empty set
    and no link. Other columns are left out.
    """
    share = Fraction(least)
    texts = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sketches = stored(
        texts.mapInArrow(
            partial(_sketches, words=words, least=share),
            "id long, n long, digest binary, prefix array<long>, bits binary",
        ),
        "shingle-sketches",
    )

    # Equal sets are linked to the first text that has them, which stands for all.
    full = sketches.filter("n > 0")
    firsts = full.groupBy("digest").agg(F.min("id").alias("b"), F.max("id").alias("z")).filter("b < z")
    firsts = broadcast_if_few(stored(firsts.drop("z"), "first-of-equal-sets"), EQUAL_SETS)
    copies = stored(
        full.select("digest", F.col("id").alias("a")).join(firsts, "digest").filter("a > b").select("a", "b"), "equal-sets"
    )
    single = full.join(broadcast_if_few(copies.select(F.col("a").alias("id"))), "id", "left_anti")

    elements = single.select("id", F.explode("prefix").alias("element"))
    shared = elements.groupBy("element").agg(F.min("id").alias("block"), F.max("id").alias("z")).filter("block < z")
    blocks = stored(elements.join(shared.drop("z"), "element").select("block", "id").distinct(), "shingle-blocks")

    # A block of many or of long texts is dealt to parts, and every two parts meet in one task.
    fill = F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_ELEMENTS)
    large = blocks.join(sketches.select("id", "n"), "id").groupBy("block").agg(fill.alias("fill")).filter("fill > 1").select(
        "block", F.ceil(F.col("fill") * 2).cast("int").alias("parts")
    )
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    dealt = (
        blocks.join(broadcast_if_few(stored(large, "large-blocks")), "block", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("block", "id", F.explode(meets).alias("part"))
    )
    signed = dealt.join(sketches.select("id", "n", "bits"), "id").select("block", "part", "id", "n", "bits")
    with_partner = stored(
        signed.repartition("block", "part").sortWithinPartitions("block", "part")
        .mapInArrow(partial(_with_partner, least=share), "block long, part int, id long").distinct(),
        "possible-partners",
    )
    wanted = broadcast_if_few(stored(with_partner.select("id").distinct(), "texts-with-partner"))
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(partial(_sets, words=words), "id long, elements binary")
    links = (
        with_partner.join(sets, "id").select("block", "part", "id", "elements")
        .repartition("block", "part").sortWithinPartitions("block", "part")
        .mapInArrow(partial(_links, least=share), "a long, b long")
    )
    found = components(links.unionByName(copies))
    return (
        sketches.select("id", "n").join(found, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )
