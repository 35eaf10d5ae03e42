"""Token counts that follow edits.

The text of a document is cut into segments where white space follows another
character. The split pattern never looks across such a place, so the count of a
text is the sum over its segments. A tree holds the sums; an edit encodes only
the segments it touches, with a neighbour where its edge is no such place any
more, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import text_slices
from rowgate.llm.tokens import SLICE_BYTES, WHITE_SPACE, encoder

SEGMENT_CHARACTERS = 400
_WHITE = frozenset(map(chr, WHITE_SPACE))
_PLACE = re.compile(f"(?<=[^{re.escape(''.join(sorted(_WHITE)))}])[{re.escape(''.join(sorted(_WHITE)))}]")


def segments(text: str) -> list[str]:
    """Cut a text at the first fit place after every SEGMENT_CHARACTERS characters."""
    out, begin = [], 0
    while found := _PLACE.search(text, begin + SEGMENT_CHARACTERS):
        out.append(text[begin : found.start()])
        begin = found.start()
    return [*out, text[begin:]]


class CountTree:
    """Sums of characters and tokens over a document's segments."""

    def __init__(self, parts: list[str], tokens: list[int]):
        self.parts = parts
        self.leaves = 1 << (len(parts) - 1).bit_length()
        empty = [0] * (self.leaves - len(parts))
        self.characters = [0] * self.leaves + [*map(len, parts), *empty]
        self.tokens = [0] * self.leaves + [*tokens, *empty]
        for node in range(self.leaves - 1, 0, -1):
            self._add(node)
        self.changed: set[int] = set()

    def _add(self, node: int) -> None:
        for sums in (self.characters, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _set(self, part: int, characters: int, tokens: int) -> None:
        node = part + self.leaves
        self.characters[node], self.tokens[node] = characters, tokens
        while node := node >> 1:
            self._add(node)

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _find(self, place: int) -> tuple[int, int]:
        """(segment, place in it) of a character; the end belongs to the last segment with text."""
        node = 1
        while node < self.leaves:
            node *= 2
            left = self.characters[node]
            if place > left or (place == left and self.characters[node + 1]):
                place -= left
                node += 1
        return node - self.leaves, place

    def edit(self, begin: int, end: int, new: str) -> None:
        """Replace characters begin to end. Places beyond the text mean its end."""
        size = self.characters[1]
        begin = min(max(begin, 0), size)
        end = min(max(end, begin), size)
        first, before = self._find(begin)
        last, after = self._find(end)
        text = self.parts[first][:before] + new + self.parts[last][after:]
        # An edge stays only between another character and white space.
        while last + 1 < len(self.parts) and (
            not text or text[-1] in _WHITE or self.parts[last + 1][:1] not in _WHITE
        ):
            last += 1
            text += self.parts[last]
        while True:
            left = next((i for i in range(first - 1, -1, -1) if self.parts[i]), None)
            if left is None or text and text[0] in _WHITE and self.parts[left][-1] not in _WHITE:
                break
            first, text = left, self.parts[left] + text
        for part in range(first, last + 1):
            self.parts[part] = text if part == first else ""
            self._set(part, len(self.parts[part]), 0)
            self.changed.discard(part)
        self.changed.add(first)

    def recount(self, part: int, tokens: int) -> None:
        self._set(part, len(self.parts[part]), tokens)


def count_tokens(df: DataFrame, ranks: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, text, n_tokens, segment_characters, segment_tokens) of each whole text.

    Null counts as empty, which has no tokens; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE_BYTES):
                parts = [segments(t or "") for t in rows.column("text").to_pylist()]
                sizes = iter([len(ids) // 4 for ids in own.encode([s for p in parts for s in p])])
                tokens = [[next(sizes) for _ in p] for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("key"), rows.column("text"), pa.array(map(sum, tokens), pa.int64()),
                        pa.array([[*map(len, p)] for p in parts], pa.list_(pa.int32())),
                        pa.array(tokens, pa.list_(pa.int32())),
                    ],
                    ["key", "text", "n_tokens", "segment_characters", "segment_tokens"],
                )

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    counted = rows.mapInArrow(
        count, f"key {kind}, text string, n_tokens long, segment_characters array<int>, segment_tokens array<int>"
    )
    return counted.withColumnsRenamed({"key": key, "text": text})


def recount_tokens(
    df: DataFrame, ranks: str, edits: str = "edits", text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Counts after edits, from what `count_tokens` returned.

    `edits` is an array of (begin, end, new) that replace characters begin to end
    of the text as it was; they do not overlap. Returns (key, n_tokens,
    edited_tokens, encoded_characters): the counts before and after, and how many
    characters had to be encoded. No edits, or null, leave the count as it is.
    """

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE_BYTES):
                trees = []
                for value, characters, tokens, changes in zip(*(rows.column(i).to_pylist() for i in (1, 3, 4, 5))):
                    parts, begin = [], 0
                    for size in characters:
                        parts.append((value or "")[begin : begin + size])
                        begin += size
                    tree = CountTree(parts, tokens)
                    for change in sorted(changes or [], key=lambda e: (e["begin"], e["end"]), reverse=True):
                        tree.edit(change["begin"], change["end"], change["new"] or "")
                    trees.append(tree)
                touched = [(tree, part) for tree in trees for part in sorted(tree.changed)]
                encoded = dict.fromkeys(map(id, trees), 0)
                for (tree, part), ids in zip(touched, own.encode([tree.parts[part] for tree, part in touched])):
                    tree.recount(part, len(ids) // 4)
                    encoded[id(tree)] += len(tree.parts[part])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("key"), rows.column("n_tokens"), pa.array([t.total for t in trees], pa.int64()),
                        pa.array([encoded[id(t)] for t in trees], pa.int64()),
                    ],
                    ["key", "n_tokens", "edited_tokens", "encoded_characters"],
                )

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(
        F.col(key).alias("key"), F.col(text).alias("text"), "n_tokens", "segment_characters", "segment_tokens",
        F.col(edits).alias("edits"),
    )
    return rows.mapInArrow(
        recount, f"key {kind}, n_tokens long, edited_tokens long, encoded_characters long"
    ).withColumnRenamed("key", key)
