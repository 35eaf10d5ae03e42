"""Packing of tokenised documents into training sequences of a fixed window.

Best-fit decreasing: a document longer than the window is first cut into full
windows; the rests are taken by falling size, and each goes to the open window
with the least room that still holds it. A segment tree over the remaining
capacity finds that window. Every task packs the documents it reads, so the
tokens are never shuffled; open windows stay open from block to block, so only
the last windows of a task are padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rowgate.llm.shared import row_runs, text_slices
from rowgate.llm.tokens import SLICE_BYTES, encoder

BLOCK_DOCUMENTS = 8192
BLOCK_BYTES = 32_000_000
STEP_BYTES = 1_000_000
SEQUENCES_PER_TASK = 1 << 40


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of counts."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence: int, room: int) -> None:
        if room:
            self.waiting[room].append(sequence)
            self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(sequence, room) of the tightest window with at least `size` room."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: what lies to its right is under an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        room = node - self.leaves
        self._count(room, -1)
        return self.waiting[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1


class Packer:
    """Hands out (sequence, offset) for pieces of at most `window` tokens."""

    def __init__(self, window: int):
        self.window, self.open, self.sequences = window, OpenWindows(window), 0

    def place(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece goes; the largest is placed first."""
        sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for i in np.argsort(-sizes, kind="stable").tolist():
            size = int(sizes[i])
            found = self.open.take(size) if size < self.window else None
            if found is None:
                found = self.sequences, self.window
                self.sequences += 1
            sequence[i], offset[i] = found[0], self.window - found[1]
            self.open.add(found[0], found[1] - size)
        return sequence, offset


def pack_documents(
    df: DataFrame, ranks: str, window: int = 1024, end_token: int = 0, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Pack the tokens of every whole text, each followed by `end_token`.

    Returns a row for each piece: (key, start, length, token_ids, doc_tokens,
    sequence_id, offset). `start` counts the document's tokens before the piece,
    `offset` the sequence's. `token_ids` are packed little-endian unsigned
    32-bit integers. A null or empty text is its end token alone, a repeated row
    is packed again, and other columns are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(ranks), Packer(window)
        first = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        end = end_token.to_bytes(4, "little")
        keys, sizes, ids = [], [], bytearray()

        def block() -> pa.RecordBatch:
            totals = np.array(sizes, np.int64)
            count = -(-totals // window)
            owner = np.repeat(np.arange(len(totals)), count)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * window
            length = np.minimum(totals[owner] - start, window)
            sequence, offset = packer.place(length)
            # Pieces follow one another as their tokens do, so they need no copies of their own.
            ends = pa.array(4 * np.cumsum([0, *length]), pa.int32())
            pieces = pa.Array.from_buffers(pa.binary(), len(length), [None, ends.buffers()[1], pa.py_buffer(ids)])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, batch.schema.field("key").type).take(pa.array(owner)),
                    *map(pa.array, (start, length)),
                    pieces,
                    *map(pa.array, (totals[owner], sequence + first, offset)),
                ],
                ["key", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
            )

        held = 0
        for batch in batches:
            for part in text_slices(batch, "text", STEP_BYTES):
                keys += part.column("key").to_pylist()  # a column would hold its whole batch
                for few in row_runs(part, "text", SLICE_BYTES):
                    for x in own.encode([t or "" for t in few.column("text").to_pylist()]):
                        sizes.append(len(x) // 4 + 1)
                        ids += x + end
                held += part.nbytes
                if len(sizes) >= BLOCK_DOCUMENTS or held >= BLOCK_BYTES:
                    yield block()
                    keys, sizes, ids, held = [], [], bytearray(), 0
        if sizes:
            yield block()

    kind = df.schema[key].dataType.simpleString()
    narrow = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
    out = narrow.mapInArrow(
        pack,
        f"key {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return out.withColumnRenamed("key", key)
