"""Byte-level BPE encoding and decoding of whole documents.

Pre-tokens are found without a regular expression. Every code point gets a
class; a class is a function from the state before a character to the state
after it, and composing functions is associative, so the state at every
character of a batch follows from a few vectorised scan steps. State and class
together tell where a pre-token starts. The slices go through a cache of
merged pieces; only unseen pieces run the pair merging.

The pre-tokens are those of this split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowgate.llm.shared import text_slices

SLICE_BYTES = 250_000
CACHED_PIECES = 400_000
LONG_PIECE_BYTES = 48

# Code points with the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

# Character classes. SHORT and LONG are apostrophes before one or two letters
# that may form a contraction; RUN is white space before white space or the end
# of a text; LAST_SPACE and LAST_BLANK are the last white space before a word.
LETTER, DIGIT, OTHER, RUN, LAST_SPACE, LAST_BLANK, SHORT, LONG, EDGE = range(9)

# States after a character. ONE and TWO expect the letters of a contraction.
FRESH, IN_LETTERS, IN_DIGITS, IN_OTHER, IN_RUN, AFTER_SPACE, TWO, ONE, CLOSED = range(9)
STATES = 9


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO: ONE, ONE: CLOSED}.get(state, IN_LETTERS)
    if kind in (SHORT, LONG):
        if state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER
        return ONE if kind == SHORT else TWO
    return {
        DIGIT: IN_DIGITS, OTHER: IN_OTHER, RUN: IN_RUN, LAST_SPACE: AFTER_SPACE, LAST_BLANK: FRESH, EDGE: FRESH,
    }[kind]


def _starts_piece(state: int, kind: int) -> bool:
    continues = {
        LETTER: (IN_LETTERS, AFTER_SPACE, TWO, ONE),
        DIGIT: (IN_DIGITS, AFTER_SPACE),
        OTHER: (IN_OTHER, AFTER_SPACE),
        SHORT: (IN_OTHER, AFTER_SPACE),
        LONG: (IN_OTHER, AFTER_SPACE),
        RUN: (IN_RUN,),
    }
    return state not in continues.get(kind, ())


@lru_cache(maxsize=1)
def _scan_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(composition of two functions, constant functions, their state, piece starts)."""
    functions = [tuple(_next_state(s, k) for s in range(STATES)) for k in range(EDGE + 1)]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    kinds = [known[f] for f in functions]
    grown = 0
    while grown < len(functions):
        grown = len(functions)
        for first in functions[:grown]:
            for then in functions[:grown]:
                both = tuple(then[s] for s in first)
                if both not in known:
                    known[both] = len(functions)
                    functions.append(both)
    n = len(functions)
    compose = np.array(
        [[known[tuple(then[s] for s in first)] for then in functions] for first in functions], np.uint8
    )
    constant = np.array([len(set(f)) == 1 for f in functions])
    value = np.array([f[0] for f in functions], np.uint8)
    starts = np.array([[_starts_piece(s, k) for k in range(EDGE + 1)] for s in range(STATES)])
    assert n < 256 and kinds
    return compose.ravel(), constant, value, starts.ravel()


@lru_cache(maxsize=1)
def _point_classes() -> np.ndarray:
    """LETTER, DIGIT, OTHER or RUN (any white space) for every code point."""
    kind = {"L": LETTER, "N": DIGIT}
    table = np.fromiter(
        (kind.get(unicodedata.category(chr(p))[0], OTHER) for p in range(0x110000)), np.uint8, 0x110000
    )
    table[list(WHITE_SPACE)] = RUN
    return table


def piece_starts(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Which characters start a pre-token. `points` are code points of texts
    put one after the other, each after a separator at an index in `edges`."""
    kind = _point_classes()[points]
    kind[edges] = EDGE
    white = kind == RUN
    word_follows = np.zeros(len(kind), bool)
    word_follows[:-1] = ~white[1:] & (kind[1:] != EDGE)
    last = white & word_follows
    kind[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_BLANK)

    quotes = np.flatnonzero((points == 0x27) & (kind == OTHER))
    if len(quotes):
        ahead = np.concatenate([points, np.zeros(2, points.dtype)])
        ahead[edges] = 0
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        pair = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        kind[quotes[short]] = SHORT
        kind[quotes[pair]] = LONG

    compose, constant, value, starts = _scan_tables()
    size = len(constant)
    scan, step = kind.copy(), 1
    while step < len(scan) and not constant[scan].all():
        joined = compose[scan[:-step].astype(np.uint16) * size + scan[step:]]
        scan[step:] = joined
        step *= 2
    before = np.empty_like(kind)
    before[0] = FRESH
    before[1:] = value[scan[:-1]]
    return starts[before * (EDGE + 1) + kind]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours of lowest rank, leftmost first, until none is left: a
    heap of pairs over a linked list of parts, for pieces of any length."""
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, len(piece) + 1))
    left = list(range(-1, len(piece) - 1))
    alive = [True] * len(piece)
    queue = [
        (rank, i, i + 2) for i in range(len(piece) - 1) if (rank := ranks.get(piece[i : i + 2])) is not None
    ]
    heapq.heapify(queue)
    while queue:
        _, i, pair_end = heapq.heappop(queue)
        j = end[i]
        if not alive[i] or j >= len(piece) or end[j] != pair_end:
            continue
        alive[j] = False
        end[i] = pair_end
        if pair_end < len(piece):
            left[pair_end] = i
            if (rank := ranks.get(piece[i : end[pair_end]])) is not None:
                heapq.heappush(queue, (rank, i, end[pair_end]))
        if (h := left[i]) >= 0 and (rank := ranks.get(piece[h:pair_end])) is not None:
            heapq.heappush(queue, (rank, h, pair_end))
    return [ranks[piece[i : end[i]]] for i in range(len(piece)) if alive[i]]


class PairMerger:
    """Merges many pieces at once: every round merges, in each piece, the
    leftmost pair of lowest rank."""

    NONE = 1 << 30

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merges = sorted(
            ((ranks[token[:i]] << 32) | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs = np.array([pair for pair, _ in merges] + [np.iinfo(np.int64).max], np.int64)
        self.merged = np.array([rank for _, rank in merges] + [self.NONE], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], self.NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece."""
        out: list[bytes] = [b""] * len(pieces)
        short = []
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE_BYTES:
                out[i] = np.array(merge_piece(piece, self.ranks), "<u4").tobytes()
            else:
                short.append(i)
        if not short:
            return out
        sizes = np.fromiter((len(pieces[i]) for i in short), np.int64, len(short))
        token = self.single[np.frombuffer(b"".join([pieces[i] for i in short]), np.uint8)]
        owner = np.repeat(np.arange(len(short)), sizes)
        rank = np.full(len(token), self.NONE)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inner] = self._rank(token[inner], token[inner + 1])
        done_token, done_owner = [], []
        while len(token):
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[begins, len(token)])
            low = np.minimum.reduceat(rank, begins)
            active = np.repeat(low < self.NONE, sizes)
            if not active.all():
                done_token.append(token[~active])
                done_owner.append(owner[~active])
                low = np.repeat(low, sizes)[active]
                token, owner, rank = token[active], owner[active], rank[active]
                if not len(token):
                    break
            else:
                low = np.repeat(low, sizes)
            at = np.flatnonzero(rank == low)
            at = at[np.r_[True, owner[at[1:]] != owner[at[:-1]]]]
            token[at] = rank[at]
            keep = np.ones(len(token), bool)
            keep[at + 1] = False
            rank[at] = self.NONE
            at = at - np.arange(len(at))  # where the merged tokens are once the right halves are gone
            token, owner, rank = token[keep], owner[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                left = left[left + 1 < len(token)]
                same = owner[left] == owner[left + 1]
                rank[left] = np.where(same, self._rank(token[left], token[left + 1]), self.NONE)
        token, owner = np.concatenate(done_token), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        packed = token[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(short))) * 4).tolist()
        for i, begin, end in zip(short, [0, *ends], ends):
            out[i] = packed[begin:end]
        return out


class PieceCache:
    """Token runs of merged pieces, found by the pieces' 64-bit hashes. Other pieces may
    share a hash, so the caller checks what it finds."""

    def __init__(self):
        self.clear(0)

    def clear(self, expected: int) -> None:
        """Forget all pieces and make room for at least `expected`."""
        self.bits = max(CACHED_PIECES, expected).bit_length() + 1
        self.hashes = np.zeros(1 << self.bits, np.uint64)
        self.begin = np.zeros(1 << self.bits, np.int32)
        self.size = np.zeros(1 << self.bits, np.int32)
        self.length = np.zeros(1 << self.bits, np.int32)
        self.tokens = np.zeros(0, np.uint32)
        self.count = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot, or -1."""
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        there = self.hashes[at]
        found = np.where(there == hashes, at, -1)
        todo = np.flatnonzero((found < 0) & (there != 0))
        while len(todo):
            at[todo] = (at[todo] + 1) & ((1 << self.bits) - 1)
            there = self.hashes[at[todo]]
            hit = there == hashes[todo]
            found[todo[hit]] = at[todo[hit]]
            todo = todo[~hit & (there != 0)]
        return found

    def add(self, hashes: np.ndarray, lengths: np.ndarray, ids: list[bytes]) -> None:
        """Keep the lengths in characters and the packed ids of pieces with new, distinct hashes."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(sizes) - sizes + len(self.tokens)
        self.tokens = np.concatenate([self.tokens, np.frombuffer(b"".join(ids), "<u4")])
        self.count += len(ids)
        at = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        todo = np.arange(len(hashes))
        while len(todo):
            free = todo[self.hashes[at[todo]] == 0]
            self.hashes[at[free]] = hashes[free]
            put = free[self.hashes[at[free]] == hashes[free]]
            self.begin[at[put]], self.size[at[put]], self.length[at[put]] = begins[put], sizes[put], lengths[put]
            todo = todo[self.hashes[at[todo]] != hashes[todo]]
            at[todo] = (at[todo] + 1) & ((1 << self.bits) - 1)


def slice_hashes(points: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of code points, from one running sum: the
    terms grow by powers of an odd number, which its inverse takes back."""
    base = 0x9E3779B97F4A7C15
    mixed = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    up, down = _powers(base, len(points)), _powers(pow(base, -1, 1 << 64), len(points))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * up)])
    out = (total[ends] - total[begins]) * down[begins]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    return np.maximum(out, np.uint64(1))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


class Encoder:
    """Encodes batches of texts to packed little-endian 32-bit ids, and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = PairMerger(ranks)
        self.cache = PieceCache()
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        if not texts:
            return []
        joined = "\0" + "\0".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        edges = np.cumsum(lengths + 1) - lengths - 1
        starts = piece_starts(points, edges)
        bounds = np.r_[np.flatnonzero(starts), len(points)]
        pieces = np.ones(len(bounds) - 1, bool)
        first = np.searchsorted(bounds, edges)
        pieces[first] = False
        begins, ends = bounds[:-1][pieces], bounds[1:][pieces]

        slots = self._slots(joined, slice_hashes(points, begins, ends), begins, ends)
        sizes = self.cache.size[slots]
        total = np.r_[0, np.cumsum(sizes)]
        shift = np.repeat(self.cache.begin[slots] - total[:-1], sizes)
        packed = self.cache.tokens[shift + np.arange(len(shift))].astype("<u4").tobytes()
        first_pieces = np.r_[first - np.arange(len(first)), len(begins)]
        # Tokens of the right lengths that spell the same bytes are those of the same pieces.
        if (self.cache.length[slots] != ends - begins).any() or self.decode(packed, self.ends(packed)) != "".join(texts).encode():
            ids = self.merger.merge([joined[i:j].encode() for i, j in zip(begins.tolist(), ends.tolist())])
            return [b"".join(ids[i:j]) for i, j in zip(first_pieces.tolist(), first_pieces[1:].tolist())]
        cuts = (total[first_pieces] * 4).tolist()
        return [packed[i:j] for i, j in zip(cuts, cuts[1:])]

    def _slots(self, joined: str, hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the cache has each piece, after merging those that it lacks.
        A cache that is too full starts anew with the pieces of this batch."""
        slots = self.cache.find(hashes)
        unseen = np.flatnonzero(slots < 0)
        if self.cache.count + len(unseen) > CACHED_PIECES:
            new = np.unique(hashes[unseen])
            if self.cache.count + len(new) > CACHED_PIECES:
                self.cache.clear(len(hashes))
                unseen = np.arange(len(hashes))
        if len(unseen):
            new, at = np.unique(hashes[unseen], return_index=True)
            at = unseen[at]
            texts = [joined[i:j].encode() for i, j in zip(begins[at].tolist(), ends[at].tolist())]
            self.cache.add(new, ends[at] - begins[at], self.merger.merge(texts))
            slots[unseen] = self.cache.find(hashes[unseen])
        return slots

    def ends(self, ids: bytes) -> bytes:
        """Where each token ends in the document's UTF-8 bytes, packed like ids."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]).astype("<u4").tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The bytes of the tokens, each put where its offset says."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.lengths[tokens]
        to = np.frombuffer(ends, "<u4").astype(np.int64) - sizes
        shift = np.repeat(self.begins[tokens] - to, sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each rank file and Python worker."""
    return Encoder(read_ranks(path))


def default_ranks(name: str) -> str:
    """The rank file `name` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(df: DataFrame, ranks: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode each whole text: (key, token_ids, token_ends).

    `ranks` is a rank file that every executor can open. Ids and the byte
    offset at which each token ends are packed as little-endian unsigned
    32-bit integers. A null or empty text has no tokens. Repeated rows stay
    repeated, other columns are left out, and an empty table gives an empty
    result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids = own.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(ids, pa.binary()), pa.array(map(own.ends, ids), pa.binary())],
                    ["key", "token_ids", "token_ends"],
                )

    kind = df.schema[key].dataType.simpleString()
    narrow = df.select(df[key].alias("key"), df[text].cast("string").alias("text"))
    out = narrow.mapInArrow(encode, f"key {kind}, token_ids binary, token_ends binary")
    return out.withColumnRenamed("key", key)


def decode_documents(df: DataFrame, ranks: str, key: str = "doc_id") -> DataFrame:
    """Turn encoded documents back into bytes: (key, token_ids, decoded)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in batches:
            for part in text_slices(batch, "token_ids", SLICE_BYTES):
                ids = part.column("token_ids")
                texts = map(own.decode, ids.to_pylist(), part.column("token_ends").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), ids, pa.array(texts, pa.binary())], ["key", "token_ids", "decoded"]
                )

    kind = df.schema[key].dataType.simpleString()
    narrow = df.select(df[key].alias("key"), "token_ids", "token_ends")
    return narrow.mapInArrow(decode, f"key {kind}, token_ids binary, decoded binary").withColumnRenamed("key", key)
