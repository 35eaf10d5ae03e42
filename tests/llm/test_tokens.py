import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rowgate.llm import packing, token_counts, tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = tokens.default_ranks("byte_bpe_multi_50k.tiktoken")
BITS = [
    "'s", "'", "'re", "'v", "'ll", " ", "  ", "\n", "\t ", " ", "a", "Word", " the", "é", "12", "²", "!?", "\0",
    "​", "日本", "😀", "x" * 60, "ab" * 40, " " * 70,
]


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["", *("".join(rng.choices(BITS, k=rng.randint(0, 30))) for _ in range(n))]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=tokens.read_ranks(RANKS), special_tokens={})


def test_ids_equal_those_of_the_library(library):
    texts = made_up_texts(3000)
    own = tokens.Encoder(tokens.read_ranks(RANKS))
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert own.decode(ids, own.ends(ids)) == text.encode()


def test_a_full_cache_starts_anew(library, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_PIECES", 20)
    own = tokens.Encoder(tokens.read_ranks(RANKS))
    texts = made_up_texts(200, seed=2)
    for begin in range(0, len(texts), 7):
        part = texts[begin : begin + 7]
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(part)] == [library.encode_ordinary(t) for t in part]


def test_documents_round_trip(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "It's  here\n", "c"), (3, "It's  here\n", "c"), (None, "word " * 50_000, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    decoded = tokens.decode_documents(tokens.encode_documents(df, RANKS), RANKS).collect()
    found = sorted((row.doc_id or 0, bytes(row.decoded).decode()) for row in decoded)
    assert found == sorted((i or 0, t or "") for i, t, _ in rows)
    assert tokens.encode_documents(df.limit(0), RANKS).count() == 0


def test_packing_keeps_every_token_once(spark):
    texts = made_up_texts(300, seed=3) + ["long text " * 3000, None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(df, tokens.default_ranks("byte_bpe_50k.tiktoken"), window=64).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_document, by_sequence = {}, {}
    for piece in pieces:
        by_document.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for i, text in enumerate(texts):
        own = sorted(by_document[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *(p.length for p in own)]).tolist()
        assert [p.offset for p in own] == ends[:-1] and ends[-1] <= 64


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(10)
    for sequence, room in enumerate((7, 3, 5)):
        windows.add(sequence, room)
    assert windows.take(4) == (2, 5)
    assert windows.take(4) == (0, 7)
    assert windows.take(4) is None
    assert windows.take(1) == (1, 3)


def test_counts_follow_random_edits(library):
    own = tokens.Encoder(tokens.read_ranks(RANKS))
    count = lambda texts: [len(ids) // 4 for ids in own.encode(texts)]
    rng = random.Random(5)
    for text in made_up_texts(60, seed=6):
        text = text * 8
        parts = token_counts.segments(text)
        assert "".join(parts) == text
        tree = token_counts.CountTree(parts, count(parts))
        assert tree.total == len(library.encode_ordinary(text))
        for _ in range(12):
            begin = rng.randint(0, len(text))
            end = min(len(text), begin + rng.choice((0, 1, 5, 900)))
            new = rng.choice((*BITS, ""))
            text = text[:begin] + new + text[end:]
            tree.edit(begin, end, new)
            for part in sorted(tree.changed):
                tree.recount(part, *count([tree.parts[part]]))
            tree.changed.clear()
            assert "".join(tree.parts) == text
            assert tree.total == len(library.encode_ordinary(text))


def test_an_edit_encodes_only_its_surroundings(spark):
    text = "some words of a text " * 2000
    df = spark.createDataFrame([(1, text), (2, None), (3, "short")], "doc_id long, text string")
    counted = token_counts.count_tokens(df, RANKS).selectExpr(
        "*", "if(doc_id = 1, array(named_struct('begin', 20000, 'end', 20004, 'new', 'other')), null) as edits"
    )
    rows = {row.doc_id: row for row in token_counts.recount_tokens(counted, RANKS).collect()}
    own = tokens.Encoder(tokens.read_ranks(RANKS))
    assert rows[1].edited_tokens == len(own.encode([text[:20000] + "other" + text[20004:]])[0]) // 4
    assert 0 < rows[1].encoded_characters < 2000
    assert (rows[2].n_tokens, rows[2].edited_tokens, rows[3].encoded_characters) == (0, 0, 0)


def test_words_with_the_same_hash_keep_their_own_tokens(library):
    # Made up for the test: two words that any power-sum hash modulo 2 ** 64 takes for the same.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    own = tokens.Encoder(tokens.read_ranks(RANKS))
    for texts in ([word, other], [other], ["x " + word + " y", other + " z"]):
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == [library.encode_ordinary(t) for t in texts]
