import gc
import hashlib
import random
import re
from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from rowgate.llm import exact_dedup, shared, similarity_join, substring_dedup
from rowgate.llm.components import components


def test_cuckoo_index_against_a_dictionary():
    rng, index, live = random.Random(1), exact_dedup.CuckooIndex(buckets=2), {}
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(600)]
    for _ in range(6000):
        digest, key = rng.choice(digests), rng.randint(0, 99)
        if rng.random() < 0.6:
            index.insert(digest, key)
            keep, copies = live.get(digest, (key, 0))
            live[digest] = min(keep, key), copies + 1
        else:
            assert index.remove(digest) == (live.pop(digest, None) is not None)
        assert (digest in index) == (digest in live)
    assert {d: (k, n) for d, k, n in index.live()} == live


def test_copies_that_differ_in_white_space(spark):
    texts = ["a b", "a \n b", None, "", " ", "A b", "a b", "\t", "a b", "a b "] + ["many"] * 300
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    rows = {row.doc_id: row for row in exact_dedup.deduplicate(df).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(normal):
        keep = normal.index(text)
        assert rows[i][1:] == (keep, normal.count(text), keep == i, hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.deduplicate(df.limit(0)).count() == 0


def test_rows_that_were_loaded_twice(spark):
    rows = [(1, "a b", "x"), (1, "a  b", "x"), (2, "a b", "x"), (2, "a b", "x"), (2, "c", "x"), (3, "d", "x"), (4, None, "x"), (4, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = exact_dedup.deduplicate(df).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (1, 1, 4, False), (1, 1, 4, True), (2, 1, 4, False), (2, 1, 4, False), (2, 2, 1, True), (3, 3, 1, True),
        (4, 4, 2, False), (4, 4, 2, True),
    ]
    kept = exact_dedup.without_copies(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, " ".join((r.text or "").split())) for r in kept.collect()) == [(1, "a b"), (2, "c"), (3, "d"), (4, "")]


def test_components_of_long_and_joined_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7), (101, 100)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def brute_force_components(texts, words, least):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= least * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    return [(i, len(s), component[i]) for i, s in enumerate(sets)]


def made_up_copies(seed: int) -> list[str | None]:
    """Random word sequences with edited copies, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 60))
    passage = " ".join(word() for _ in range(20))
    texts: list[str | None] = [None, "", " \n", "one two", "One  two", "one two three", " ", "a a a a a a a a"]
    for _ in range(30):
        text = [word() for _ in range(rng.randint(4, 120))]
        for _ in range(rng.choice((1, 1, 2, 6))):
            copy = list(text)
            for _ in range(rng.choice((0, 1, 2, 3))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + (" " + passage if rng.random() < 0.5 else ""))
    rng.shuffle(texts)
    return texts


def test_similar_texts_against_all_pairs(spark, monkeypatch):
    for seed, words, least, texts_at_once, elements in ((1, 4, "0.85", 4096, 10**6), (2, 5, "0.8", 6, 10**6), (3, 2, "0.4", 4096, 600)):
        monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", texts_at_once)
        monkeypatch.setattr(similarity_join, "BLOCK_ELEMENTS", elements)
        monkeypatch.setattr(similarity_join, "EQUAL_SETS", elements)
        texts = made_up_copies(seed)
        df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
        found = sorted(map(tuple, similarity_join.similar_texts(df, words, least).collect()))
        assert found == brute_force_components(texts, words, Fraction(least))
    assert similarity_join.similar_texts(df.limit(0)).count() == 0


def test_signature_tree_loses_no_pair(monkeypatch):
    monkeypatch.setattr(similarity_join, "LEAST_BITS", 64)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    sets = [np.unique(rng.choice(base, rng.integers(1, 300))) for _ in range(150)]
    sizes = np.array([len(s) for s in sets])
    bits = [similarity_join.bitmap(s) for s in sets]
    assert len({len(b) for b in bits}) > 2
    for least in map(Fraction, ("0.6", "0.4", "0.1")):
        found = set()
        for a, b in similarity_join.candidate_pairs(np.zeros(150, int), sizes, bits, least):
            found |= {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())}
        for i in range(150):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if both >= least * (sizes[i] + sizes[j] - both):
                    assert (j, i) in found


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))
    passages = [words(60) + " ä" for _ in range(60)]
    texts = {i: f"{words(30)}\n{p} {words(30)}" for i, p in enumerate(passages)}
    texts |= {100 + i: f"{words(17)} {p}\n{words(40)}" for i, p in enumerate(passages)}
    texts |= {200 + i: words(100) for i in range(60)} | {300: None, 301: "", 302: texts[0], 303: " \n"}
    line = words(12)
    texts |= {400 + i: f"{line}\n{words(50)}" for i in range(40)}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, words int")
    passages_found = substring_dedup.repeated_passages(df)
    found = {row.doc_id: row for row in passages_found.collect()}
    assert set(found) <= {*range(100, 160), 302}
    assert len(found) >= 58 and 302 in found
    assert all(row.earlier_id == i - 100 for i, row in found.items() if i != 302)
    cut = {row.doc_id: row for row in substring_dedup.without_passages(df, passages_found).collect()}
    assert len(cut) == len(texts) and cut[302].text == "" and cut[302].words == 1
    for i, text in texts.items():
        if i not in found:
            assert cut[i].text == text
        elif i != 302:
            own = cut[i].text
            assert own.startswith(" ".join(text.split()[:17])) and own.endswith(text.split("\n")[1])
            assert len(text.split()) - len(own.split()) == found[i].words
    assert substring_dedup.repeated_passages(df.limit(0)).count() == 0


def copied_stretches(texts: list[str], least: int) -> set[tuple[int, int, int, int]]:
    """(text, first word, words, earlier text), by comparing every `least` words in a row."""
    seen, found = {}, set()
    for i, text in enumerate(texts):
        own = text.split()
        grams = [tuple(own[j : j + least]) for j in range(len(own) - least + 1)]
        begin = None
        for j, gram in enumerate([*grams, None]):
            if gram in seen and begin is None:
                begin = j
            elif gram not in seen and begin is not None:
                found.add((i, begin, j - begin + least - 1, seen[grams[begin]]))
                begin = None
        for gram in grams:
            seen.setdefault(gram, i)
    return found


def test_only_passages_copied_in_a_row_are_listed(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    phrases = [" ".join(word() for _ in range(12)) for _ in range(40)]
    texts = [" ".join(rng.sample(phrases, 15)) for _ in range(60)]  # the same phrases, in another order
    texts += ["the " * n + word() for n in (4, 471, 60, 30)]
    for size in (49, 50, 51, 80) * 5:
        begin = rng.randrange(90)
        copy = rng.choice(texts[:60]).split()[begin : begin + size]
        texts.append(" ".join([word() for _ in range(20)] + copy + [word() for _ in range(20)]))
    texts.append(" ".join(w if i % 70 else word() for i, w in enumerate(texts[3].split())))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = substring_dedup.repeated_passages(df)
    wanted = copied_stretches(texts, 50)
    assert set(map(tuple, found.collect())) == wanted and len(wanted) > 15
    cut = dict(substring_dedup.without_passages(df, found).collect())
    for i, text in enumerate(texts):
        gone = {j for doc, first, words, _ in wanted if doc == i for j in range(first, first + words)}
        assert cut[i].split() == [w for j, w in enumerate(text.split()) if j not in gone]


def test_one_word_repeated_thousands_of_times_is_one_passage(spark):
    texts = ["start " + "the " * 3000, "the " * 3000 + "end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = substring_dedup.repeated_passages(df)
    assert list(map(tuple, found.collect())) == [(1, 0, 3000, 0)]
    assert dict(substring_dedup.without_passages(df, found).collect()) == {0: texts[0], 1: "end"}


def _chunks_of(text: str) -> list[int]:
    return substring_dedup.chunks(*substring_dedup._word_hashes([text]))[2].tolist()


def test_an_insertion_changes_only_the_chunks_around_it():
    rng = random.Random(8)
    words = [f"w{rng.randint(0, 500)}" for _ in range(2000)]
    before, after = _chunks_of(" ".join(words)), _chunks_of(" ".join([*words[:1000], "new", *words[1000:]]))
    assert len(before) > 200 and len(set(before) - set(after)) <= 8


def test_every_shared_window_has_a_shared_chunk():
    rng = random.Random(9)
    for size in (50,) * 300:
        kinds = rng.choice([2, 5, 1000])
        word = lambda: f"w{rng.randint(1, kinds)}"
        shared = [word() for _ in range(size)]
        texts = [" ".join([*(word() for _ in range(rng.randint(0, 40))), *shared, *(word() for _ in range(rng.randint(0, 40)))]) for _ in range(2)]
        assert set(_chunks_of(texts[0])) & set(_chunks_of(texts[1]))


def test_only_documents_with_a_shared_chunk_are_compared(spark, monkeypatch):
    texts = ["start " + " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(60)) + " end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert substring_dedup.repeated_passages(df).count() == 1
    nothing = df.sparkSession.createDataFrame([], "chunk long, earlier long")
    stored = substring_dedup.stored
    monkeypatch.setattr(substring_dedup, "stored", lambda table, job: nothing if job == "shared-chunks" else stored(table, job))
    assert substring_dedup.repeated_passages(df).count() == 0


def test_a_task_leaves_no_word_hashes_in_its_worker():
    batch = pa.RecordBatch.from_pydict({"id": [1], "text": ["a text of seven words in all"]})
    for rows in (similarity_join._sketches(iter([batch]), 5, Fraction("0.8")), similarity_join._sets(iter([batch]), 5)):
        assert sum(found.num_rows for found in rows) == 1
    del rows
    gc.collect()
    assert not [x for x in gc.get_objects() if type(x) is similarity_join.WordHashes]


def test_freed_arrays_go_back_to_the_system():
    held = lambda: int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024
    arrays = [np.ones(12_000) for _ in range(1_000)]  # 96 MB, each too small for a mapping of its own
    last, before = arrays[::100], held()
    del arrays
    batch = pa.RecordBatch.from_pydict({"text": ["one"]})
    assert [part.num_rows for part in shared.text_slices(batch, "text", 100)] == [1]
    assert len(last) == 10 and held() < before - 60


def test_unused_memory_goes_back_after_each_batch(monkeypatch):
    released = []
    pool = SimpleNamespace(release_unused=lambda: released.append(True))
    monkeypatch.setattr(shared.pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": ["one", "two"]})
    assert [part.num_rows for part in shared.text_slices(batch, "text", 100)] == [2]
    assert len(released) == 1
    assert [run.num_rows for run in shared.sorted_groups(iter([batch, batch.slice(1)]), ["id"])] == [1, 2]
    assert len(released) == 3
