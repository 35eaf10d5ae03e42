import random
from fractions import Fraction

from rowgate.llm import periodic_runs


def brute_force(words):
    """Every stretch with its smallest period, by the definition."""
    found = {}
    for period in range(len(words) // periodic_runs.LEAST_PERIODS, 0, -1):
        at = period
        while at < len(words):
            begin = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - begin + period
            if at > begin and length >= max(periodic_runs.LEAST_WORDS, periodic_runs.LEAST_PERIODS * period):
                found[begin - period, length] = period  # a smaller period comes later and replaces a multiple
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def some_texts():
    rng, texts = random.Random(3), [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 3000, [b"a", b"b"] * 4, [b"a", b"a", b"b"] * 5]
    for _ in range(400):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))]
            words += (part * rng.randint(1, 7))[: rng.randint(1, 60)]
        texts.append(words)
    return texts


def test_runs_against_brute_force():
    texts = some_texts()
    found = periodic_runs.find_runs(texts)
    assert found == [brute_force(words) for words in texts]
    assert sum(map(len, found)) > 300


def test_runs_of_a_table(spark):
    texts = [b" ".join(words).decode() for words in some_texts()[:80]] + [None, "", " \n", "x y \x1c " * 6, "ä ß\t" * 7 + "end"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs.periodic_runs(df).withColumn("best", periodic_runs.strongest_run(periodic_runs.F.col("runs"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = brute_force(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (tuple(row.best) if row.best else None) == best
    assert periodic_runs.periodic_runs(df.limit(0)).count() == 0
