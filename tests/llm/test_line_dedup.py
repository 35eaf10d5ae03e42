import random
import string

from rowgate.llm import line_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def line_key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def brute_force(rows, least_length, least_documents):
    holders = {}
    for key, text in rows:
        for line in (text or "").split("\n"):
            if key is not None and len(line_key(line)) >= least_length:
                holders.setdefault(line_key(line), set()).add(key)
    found = []
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if key is None or len(holders.get(line_key(line), ())) < least_documents or max(holders[line_key(line)]) == key
        ]
        found.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=str)


def test_common_lines_against_brute_force(spark):
    rng = random.Random(5)
    lines = ["", " ", "short", "A menu entry", "a MENU entry\t", "\x0ba menu entry ", "Ärger im Menü", "ärger im menü", "\xa0padded entry", "x" * 50]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9)))) for i in range(60)]
    # Odd rows: no text, no key, a key with two texts, a row loaded twice, one long text.
    rows += [(70, None), (71, ""), (None, "a menu entry\nshort"), (72, "a menu entry\nend"), (72, "one\na menu entry"), (73, "x" * 50)]
    rows += [(73, "x" * 50), (80, "\n".join(["a menu entry", "own"] * 5000)), (90, "A MENU ENTRY\n\n")]
    df = spark.createDataFrame([(k, t, "clash", 1) for k, t in rows], "doc_id long, text string, digest string, version int")
    found = line_dedup.without_common_lines(df, least_length=10, least_documents=5)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, 10, 5)
    assert line_dedup.without_common_lines(df.limit(0)).count() == 0


def test_the_plan_has_no_python(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = line_dedup.without_common_lines(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
