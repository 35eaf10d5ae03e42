import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"


@pytest.fixture(scope="module")
def documents(spark):
    """Prose of four languages, with odd rows made up for the test."""
    rng = random.Random(4)
    words = {
        "en": "the house and with this from they would have been there about which people water over".split(),
        "de": "das haus und mit diesem nicht werden sein einen auch durch noch wasser menschen über".split(),
        "fr": "la maison et avec cette dans nous avons été pour leur mais toujours sans eau jour".split(),
        "es": "la casa y con esta pero los tienen desde hasta siempre nosotros porque agua donde días".split(),
    }
    prose = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "", ",", "."]) for _ in range(n))
    rows = [(i, prose(lang, 120), lang, f"s{i % 3}") for i, lang in enumerate([*words] * 15)]
    passage, long = prose("en", 70), prose("de", 30_000)
    rows += [
        (100, rows[1][1].replace(" ", "  "), "en", "s1"),  # an exact copy
        (101, rows[5][1] + " end", "de", None),  # a near copy
        (102, prose("en", 90) + " " + passage, None, "s1"), (103, passage + " " + prose("en", 90), "en", None),
        (104, None, "en", "s0"), (105, "", None, None), (106, "12345 !!", "en", "s0"),
        (107, prose("fr", 100), "fr", "s0"), (107, "12345", "fr", "s0"),  # one id, two texts; only one has letters
        (108, prose("es", 100), "es", "s0"), (108, prose("es", 110), "es", "s0"), (108, rows[3][1], "es", "s0"),
        (109, prose("en", 80), "en", "s0"), (109, prose("en", 80) + " " + passage, "en", "s0"),
        (110, long, "de", "s2"), (None, prose("en", 100), "en", "s0"),
    ]
    rows += [rows[7], rows[7]]  # loaded three times
    return spark.createDataFrame([(*r, len(r[1] or ""), "clash") for r in rows], SCHEMA)


def ids(df):
    return sorted(-1 if r.doc_id is None else r.doc_id for r in df.select("doc_id").collect())


def test_every_stage_keeps_what_it_should(spark, documents):
    stages = dict(corpus_pipeline.STAGES)
    known = corpus_pipeline.stored(stages["language"](spark, documents, ""), "t")
    assert known.columns == documents.columns
    all_ids = ids(documents)
    assert ids(known) == sorted([i for i in all_ids if i not in (104, 105, 106, 107)] + [107])
    single = corpus_pipeline.stored(stages["exact copies"](spark, known, ""), "t")
    # One of each text stays, whatever rows share its id.
    assert ids(single) == sorted([*range(60), 101, 102, 103, 107, 108, 108, 109, 109, 110, -1])
    near = corpus_pipeline.stored(stages["near copies"](spark, single, ""), "t")
    assert ids(near) == sorted([*range(60), 102, 103, 107, 108, 108, 109, 109, 110, -1])
    cut = corpus_pipeline.stored(stages["copied passages"](spark, near, ""), "t")
    assert ids(cut) == ids(near) and cut.columns == documents.columns
    passage = near.filter("doc_id = 103").first().text.split()[:70]
    holders = [r.doc_id for r in cut.collect() if " ".join(passage) in " ".join(r.text.split())]
    assert holders == [102]
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    pieces = stages["packing"](spark, cut, "").collect()
    assert len({r.doc_id for r in pieces}) == len(set(ids(cut)))


def test_an_empty_table_passes_all_stages(spark, documents):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "t")
    assert docs.count() == 0
