import base64
import gzip
import io
import hashlib
import os
import random

import numpy as np
import pytest

from rowgate.llm import archive, language, quality, queries, vector_search


def test_archives_give_back_every_page(spark, out_dir):
    pages = [(3, "http://a.example/x y", "<p>é</p>"), (9, None, "<p>é</p>"), (5, "http://b.example", None), (7, "u", ""),
             (8, "v", "line\r\n\r\nline"), (-2, "w", "x" * 100_000)]
    df = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, payload string")
    folder = os.path.join(out_dir, "archive")
    manifest = archive.write_warc(df, folder, file_bytes=300, shard_pages=2)
    rows = {row.page_id: row for row in archive.read_warc(manifest, folder).collect()}
    largest = {}
    for page_id, _, html in pages:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    for page_id, _, html in pages:
        row, payload = rows[page_id], (html or "").encode()
        source = largest[html or ""]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if source == page_id else ("revisit", source))
        assert row.payload == (payload if source == page_id else None)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".gz"))
    assert files == sorted(row.name for row in manifest.collect()) and len(files) > 2
    again = os.path.join(out_dir, "again")
    archive.write_warc(df.repartition(3), again, file_bytes=300, shard_pages=2)
    for name in files:
        with open(os.path.join(folder, name), "rb") as a, open(os.path.join(again, name), "rb") as b:
            assert a.read() == b.read()
    empty = os.path.join(out_dir, "empty")
    assert archive.read_warc(archive.write_warc(df.limit(0), empty), empty).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, out_dir):
    pages = [(1, "same"), (1, "own"), (1, "other"), (2, "same"), (3, "other"), (3, "other"), (3, "last")]
    df = spark.createDataFrame(pages, "page_id long, html string").selectExpr("*", "'u' AS url")
    folder = os.path.join(out_dir, "repeated")
    rows = archive.read_warc(archive.write_warc(df, folder), folder).collect()
    found = sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in rows)
    assert found == [(1, 0, "own"), (1, 2, ""), (1, 3, ""), (2, 0, "same"), (3, 0, "last"), (3, 0, "other"), (3, 0, "other")]


def test_a_damaged_record_is_an_error():
    record = archive.warc_record(1, "u", b"payload", "D", None)
    assert len(list(archive.read_records(gzip.open(io.BytesIO(gzip.compress(record)))))) == 1
    with pytest.raises(ValueError):
        list(archive.read_records(io.BytesIO(record.replace(b"payload", b"peyload"))))


def test_top_scores_against_all_products(spark):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(6, 8))
    data = [(i, (centers[i % 6] + rng.normal(size=8) / 5).tolist(), "x") for i in range(400)]
    data += [(400 + i, data[0][1], "x") for i in range(30)]
    odd = [(900, None, "x"), (901, [float("nan")] * 8, "x"), (902, [None] * 8, "x"), (903, [float("inf")] * 8, "x")]
    df = vector_search.whole_components(
        spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, cell string"), "embedding", 256
    )
    found = sorted(map(tuple, vector_search.top_scores(df, df.filter("vec_id % 10 = 0"), k=5).collect()))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v, _ in data}
    wanted = []
    for q in whole:
        if q % 10 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            wanted += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert found == sorted(wanted)
    few = df.filter("vec_id < 3")
    assert vector_search.top_scores(few, few, k=5).count() == 6
    assert vector_search.top_scores(df.limit(0), df).count() == 0


def test_queries_in_many_parts_and_rows_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 11)
    rng = np.random.default_rng(4)
    data = {i: rng.integers(-9, 9, 5) + 40 * (i % 3) for i in range(300)}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in data.items()], "vec_id long, embedding array<bigint>")
    found = sorted(map(tuple, vector_search.top_scores(df, df.filter("vec_id % 3 = 0"), k=4).collect()))
    wanted = []
    for q in range(0, 300, 3):
        best = sorted((-int(data[q] @ v), i) for i, v in data.items() if i != q)[:4]
        wanted += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert found == sorted(wanted)


def test_languages_and_their_evidence(spark):
    rng = random.Random(2)
    speech = {"en": "the of and to in that is was he for it with".split(), "de": "der die und das nicht von sie ist mit ein auf".split()}
    rows = [(i, " ".join(rng.choices(speech[lang], k=30)), lang, f"{lang}.example.{lang}")
            for i in range(200) for lang in [("en", "de")[i % 2]]]
    rows += [(900, None, "en", None), (901, "12 34 !!", "en", None), (902, "qq", "de", "de.example.de"), (903, rows[0][1], None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    languages = ("en", "de")
    profiles = language.fit_profiles(df, languages)
    found = {r.doc_id: r for r in language.identify_languages(
        df, profiles, languages, declared="lang", host="host", suffix=language.address_suffix("host")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == lang and found[i].accepted for i, _, lang, _ in rows[:200])
    assert not found[900].accepted and not found[901].accepted
    assert found[902].language == "de" and found[903].language == "en"
    page = spark.createDataFrame([('<!doctype html><HTML class="a" lang="FR-ca">', "https://u@A.example.fr:80/x")], "html string, url string")
    row = page.select(language.markup_language("html"), language.address_host("url"),
                      language.address_suffix(language.address_host("url"))).first()
    assert tuple(row) == ("fr", "a.example.fr", "fr")


def test_texts_in_other_languages_are_not_accepted(spark):
    rng = random.Random(6)
    speech = {
        "en": "the of and to in that is was he for it with house water small night under people their through".split(),
        "de": "der die und das nicht von sie ist mit ein auf haus wasser klein nacht unter leute ihre durch".split(),
    }
    rows = [(i, " ".join(rng.choices(speech[lang], k=rng.choice((2, 8, 40)))), lang)
            for i in range(300) for lang in [("en", "de")[i % 2]]]
    rows += [(400, rows[0][1] + " 4f5e:77/0x1b #=93 @12.50 {8}", "en")]
    others = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "人人生而自由,在尊严和权利上一律平等。",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=200)),
    ]
    rows += [(500 + i, text, None) for i, text in enumerate(others)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for languages in (("en", "de"), ("en", "de", "es")):  # no text declares es
        profiles = language.fit_profiles(df, languages)
        found = language.identify_languages(df, profiles, languages, declared="lang").collect()
        assert {r.doc_id for r in found if not r.accepted} == {500 + i for i in range(len(others))}


def test_pages_get_a_language_too(spark, out_dir):
    speech = {"en": "the of and to in that is was he for", "de": "der die und das nicht für sie ist mit ein"}
    documents = [(i, speech[lang], lang, "x") for i in range(40) for lang in [("en", "de")[i % 2]]]
    page = '<!DOCTYPE html><html lang="{}"><style>p{{}}</style><script>if (a < b) the("</p>")</script><!-- the <p> --><p class="of">{}</p>'
    pages = [
        (0, "http://a.example.de/x", page.format("de", "der die und nicht f&uuml;r sie")),
        (1, "http://b.example.com", page.format("en", "that is <b>was</b> he for")),
        (2, "http://b.example.com", None),
    ]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string").write.parquet(f"{out_dir}/documents.parquet")
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages.write.parquet(f"{out_dir}/pages.parquet")
    texts = [row[0] for row in pages.orderBy("page_id").select(language.markup_text("html")).collect()]
    assert [text and text.split() for text in texts] == ["der die und nicht für sie".split(), "that is was he for".split(), None]
    found = queries.document_languages(spark, out_dir).collect()
    assert sorted(r.doc_id for r in found if r.page_id is None) == list(range(40))
    assert {r.page_id: (r.language, r.accepted) for r in found if r.doc_id is None} == {
        0: ("de", True), 1: ("en", True), 2: ("en", False)
    }


def test_quality_reads_long_words_to_their_end(monkeypatch):
    rng = random.Random(8)
    text = lambda own: "".join(rng.choices("一二三四五", k=20) + rng.choices(own, k=60))  # no white space
    texts, labels = [text(("山水花鳥", "買賣錢貨")[i % 2]) for i in range(300)], [i % 2 for i in range(300)]
    for size in (1 << 19, 100):  # whole, and in slices
        monkeypatch.setattr(quality, "BYTES_AT_ONCE", size)
        scores = quality.fit(texts[:200], labels[:200]).score([t.encode() for t in texts[200:]])
        assert ((scores > 0.5) == np.array(labels[200:], bool)).all()
    for length in (*range(195, 206), 1000):
        word = rng.randbytes(length)
        whole = np.bincount(quality.word_features([word])[0], minlength=quality.BUCKETS)
        assert (quality.long_word_features(word) == whole).all()


def test_quality_learns_from_a_stream_of_texts():
    texts, labels = ["good words here", "bad junk there", None, "good words " * 1000] * 20, [1, 0, 0, 1] * 20
    scores = quality.fit(iter(texts), labels).score([b"good words", b"bad junk", None])
    assert scores[0] > 0.5 > scores[1] and (scores == quality.fit(texts, labels).score([b"good words", b"bad junk", None])).all()


def test_shorter_vectors_count_as_filled_up_with_zeros(spark):
    rng = random.Random(11)
    rows = [(i, [rng.randint(-9, 9) for _ in range(rng.choice((2, 3, 5)))]) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<bigint>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_scores(df, df.filter("vec_id < 9")).collect()}
    for query_id, query in rows[:9]:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id)
        assert [found[query_id, rank] for rank in range(1, 6)] == [(i, -score) for score, i in scores[:5]]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choices("river stone morning letter window garden quiet paper".split(), k=20))
    bad = lambda: " ".join(rng.choices("buy!! $$$ click### FREE!! 0000 win%%%".split(), k=20))
    rows = [(i, (bad, good)[i % 2](), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows + [(500, None, None), (501, "", None)], "doc_id long, text string, score int")
    labels = df.selectExpr("doc_id", "score as quality").filter("doc_id < 300")
    model = quality.fit_from_tables(df, labels)
    found = {r.doc_id: r.score for r in quality.score_documents(df, model).collect()}
    assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] > 0.5) == bool(i % 2) for i in range(300, 400))
