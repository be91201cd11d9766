"""Toxicity, quality, secrets, URL rules and the page archive. All insults, credentials and pages are made up."""

import gzip
import glob
import random
import re

import numpy as np
import pytest
from corpus import WORD, documents, texts
from pyspark.sql import functions as F

import corpus_pipeline
from anemo.llm import archive, quality, secrets, toxicity, urls


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_finds_what_comparing_with_every_term_finds():
    rng = random.Random(1)
    terms = ["".join(rng.choices("abc", k=rng.randint(3, 12))) for _ in range(25)]
    lexicon = toxicity.FuzzyLexicon(terms)
    for _ in range(1500):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            word[rng.randrange(len(word)):rng.randrange(len(word)) + 1] = rng.choices("abcd", k=rng.randint(0, 2)) or ["a"]
        word = "".join(word)
        near = [d for t in terms if (d := _edits(word, t)) <= lexicon.allowed(len(t))]
        assert lexicon.distance(word) == min(near, default=None), word
    assert toxicity.FuzzyLexicon(["stem*"]).distance("stemming") == 0


def test_quoted_terms_count_apart():
    lexicon = toxicity.FuzzyLexicon(toxicity.SEED_TERMS)
    assert toxicity.hits('You worthles idiot', lexicon) == (1, 1, 0)
    assert toxicity.hits('The sign "idiot" was taken down', lexicon) == (0, 0, 1)
    assert toxicity.hits(None, lexicon) == toxicity.hits("", lexicon) == (0, 0, 0)


def test_digits_and_symbols_stand_for_letters():
    lexicon = toxicity.FuzzyLexicon(toxicity.SEED_TERMS)
    # Made-up insults.
    for word in ("stup1d", "w0rthless", "idi0t", "1diot", "id10t", "m*ron", "l0ser", "tr@sh", "sc_m", "w0rthl3ss"):
        assert toxicity.hits(f"You {word}, go", lexicon) == (0, 1, 0), word
    assert toxicity.hits("idiot!moron 2trash is_scum", lexicon) == (4, 0, 0)
    assert toxicity.hits("a1b2c3 i1234t cl0ser m00n 5th tr4ck", lexicon) == (0, 0, 0)


def test_learned_terms_recognise_unseen_documents(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=40)
        if i % 5 == 0:
            for at in rng.sample(range(40), 4):
                words[at] = rng.choice(["grublik", "zwonkert", "plofhead"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs = documents(spark, rows + [(None, None), (1000, "")])
    model = toxicity.learn(docs, spark.createDataFrame([x for x in labels if x[0] < 200], "doc_id long, toxic int"))
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i] >= 0.3) == bool(toxic) for i, toxic in labels)
    assert 0 <= scored[1000] < 0.3
    # Made-up insults, misspelled or beside a word of reporting; no labelled text holds any such.
    unseen = documents(spark, [(1, "zwonkkert plofhed"), (2, "he said grublik, zwonkert, plofhead, grublik"), (3, 'the word "grublik"')])
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(unseen, model).collect()}
    assert scored[1] >= 0.3 and scored[2] >= 0.3 > scored[3]
    empty = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert set(empty.terms) == set(toxicity.SEED_TERMS)


def test_terms_that_resemble_clean_words_count_only_as_spelled(spark):
    # Made-up texts: the clean ones hold a word one letter away from a term.
    rows = [(i, "you worthless idiot, pathetic" if i % 2 else "the sky is apathetic") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    model = toxicity.learn(documents(spark, rows), labels)
    lexicon = toxicity.FuzzyLexicon(model.terms, model.exact)
    assert lexicon.distance("apathetic") is None and lexicon.distance("pathetic") == 0 and lexicon.distance("worthles") == 1


def test_stray_terms_do_not_condemn_a_long_text(spark):
    # Made-up texts: 100,000 words about the weather with two terms, and one short insult.
    long = "the rain will pass by noon and the wind turns north " * 9_000
    rows = [(1, long + "a worthless coin and some trash"), (2, "you worthless trash"), (3, "worthless trash " * 9_000)]
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(documents(spark, rows), toxicity.ToxicityModel()).collect()}
    assert scored[1] < 0.3 <= scored[2] < scored[3]


def test_corpus_keeps_no_document_called_toxic(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(scratch + "/labels.parquet")
    # Made-up insults; two misspelled ones score between 0.3 and 0.5.
    docs = documents(spark, [(1, "worthles, stupidd"), (2, "a fine day")])
    assert 0.3 <= toxicity.ToxicityModel().score(np.array([[0, 2, 0]]))[0] < 0.5
    assert [r.doc_id for r in corpus_pipeline.reject_toxic(spark, docs, scratch).collect()] == [2]


def test_measures_are_those_of_plain_counting(spark):
    rows = texts() + [(5000, "a b c d e f a b c d e g a b c d e"), (5001, "# one\n# one\n \n \n|x|")]
    judged = quality.judge_quality(documents(spark, rows)).collect()
    assert all(0 <= r.quality <= 1 for r in judged)
    for r in judged:
        text = dict(rows)[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else set()
        inside = {k + j for k, w in enumerate(windows) if w in twice for j in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == want
        assert len(windows) >= 3000 or r.n_repeat_words == len(inside)


def test_weak_parts_count_only_near_their_complements(spark):
    far = " word" * 100
    rows = [(1, "login: alice pwd: hunter22 host: db.example.org"), (2, "login: alice"), (3, "pwd: hunter22" + far + far + " login: alice"),
            (4, 'é😀 token = "abcdef" and secret:x'), (5, None), (6, "")]
    got = {r.doc_id: [r.base, r.linked] for r in secrets.find_secrets(documents(spark, rows)).select(
        "doc_id", secrets.span_text(F.col("base")).alias("base"), secrets.span_text(F.col("linked")).alias("linked")).collect()}
    assert got[1] == ["", "account:0:12,credential:13:26,endpoint:27:47"]
    assert got[4] == ["assign:3:18", ""]
    assert got[2] == got[3] == got[5] == got[6] == ["", ""]


def test_long_parts_do_not_use_up_the_distance(spark):
    # Made-up credentials; parts of all lengths, gaps around the limit, and one part inside another.
    long = "token: " + "aB3." * 150
    rows = [(1, long + "\nuser: alice"), (2, "user: alice\n" + long), (3, "token: abcdef/user=alice." + "x" * 900),
            (4, "user: " + "a" * 700 + "\n" + long)]
    rows += [(1000 * n + gap, "token: " + "k" * n + " " * gap + "user: alice") for n in (6, 190, 399, 1000) for gap in (1, 199, 200, 201, 400)]
    got = {r.doc_id: r.linked for r in secrets.find_secrets(documents(spark, rows)).collect()}
    assert {i for i, linked in got.items() if not linked} == {i for i in got if i > 1000 and i % 1000 in (201, 400)}


RULES = [("com", "/", "allow"), ("bad.com", "/", "block"), ("ok.bad.com", "/", "allow"), ("net", "/x/", "block")]


def test_blocks_follow_redirects_and_explicit_allows_win(spark):
    pages = [
        (1, "http://bad.com/a", None), (2, "http://mirror.org/a", '<link rel="canonical" href="http://www.bad.com/a">'),
        (3, "http://hop.org/", '<meta http-equiv="refresh" content="0; url=//mirror.org/a#top">'),
        (4, "http://fine.com/a", '<link href="http://bad.com/a" rel=canonical>'), (5, "http://ok.bad.com/a", ""),
        (6, None, None), (7, "no address", ""), (8, "ftp://N.NET/x/1?q", ""), (9, "http://other.org/a", "<a href='http://bad.com/a'>"),
    ]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i for i, r in got.items() if r.verdict == "block"} == {1, 2, 3, 8}
    assert (got[8].host, got[8].path, got[8].rule) == ("n.net", "/x/1", "net/x/")
    assert (got[6].host, got[7].path, got[6].rule) == ("", "", None)


@pytest.fixture()
def pages(spark):
    long, short = "<p>é" + "x" * 200, "<p>"
    rows = [(3, "http://a", long), (1, "http://b\r\nWARC-Type: x", long), (2, None, short), (4, "http://c", short), (5, "http://d", None)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archive_gives_back_every_record_and_stores_payloads_once(spark, pages, scratch):
    archive.store_pages(pages, scratch + "/archive")
    got = {r.page_id: r for r in archive.read_records(spark, scratch + "/archive").collect()}
    assert {i: (bytes(r.payload).decode(), r.record_type, r.refers_to) for i, r in got.items()} == {
        r.page_id: (r.html or "", "revisit" if r.page_id == 3 else "response", 1 if r.page_id == 3 else None) for r in pages.collect()}
    assert spark.read.parquet(scratch + "/archive/payloads").count() == 3
    archive.export_warc(archive.read_records(spark, scratch + "/archive"), scratch + "/warc")
    data = b"".join(gzip.open(f).read() for f in glob.glob(scratch + "/warc/part-*"))
    lengths = []
    while data:  # as any WARC reader goes: header, so many bytes, two line ends
        header, _, data = data.partition(b"\r\n\r\n")
        lengths.append(int(re.search(rb"Content-Length: (\d+)", header)[1]))
        assert header.startswith(b"WARC/1.1\r\n") and data[lengths[-1]:lengths[-1] + 4] == b"\r\n\r\n"
        data = data[lengths[-1] + 4:]
    assert len(lengths) == 5


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archive.store_pages(none, scratch + "/archive")
    assert archive.read_records(spark, scratch + "/archive").count() == 0
    assert urls.judge_pages(none, spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0
    assert quality.judge_quality(documents(spark, [])).count() == secrets.find_secrets(documents(spark, [])).count() == 0
