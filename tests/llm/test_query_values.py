"""What the queries return for the given documents and pages, compared with plain Python over the same rows."""

import collections
import hashlib
import os
import re
import zlib

import pytest
import xxhash

from anemo.llm import queries

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts(spark, small):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def returned(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select(*columns).collect()}


def test_benchmark_contamination(spark, small, texts):
    items = {r.item_id: plain_words(r.text) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()}
    windows = collections.defaultdict(set)
    for item, words in items.items():
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at:at + size])].add(str(item))
    sizes = {len(window) for window in windows}
    want = {}
    for doc, text in texts.items():
        words, hit, found = plain_words(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                holders = windows.get(tuple(words[at:at + size]))
                if holders:
                    hit.update(range(at, at + size))
                    found |= holders
        want[doc] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    assert any(w[-1] for w in want.values())
    assert want == returned(queries.benchmark_contamination(spark, small),
                            "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_repeated_lines(spark, small, texts):
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    holders = collections.defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    want = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == doc]
        want[doc] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert any(w[1] for w in want.values())
    assert want == returned(queries.repeated_lines(spark, small), "doc_id", "n_lines", "n_dropped", "kept_sha256")


def test_document_quality(spark, small, texts):
    want = {}
    for doc, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        often = collections.Counter(windows)
        repeated = {at + i for at, window in enumerate(windows) if often[window] > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                     len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    rows = queries.document_quality(spark, small)
    assert want == returned(rows, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    judged = returned(rows, "doc_id", "base_failed", "kept", "quality")
    assert all(kept == (not failed and quality >= 0.5) for failed, kept, quality in judged.values())
    assert {kept for _, kept, _ in judged.values()} == {True, False}


def test_near_copy_groups(spark, small, texts):
    prints = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    want = {doc: (f"{prints[doc]:016x}", group[doc]) for doc in texts}
    assert len(set(group.values())) < len(group)
    assert want == returned(queries.near_copy_groups(spark, small), "doc_id", "fingerprint", "component_id")


def test_document_secrets(spark):
    # The smallest folder's documents hold no secrets.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    want = {}
    for doc, text in texts.items():
        spans = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
        counts = collections.Counter(kind for *_, kind in spans)
        want[doc] = (*(counts[kind] for kind in patterns), sha256(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))))
    assert any(sum(w[:3]) for w in want.values())
    rows = queries.document_secrets(spark, folder)
    assert want == returned(rows, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def test_shards_keep_every_text_once(spark, small, texts):
    got = returned(queries.byte_balanced_shards(spark, small), "doc_id", "size", "text_crc32", "shard", "slot")
    assert {doc: row[:2] for doc, row in got.items()} == {
        doc: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, text in texts.items()}
    for shard in range(8):
        slots = sorted(row[3] for row in got.values() if row[2] == shard)
        assert slots == list(range(len(slots)))


def test_toxic_documents_hold_a_quarter_out(spark, small, texts):
    got = returned(queries.toxic_documents(spark, small), "doc_id", "held_out", "score", "predicted")
    assert got.keys() == texts.keys()
    for doc, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(doc).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == int(score >= 0.3)


def test_page_verdicts(spark, small):
    want = {}
    for page in spark.read.parquet(f"{small}/pages.parquet").collect():
        _, mark, rest = (page.url or "").partition("://")
        host = re.match(r"[^/?#]*", rest).group().translate(LOWER) if mark else ""
        path = re.match(r"[^?#]*", rest[len(host):]).group() if mark else ""
        fits = [(len(h), len(p), h + p, verdict) for h, p, verdict in queries.URL_RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[page.page_id] = (host, path, *(max(fits)[2:] if fits else (None, None)))
    got = returned(queries.page_verdicts(spark, small), "page_id", "host", "path", "rule", "verdict")
    assert {page: row[:3] for page, row in got.items()} == {page: row[:3] for page, row in want.items()}
    assert all(got[page][3] == row[3] for page, row in want.items() if row[3])
