"""Line dedup, near copies, decontamination and components against brute force."""

import collections

import pytest
import xxhash
from corpus import ALNUM, LOWER, WORD, documents, texts
from pyspark.sql import functions as F

from anemo.llm import contamination, lines, simhash
from anemo.llm.components import connected_components


def _kept(rows, least=10):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    return {i: "\n".join(line for line in (text or "").split("\n")
                         if len(key(line)) < least or min(holders[key(line)]) == i) for i, text in rows}


@pytest.mark.parametrize("seed", [7, 8])
def test_repeated_lines_stay_in_the_first_document_only(spark, seed):
    rows = texts(seed)
    got = lines.drop_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in got} == _kept(rows)
    assert all(r.n_lines - r.n_dropped == (len(r.text.split("\n")) if r.text or r.n_dropped < r.n_lines else 0) for r in got)


def test_one_line_in_every_document_is_settled_across_partitions(spark):
    rows = [(i, "the same line everywhere\nown line number %d" % i) for i in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        bitmaps = lines.keep_bitmaps(documents(spark, rows)).select("doc_id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(r.doc_id for r in bitmaps) == list(range(1, 3000))


def _fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_are_linked_as_by_comparing_all_pairs(spark):
    rows = texts()
    prints = {i: _fingerprint(t) for i, t in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    for tile_rows in (simhash.TILE_ROWS, 1):  # whole tiles, and tiles split as far as they go
        got = simhash.near_copies(documents(spark, rows), tile_rows=tile_rows).collect()
        assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], root(i)) for i in prints}


def test_split_tiles_link_every_near_pair(spark):
    # Made-up fingerprints of few set bits, so that all lie in few tiles and many are near.
    prints = sorted({1 << a | 1 << b | 1 << c for a in range(0, 40, 3) for b in range(1, 50, 7) for c in range(2, 60, 9)})
    table = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, rep long")
    met = collections.Counter()
    for tile in simhash._meetings(table, 2, 40).toPandas().groupby(["low", "high", "row", "column"]):
        (_, _, row, column), rows = tile
        home = rows[rows.home].rep.tolist()
        pairs = [(a, b) for a in home for b in rows[~rows.home].rep]
        pairs += [(a, b) for a in home for b in home if a < b] if row == column else []
        met.update((min(p), max(p)) for p in pairs)
    near = {(i, j) for j, b in enumerate(prints) for i, a in enumerate(prints[:j]) if (a ^ b).bit_count() <= 2}
    assert near <= met.keys() and max(met.values()) == 1


def test_benchmark_passages_as_by_looking_at_every_window(spark):
    rows = texts()
    source = [t for _, t in rows if t and len(t.split()) > 30]
    items = [(1, " ".join(source[0].split()[3:25])), (2, source[1]), (3, "A b, c"), (4, None), (5, "..."), (1, source[2]),
             (6, " ".join(source[0].split()[3:25]))]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = ALNUM.findall((text or "").translate(LOWER))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if words else 0):
            windows[tuple(words[k:k + n])].add(item)
    want = {}
    for i, text in rows:
        words, hit, found = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (at := windows.get(tuple(words[k:k + n]))):
                    hit |= set(range(k, k + n))
                    found |= at
        want[i] = (len(words), len(hit), found)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 24, 300):  # in one block and in many
        found = contamination.find_benchmark_passages(documents(spark, rows), benchmark, block_bytes=block_bytes, shard_words=500)
        got = found.select("doc_id", "n_words", contamination.covered_words(F.col("matches")).alias("hit"), "matches").collect()
        assert {r.doc_id: (r.n_words, r.hit, {m.item_id for m in r.matches}) for r in got} == want
    clean = contamination.without_benchmark_passages(documents(spark, rows), benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, hit, _) in want.items() if not hit}
    assert contamination.without_benchmark_passages(documents(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_components_of_chains_loops_and_nothing(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 6), (6, 7), (None, 1)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert got == {**dict.fromkeys(range(100, 161), 100), 5: 5, 6: 6, 7: 6}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    assert lines.drop_repeated_lines(none).count() == 0
    assert simhash.near_copies(none).count() == 0
