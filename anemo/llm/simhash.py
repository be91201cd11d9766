"""Near copies by SimHash: exact comparison of all fingerprints, tile by tile.

Two fingerprints that differ in r bits differ by at most r in their population
counts, and so do the sums over their two halves. Fingerprints are dealt into
tiles by the population counts of the halves; only tile pairs within the radius
meet, where numpy compares them by exclusive-or and bit count. Equal fingerprints
are merged first, so copies cost nothing. Tiles that hold too many fingerprints for
one task are split into parts that meet pairwise. Each task reports a spanning
forest of its links instead of all pairs.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .lines import LOWER
from .store import written

SEED = 42
# Fingerprints compared at once: a block of 8 MB stays in the processor's cache.
ROWS, COLUMNS = 256, 4096
# Fingerprints of one tile that a task compares with their neighbours; larger tiles are split.
TILE_ROWS = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over word shingles, as a signed long; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text counts as empty."""
    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return text.map(lambda t: fingerprint(t, shingle_words)).astype("int64")
    return docs.select(id_col, simhash(F.coalesce(text_col, F.lit(""))).alias("fingerprint"))


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    at = parent[at]
    while True:
        up = parent[at]
        if np.array_equal(up, at):
            return at
        at = up


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Hang the higher root of each link under the lower one until all links are inside trees."""
    while len(left):
        a, b = _roots(parent, left), _roots(parent, right)
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def link_tile(bits: np.ndarray, home: np.ndarray, max_bits: int, within: bool = True) -> np.ndarray:
    """Forest over one tile (``home``) and its visitors: for each fingerprint the lowest position linked to it.

    Home meets all visitors, and itself too unless ``within`` is false.
    """
    parent = np.arange(len(bits))
    own, other = np.flatnonzero(home), np.flatnonzero(~home)
    for a in range(0, len(own), ROWS):
        rows = own[a:a + ROWS]
        against = np.concatenate([own[a:], other]) if within else other
        for b in range(0, len(against), COLUMNS):
            columns = against[b:b + COLUMNS]
            near = np.bitwise_count(bits[rows, None] ^ bits[None, columns]) <= max_bits
            i, j = np.nonzero(near)
            _unite(parent, rows[i], columns[j])
    return _roots(parent, np.arange(len(bits)))


def _links(max_bits: int):
    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("rep")
        rep = tile["rep"].to_numpy()
        root = link_tile(tile["fingerprint"].to_numpy().view(np.uint64), tile["home"].to_numpy(), max_bits,
                         within=len(tile) > 0 and tile["row"].iat[0] == tile["column"].iat[0])
        linked = root != np.arange(len(root))
        return pd.DataFrame({"src": rep[linked], "dst": rep[root[linked]]})
    return link


def _meetings(distinct: DataFrame, max_bits: int, tile_rows: int) -> DataFrame:
    """(fingerprint, rep, home, low, high, row, column): who meets in which task, for every pair that may link.

    A pair of tiles meets in the lower one: half of the offsets within the radius, and
    the tile itself. A tile in n parts takes n x n tasks: part ``row`` of the tile
    meets part ``column`` of its visitors and of its own later parts.
    """
    offsets = [o for o in product(range(-max_bits, max_bits + 1), repeat=2) if sum(map(abs, o)) <= max_bits and o >= (0, 0)]
    low = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))
    high = F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    visits = F.array(*(F.struct((low - F.lit(a)).alias("low"), (high - F.lit(b)).alias("high"),
                                F.lit((a, b) == (0, 0)).alias("own")) for a, b in offsets))
    # At most 33 x 33 tiles: the counts of set bits in two halves of 32.
    tiles = (distinct.groupBy(low.alias("low"), high.alias("high"))
             .agg((F.ceil(F.count(F.lit(1)) / tile_rows)).cast("int").alias("parts")))
    dealt = distinct.select("fingerprint", "rep", F.inline(visits)).join(F.broadcast(tiles), ["low", "high"])
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    parts = F.sequence(F.lit(0), F.col("parts") - 1)
    as_home = F.transform(parts, lambda p: F.struct(F.lit(True).alias("home"), part.alias("row"), p.alias("column")))
    as_visitor = F.transform(parts, lambda p: F.struct(F.lit(False).alias("home"), p.alias("row"), part.alias("column")))
    later = F.filter(as_visitor, lambda m: m["row"] < m["column"])
    return dealt.select("fingerprint", "rep", "low", "high",
                        F.inline(F.when(F.col("own"), F.concat(as_home, later)).otherwise(as_visitor)))


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                text_col: str = "text", tile_rows: int = TILE_ROWS) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by chains of near fingerprints.

    Two documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable, the document's own if none is
    smaller. Null and empty texts have fingerprint 0 and link like any other. Ids
    are longs; a row without id takes part in no link and has no component. An
    empty table gives an empty result; other columns are ignored. ``tile_rows``
    bounds what one task compares and does not change the result.
    """
    marked = written(fingerprints(docs, shingle_words, id_col, text_col)
                     .withColumnRenamed(id_col, "doc").withColumn("doc", F.col("doc").cast("long")), "simhash")
    distinct = written(marked.dropna().groupBy("fingerprint").agg(F.min("doc").alias("rep"), F.count(F.lit(1)).alias("n")),
                       "simhash-distinct")
    # Written, as finding components reads the links more than once.
    links = written(_meetings(distinct, max_bits, tile_rows).groupBy("low", "high", "row", "column")
                    .applyInPandas(_links(max_bits), "src long, dst long"), "simhash-links")
    grouped = connected_components(links)
    classes = (distinct.join(grouped, distinct["rep"] == grouped["node"], "left")
               .where("n > 1 or component is not null")
               .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return (marked.join(classes, "fingerprint", "left")
            .select(F.col("doc").alias(id_col), "fingerprint",
                    F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id")))
