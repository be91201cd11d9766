"""Toxic documents: misspelling-tolerant terms, weighed by the words around them.

A lexicon trie is intersected with Levenshtein automata: walking a word through
the trie keeps, for every trie node still in reach, the edits spent so far, so
all terms within the allowed distance are found in one pass and most words are
given up after a few letters. Each hit is judged in its window of words: hits
inside quotation marks or beside a word of reporting count as quoted, others as
abuse. Labelled documents teach which terms are toxic, which of them resemble
ordinary words and so count only as spelled, and how much a hit weighs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import written

WORD = re.compile(r"[^\W\d_]+")
# A word with digits or symbols in place of letters, as in "w0rthless", and the letter they are all read as.
DISGUISED = re.compile(r"(?<![^\W\d_])(?:[\d@$]?[^\W\d_]++(?:[\d@$!*#%&+_]++[^\W\d_]++)+|[\d@$][^\W\d_]++)")
SYMBOL_BEFORE_LETTER = re.compile(r"[\d@$!*#%&+_][^\W\d_]")
SYMBOL = re.compile(r"[\W\d_]")
ANY_LETTER = "\u02e3"
# Common English insults: the lexicon before anything is learned.
SEED_TERMS = ("idiot", "moron", "stupid", "imbecile", "loser", "scum", "trash", "worthless", "pathetic", "disgusting")
# Words of reporting: a term beside one is spoken about, not used.
REPORTING = frozenset(("said", "says", "called", "quoted", "quote", "word", "term", "wrote", "calling"))
QUOTES = frozenset("\"'“”„«»‘’")
# Letters from which a term may be hit with one edit, and with two.
ONE_EDIT, TWO_EDITS = 6, 10
WINDOW = 5
FAIR_CHARS = 6000  # in longer texts hits count in proportion: two stray words do not condemn a book
# What a term used as spelled, misspelled, and only quoted counts. Fixed, as labelled texts may hold none of the last two.
SHARES = (1.0, 0.8, 0.5)
RIDGE = 1e-4
STEM_LETTERS = (4, 5, 6, 7)  # lengths at which a stem may stand for all words that begin with it
MEMORY = 1 << 20  # words remembered per worker


# The state after a stem has been read: whatever follows, the word is a hit.
STEM_HIT = frozenset({(-1, 0)})


class FuzzyLexicon:
    """All terms within the allowed edit distance of a word, found by one walk over a trie.

    A term that ends in ``*`` is a stem: every word that begins with it is a hit.
    Terms in ``exact`` are hit only as spelled.
    """

    def __init__(self, terms: Iterable[str], exact: Iterable[str] = ()):
        self.terms = sorted(set(terms))
        exact = set(exact)
        self.stem = {}
        self.children: list[dict[str, int]] = [{}]
        self.longest = [0]  # of the terms below a node that may be misspelled: bounds the edits worth spending there
        self.most: list[int | None] = [None]  # edits allowed for the term that ends at a node
        for term, stem, fixed in ((t.rstrip("*"), t.endswith("*"), t in exact) for t in self.terms):
            node, length = 0, 0 if fixed else len(term)
            self.longest[0] = max(self.longest[0], length)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.longest.append(0)
                    self.most.append(None)
                node = self.children[node][letter]
                self.longest[node] = max(self.longest[node], length)
            self.most[node] = max(self.allowed(length), self.most[node] or 0)
            self.stem[node] = stem or self.stem.get(node, False)
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._with_skips({0: 0})
        self.known: dict[str, int | None] = {}

    @staticmethod
    def allowed(length: int) -> int:
        return (length >= ONE_EDIT) + (length >= TWO_EDITS)

    def _with_skips(self, states: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out letters of a term, at one edit each."""
        if any(edits == 0 and self.stem.get(node) for node, edits in states.items()):
            return STEM_HIT
        queue = list(states)
        while queue:
            node = queue.pop()
            for child in self.children[node].values():
                edits = states[node] + 1
                if edits <= self.allowed(self.longest[child]) and edits < states.get(child, 99):
                    states[child] = edits
                    queue.append(child)
        return frozenset(states.items())

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}
        for node, edits in states:
            most = self.allowed(self.longest[node])
            if edits < most:
                after[node] = min(edits + 1, after.get(node, 99))  # a letter too many
            for other, child in self.children[node].items():
                cost = edits + (other != letter)
                if cost <= self.allowed(self.longest[child]):
                    after[child] = min(cost, after.get(child, 99))
        return self._with_skips(after)

    def distance(self, word: str) -> int | None:
        """Edits to the nearest term, or None if no term is near enough."""
        if word in self.known:
            return self.known[word]
        states = self.start
        for letter in word:
            if not states or states is STEM_HIT:
                break
            step = self.steps.setdefault(states, {})
            if letter not in step:
                step[letter] = self._step(states, letter)
            states = step[letter]
        if states is STEM_HIT:
            near = [0]
        else:
            near = [edits for node, edits in states if (most := self.most[node]) is not None and edits <= most]
        if len(self.known) >= MEMORY:
            self.known.clear()
            self.steps.clear()
        found = min(near, default=None)
        if found is None and ANY_LETTER in word:
            found = self._disguised(word)
        self.known[word] = found
        return found

    def _disguised(self, word: str) -> int | None:
        """Symbols in a word of which most letters stand, if putting letters in their places makes it a term."""
        symbols = word.count(ANY_LETTER)
        if 2 * symbols < len(word) and any(
                len(term) == len(word) and all(a in (b, ANY_LETTER) for a, b in zip(word, term)) for term in self.terms):
            return symbols
        return None

    def reveal(self, found: re.Match) -> str:
        """A disguised word as one word of letters if that is a hit and none of its parts is, else as it stands."""
        word = SYMBOL.sub(ANY_LETTER, found[0])
        if self.distance(word) is None or any(self.distance(part) is not None for part in WORD.findall(found[0])):
            return found[0]
        return word


def hits(text: str | None, lexicon: FuzzyLexicon) -> tuple[int, int, int]:
    """How many terms the whole text uses as spelled, misspelled, and only quoted."""
    text = text or ""
    lower = text.lower()
    if SYMBOL_BEFORE_LETTER.search(lower):
        lower = DISGUISED.sub(lexicon.reveal, lower)
    found = lexicon.known
    words = WORD.findall(lower)
    near = [(i, d) for i, w in enumerate(words) if (d := found[w] if w in found else lexicon.distance(w)) is not None]
    if not near:
        return 0, 0, 0
    spans = [m.span() for m in WORD.finditer(lower)]
    counts = [0, 0, 0]
    for i, edits in near:
        begin, end = spans[i]
        window = words[max(0, i - WINDOW):i + WINDOW + 1]
        marked = begin > 0 and lower[begin - 1] in QUOTES and lower[end:end + 1] in QUOTES
        quoted = marked or not REPORTING.isdisjoint(window)
        counts[2 if quoted else edits > 0] += 1
    return tuple(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon, its terms that count only as spelled, and logistic weights: intercept and hits."""

    terms: tuple[str, ...] = SEED_TERMS
    weights: tuple[float, float] = (-3.0, 2.0)
    exact: tuple[str, ...] = ()

    def score(self, counts: np.ndarray, n_chars: np.ndarray | int = 0) -> np.ndarray:
        """Probability of label 1 for rows of hit counts and text lengths; never falls as hits are added."""
        return 1 / (1 + np.exp(-(self.weights[0] + self.weights[1] * _level(counts, n_chars))))


def _level(counts: np.ndarray, n_chars: np.ndarray | int) -> np.ndarray:
    """One measure of used, misspelled and quoted terms, by their shares and the text's length."""
    return np.log2(1 + counts @ np.array(SHARES) * FAIR_CHARS / np.maximum(n_chars, FAIR_CHARS))


def _counting(terms: tuple[str, ...], exact: tuple[str, ...]):
    @F.pandas_udf("used int, misspelled int, quoted int")
    def count(text: pd.Series) -> pd.DataFrame:
        lexicon = _lexicon(terms, exact)
        return pd.DataFrame([hits(t, lexicon) for t in text], columns=["used", "misspelled", "quoted"])
    return count


_lexicons: dict[tuple[tuple[str, ...], tuple[str, ...]], FuzzyLexicon] = {}


def _lexicon(terms: tuple[str, ...], exact: tuple[str, ...] = ()) -> FuzzyLexicon:
    """One lexicon per worker and set of terms, with what it remembers of words."""
    if (terms, exact) not in _lexicons:
        _lexicons.clear()
        _lexicons[terms, exact] = FuzzyLexicon(terms, exact)
    return _lexicons[terms, exact]


def _uses(labelled: DataFrame) -> DataFrame:
    """(form, before, word): words of four letters or more, a hash of the word before, and the word or a stem of it."""
    words = labelled.select(F.split(F.lower("text"), r"[^\p{L}]+").alias("form"))
    pairs = words.select(F.inline(F.arrays_zip("form", F.concat(F.array(F.lit("")), "form").alias("last"))))
    pairs = pairs.where("length(form) >= 4").select("form", F.xxhash64("last").alias("before"))
    stems = (F.when(F.length("form") > n, F.concat(F.left("form", F.lit(n)), F.lit("*"))) for n in STEM_LETTERS)
    return pairs.select("form", "before", F.explode(F.array_compact(F.array("form", *stems))).alias("word"))


def learn_terms(labelled: DataFrame, min_contexts: int = 4, min_evidence: float = 25.0,
                min_share: float = 0.8) -> list[str]:
    """Words and stems that toxic documents use and others hardly do, by the log-likelihood ratio.

    ``labelled`` has text and toxic (0 or 1) and is of bounded size. Uses after the
    same word count once, so that copies of one toxic document do not make all its
    words toxic. A stem needs at least two words that begin with it.
    """
    contexts = F.count_distinct("before")
    toxic = (_uses(labelled.where("toxic = 1")).groupBy("word")
             .agg(contexts.alias("toxic"), F.min("form").alias("first"), F.max("form").alias("last"))
             .where((F.col("toxic") >= min_contexts) & (~F.endswith("word", F.lit("*")) | (F.col("first") != F.col("last"))))
             .select("word", "toxic"))
    clean = (_uses(labelled.where("toxic = 0")).join(F.broadcast(toxic), "word", "left_semi")
             .groupBy("word").agg(contexts.alias("clean")))
    share = labelled.agg(F.sum(F.col("toxic") * F.length("text")) / F.sum(F.length("text"))).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    a, b = F.col("toxic"), F.coalesce("clean", F.lit(0))
    n = a + b
    evidence = 2 * (a * F.log(a / (n * share)) + F.when(b > 0, b * F.log(b / (n * (1 - share)))).otherwise(0.0))
    found = toxic.join(clean, "word", "left").where((evidence >= min_evidence) & (a >= min_share * n))
    terms = {r.word for r in found.select("word").collect()}
    return sorted(t for t in terms if not any(t[:n] + "*" in terms for n in STEM_LETTERS if n < len(t.rstrip("*"))))


def _resembling(labelled: DataFrame, terms: tuple[str, ...]) -> tuple[str, ...]:
    """The terms that words of clean documents would pass for misspellings of."""
    @F.pandas_udf("array<string>")
    def misspelled(text: pd.Series) -> pd.Series:
        lexicon = _lexicon(terms)
        return pd.Series([[w for w in set(WORD.findall(t.lower())) if lexicon.distance(w)] for t in text], dtype=object)
    clean = labelled.where("toxic = 0").select(F.explode(misspelled("text")).alias("word")).distinct()
    words = [r.word for r in clean.collect()]
    alone = ((term, FuzzyLexicon([term])) for term in terms)
    return tuple(term for term, lexicon in alone if any(lexicon.distance(w) for w in words))


def _fit(level: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression with a small ridge, by Newton's method until it settles; more hits never lower the score."""
    x, w = np.column_stack([np.ones(len(level)), level]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - toxic) / len(x) + RIDGE * w
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + RIDGE * np.eye(2), slope)
        w -= step
        if np.abs(step).max() < 1e-9:
            return float(w[0]), max(0.0, float(w[1]))
    raise RuntimeError("the weights of toxic terms do not settle")


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from labelled documents: at most ``max_labelled``, picked by a hash of the id.

    Rows without text, id or label are left out. Without examples of both labels
    the model is the built-in lexicon with its default weights.
    """
    picked = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("toxic")).dropna().distinct()
              .orderBy(F.xxhash64("_id"), "toxic").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).dropna()
    # Bounded by max_labelled.
    labelled = written(texts.join(F.broadcast(picked), "_id").select("text", "toxic"), "toxicity-labelled")
    terms = tuple(sorted({*SEED_TERMS, *learn_terms(labelled)}))
    exact = _resembling(labelled, terms)
    # One small row per labelled document: bounded by max_labelled.
    rows = np.array([tuple(r) for r in labelled.select("toxic", F.length("text"), _counting(terms, exact)("text").alias("hits"))
                     .select("*", "hits.*").drop("hits").collect()], dtype=float).reshape(-1, 5)
    if len(set(rows[:, 0])) < 2:
        return ToxicityModel(terms, exact=exact)
    return ToxicityModel(terms, _fit(_level(rows[:, 2:], rows[:, 1]), rows[:, 0]), exact)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_terms``: used, misspelled and quoted terms.

    Whole texts are read and nothing but the text is. Null and empty texts have no
    terms and the model's lowest score. Columns of those two names are replaced.
    """
    @F.pandas_udf("toxicity double, used int, misspelled int, quoted int")
    def judge(text: pd.Series) -> pd.DataFrame:
        lexicon = _lexicon(model.terms, model.exact)
        counts = np.array([hits(t, lexicon) for t in text], dtype=np.int32).reshape(-1, 3)
        return pd.DataFrame({"toxicity": model.score(counts, text.str.len().fillna(0).to_numpy(dtype=float)), "used": counts[:, 0], "misspelled": counts[:, 1],
                             "quoted": counts[:, 2]})
    judged = docs.withColumn("_judged", judge(text_col))
    terms = F.struct("_judged.used", "_judged.misspelled", "_judged.quoted")
    return judged.withColumns({"toxicity": F.col("_judged.toxicity"), "toxic_terms": terms}).drop("_judged")
