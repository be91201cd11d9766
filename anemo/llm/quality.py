"""Document quality by weak supervision: many rough rules vote, none decides alone.

Each rule says good, bad or nothing about a document. How often to believe each rule
is estimated from how the rules agree with each other, by expectation-maximisation
over the counts of vote patterns: there are at most 3 to the power of the number of
rules, however many documents vote. A document is judged by the posterior
probability that it is good. No labels are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import written

SPACE = r"[ \t-\r]+"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, ...) of whole texts.

    Words are runs of anything but white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line; ``n_repeat_words`` the words inside five-word
    windows that the text holds more than once. A null text has no words.
    """
    text = F.coalesce(text_col, F.lit(""))
    base = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.array_remove(F.split(text, SPACE), "").alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    base = base.withColumns({"_lines": lines, "_codes": F.transform("_words", lambda w: F.xxhash64(w))})
    last = F.size("_codes") - WINDOW
    # The hash of a window's word hashes stands for the window.
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        *(F.get("_codes", i + k) for k in range(WINDOW)))))
    measured = base.select(
        "_id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_codes")).cast("long").alias("n_distinct_words"),
        F.length(F.regexp_replace("_text", r"[^.!?]+", "")).cast("long").alias("n_stops"),
        F.length(F.regexp_replace("_text", r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
        windows.alias("_windows"))
    # Only texts that repeat a window are looked at closer: sorted, equal windows are neighbours.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    measured = measured.withColumn("_ordered", ordered).drop("_windows")
    hashes = F.col("_ordered.h")
    none = F.array(F.lit(None).cast("long"))
    sides = F.arrays_zip(F.col("_ordered.i").alias("i"), hashes.alias("h"), F.concat(none, hashes).alias("before"),
                         F.concat(F.slice(hashes, F.lit(2), F.size(hashes)), none).alias("after"))
    twice = F.filter(sides, lambda s: F.coalesce((s["h"] == s["before"]) | (s["h"] == s["after"]), F.lit(False)))
    measured = measured.withColumn("_starts", F.array_sort(F.transform(twice, lambda s: s["i"]))).drop("_ordered")
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))
    covered = F.aggregate("_starts", zero, lambda seen, at: F.struct(
        (at + WINDOW).alias("end"), (seen["covered"] + F.least(F.lit(WINDOW), at + WINDOW - seen["end"])).alias("covered")),
        lambda seen: seen["covered"])
    return (measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumnRenamed("_id", id_col).drop("_starts"))


@dataclass(frozen=True)
class Rule:
    """Votes good up to one bound of a ratio and bad from another; between them it abstains."""

    name: str
    ratio: Callable[[], Column]
    good_to: float
    bad_from: float

    def vote(self) -> Column:
        value = self.ratio()
        return F.when(value >= self.bad_from, -1).when(value <= self.good_to, 1).otherwise(0)


def _per(part: str, whole: str) -> Callable[[], Column]:
    return lambda: F.col(part) / F.greatest(F.col(whole), F.lit(1))


RULES = (
    Rule("symbols", _per("n_symbols", "n_words"), 0.02, 0.3),
    Rule("repeated lines", _per("n_dup_lines", "n_lines"), 0.05, 0.3),
    Rule("repeated passages", _per("n_repeat_words", "n_words"), 0.05, 0.2),
    Rule("word length", lambda: F.abs(_per("word_chars", "n_words")() - 5.5), 1.25, 1.8),
    # Five marks are free: a short text is not judged by its one comma.
    Rule("few letters", lambda: 1 - (F.col("n_letters") + 5) / F.greatest("word_chars", F.lit(1)), 0.07, 0.1),
    Rule("sentences", lambda: F.col("n_words") / (F.col("n_stops") + 1), 30.0, 80.0),
    Rule("little variety", lambda: 1 - _per("n_distinct_words", "n_words")(), 0.6, 0.85),
)


# How often a rule is taken to be right before the documents are heard.
ON_GOOD, ON_BAD = 0.95, 0.4


def _posterior(votes: list[Column], model: dict) -> Column:
    """Probability of good given the votes, rules taken as independent; abstentions say nothing."""
    odds = [F.when(v == 1, log(good / (1 - bad))).when(v == -1, log((1 - good) / bad)).otherwise(0.0)
            for v, (good, bad) in zip(votes, model["accuracy"])]
    return 1 / (1 + F.exp(-reduce(add, odds, F.lit(log(model["good"] / (1 - model["good"]))))))


def estimate_accuracies(votes: DataFrame, columns: list[str], rounds: int = 2000, tolerance: float = 1e-4) -> dict:
    """Share of good documents and, per rule, how often it is right on good and on bad ones.

    The start says what a rule is: it seldom complains about a good document and
    catches only its own kind of bad ones. Twenty imagined documents per rule that
    behave like that keep every estimate inside (0, 1) and the two classes apart.
    Estimates that still move after ``rounds`` rounds are an error, not a result.
    """
    patterns = written(votes.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), "quality-votes").coalesce(1)
    model = {"good": 0.8, "accuracy": [(ON_GOOD, ON_BAD)] * len(columns)}
    for _ in range(rounds):
        weighed = patterns.withColumn("q", _posterior([F.col(c) for c in columns], model))
        good, bad = F.col("n") * F.col("q"), F.col("n") * (1 - F.col("q"))
        sums = [F.sum(good), F.sum("n")]
        for c in columns:
            sums += [F.sum(F.when(F.col(c) == 1, good)), F.sum(F.when(F.col(c) != 0, good)),
                     F.sum(F.when(F.col(c) == -1, bad)), F.sum(F.when(F.col(c) != 0, bad))]
        row = [v or 0 for v in weighed.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()]
        right = [((row[i] + 20 * ON_GOOD) / (row[i + 1] + 20), (row[i + 2] + 20 * ON_BAD) / (row[i + 3] + 20))
                 for i in range(2, len(row), 4)]
        after = {"good": (row[0] + 4) / (row[1] + 5), "accuracy": right}
        moved = max(abs(a - b) for new, old in zip(after["accuracy"], model["accuracy"]) for a, b in zip(new, old))
        model = after
        if moved < tolerance:
            return model
    raise RuntimeError(f"the rules' accuracies still move by {moved:.2g} after {rounds} rounds")


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, the measures, quality): the posterior probability that a document is good.

    Null and empty texts are measured as having no words. An empty table gives an
    empty result. Repeated rows count as often as they occur; other columns are
    ignored.
    """
    measured = written(measure_text(docs, id_col, text_col), "quality-measures")
    columns = [f"_vote{i}" for i in range(len(rules))]
    voted = measured.withColumns({c: rule.vote() for c, rule in zip(columns, rules)})
    model = estimate_accuracies(voted, columns)
    return voted.withColumn("quality", _posterior([F.col(c) for c in columns], model)).drop(*columns)
