"""Small documents made up for the tests, odd ones included, and plain rules to compare with."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, n_lines string, _text string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def texts(seed=7):
    """(doc_id, text): prose from a few words, with copies, near copies, shared lines and odd texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(80)] + ["Éa", "ß", "日本", "😀x"]

    def line(n):
        return " ".join(rng.choices(vocabulary, k=n))
    shared = [line(12), "  Shared Line of Text\t", line(25)]
    found = []
    for i in range(60):
        lines = [line(rng.randint(1, 30)) for _ in range(rng.randint(1, 6))] + rng.sample(shared, rng.randint(0, 2))
        rng.shuffle(lines)
        found.append("\n".join(lines))
    found += [found[3], found[3], found[5] + " end", found[7].upper(), shared[0], shared[0] + "\n" + shared[0]]
    found += [None, "", " \t\n ", "\n\n", "a", "a b", "a b c", "x" * 5000, line(6000), "\r\n" + shared[1] + "\r\n"]
    order = rng.sample(range(1, 1000), len(found))
    return list(zip(order, found))


def documents(spark, rows):
    """A table of documents with nulls and columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None, "clash", "clash", "clash") for i, t in rows], SCHEMA)
