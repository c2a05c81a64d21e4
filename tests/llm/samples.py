"""Small made-up corpora for the tests of the corpus operators."""

import random
import re

# Operators use the names after ``source`` themselves.
EXTRA = ["size", "words", "shard", "row", "key", "row_key", "class", "bucket", "place", "number", "passes"]
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in EXTRA)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def prose(seed, length):
    rng = random.Random(seed)
    return " ".join(rng.choice("lorem ipsum dolor sit amet élan über naïve token word text line page".split()) + str(rng.randrange(40)) for _ in range(length))


def frame(spark, rows):
    """Documents from (doc_id, text, source) with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, *[f"own {c}" for c in EXTRA]) for i, t, s in rows], SCHEMA)


LONG = prose(1, 60_000)

# Nulls in every column, blank and very long texts, ties and repeated rows.
ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, LONG, "b"), (6, LONG, "c"),
    (None, "no id at all here", "a"), (None, None, None), (7, prose(2, 50), "a"), (7, prose(2, 50), "a"),
    (8, "... !!! ???", "a"), (9, "one", None), (10, "Ünïcödé wörds 中文 only", "c"),
]
