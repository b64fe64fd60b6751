"""Small corpora for the tests. Every text here is made up for them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Random words, so that two texts share passages only by being copies."""
    r = random.Random(seed)
    return " ".join(f"w{int(vocabulary * r.random() ** 3)}" for _ in range(words))


def documents(spark, texts, sources=None, first_id: int = 0):
    rows = []
    for i, t in enumerate(texts):
        rows.append((first_id + i, t, "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t)))
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \t\n", "one", "one", "One two", " ́ ßİǅ \U0001f600!", "a  b\tc\r\nd", "a b c d", "x" * 50_000, "it's 12 o'clock..."]
