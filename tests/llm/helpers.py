"""Small invented document tables for the tests of the training-data operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def documents(spark, texts, ids=None, sources=None):
    """A documents table with a column, score, whose name some operators also return."""
    ids = ids if ids is not None else range(len(texts))
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), 0.5) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


#: Texts that every operator has to take: null, empty, blank, one word, repeated, marks only, very long, non-ASCII.
ODD = [None, "", " \n\t ", "word", "word", "!!! ???", "la " * 30_000, "É é ß ñ 漢字 \U0001f600", "\n\n\n", prose(1, 80), prose(1, 80)]
