"""License notices in texts: exact phrases, and short notices with a few edits."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mothcast.llm.texts import map_texts

#: Phrases that are looked for word by word, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Short notices that are looked for with edits, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
#: Characters of a notice for each edit that it may have.
CHARACTERS_PER_EDIT = 12
#: Bytes to word bytes: A-Z in lower case, everything but digits, letters and non-ASCII a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Scanner:
    """Finds phrases and notices in one pass of an automaton.

    A notice of n characters may have k = n // 12 edits. Cut into k + 1 pieces, at least one piece is then unharmed, so
    the pieces are exact seeds. Around each seed that occurs, bounded-error matching decides and gives the span.
    """

    def __init__(self):
        found: dict[str, list[tuple]] = {}
        self.patterns = {}
        for phrase, label in PHRASES.items():
            found.setdefault(f" {phrase} ", []).append((None, label, 1))
        for notice, label in NOTICES.items():
            edits = len(notice) // CHARACTERS_PER_EDIT
            self.patterns[notice] = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}"), label, edits
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                found.setdefault(notice[a:b], []).append((notice, label, a))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in found.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def __call__(self, text: bytes) -> tuple[int, list[tuple[str, bool, int, int, int]]]:
        """Number of words, and (label, exact, first word, last word, edits) of each find, in order."""
        words = text.translate(WORD_BYTES).split()
        joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
        finds, near = set(), {}
        for end, (length, uses) in self.seeds.iter(joined):
            start = end + 1 - length
            for notice, label, offset in uses:
                if notice is None:
                    finds.add((start + 1, end, label, True, 0))
                else:
                    near.setdefault(notice, set()).add(start - offset)
        for notice, starts in near.items():
            pattern, label, edits = self.patterns[notice]
            reached = 0
            for start in sorted(starts):
                low, high = max(start - edits, reached, 0), start + len(notice) + edits
                match = pattern.search(joined, low, max(low, high))
                if match:
                    finds.add((*match.span(), label, False, sum(match.fuzzy_counts)))
                    reached = match.end()
        at, place, spans = 0, 0, []
        for start, end, label, exact, edits in _best(sorted(finds)):
            place += joined.count(" ", at, start + 1)  # spaces up to here: one more than the word's number
            at = start + 1
            spans.append((label, exact, place - 1, place - 1 + joined[start:end].strip().count(" "), edits))
        return len(words), spans


def _best(finds: list[tuple]) -> list[tuple]:
    """``finds`` without notices that overlap one with fewer edits, such as those of another license version."""
    kept: list[tuple] = []
    last = None  # place of the last notice in kept
    for find in finds:
        start, _, _, exact, edits = find
        if not exact and last is not None and start < kept[last][1]:
            if edits < kept[last][4]:
                kept[last] = find
            continue
        if not exact:
            last = len(kept)
        kept.append(find)
    return sorted(kept)


@lru_cache(maxsize=1)
def _scanner() -> Scanner:
    return Scanner()


def _scan(text: bytes) -> tuple[int, list[dict]]:
    words, finds = _scanner()(text)
    return words, [dict(zip(("label", "exact", "first_word", "last_word", "edits"), f)) for f in finds]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """doc_id, n_words and finds for every row of ``documents``.

    ``finds`` lists each license phrase or notice in text order: label, exact (a phrase, word by word), first_word and
    last_word (counted from 0) and edits. Words are runs of digits, letters and non-ASCII characters, A-Z in
    lower case. A null text counts as empty and has no finds.
    """
    finds = "array<struct<label: string, exact: boolean, first_word: long, last_word: long, edits: int>>"
    return map_texts(documents.select("doc_id", "text"), "text", _scan, f"n_words long, finds {finds}")


def summarise(scanned: DataFrame) -> DataFrame:
    """One flat row per scanned document.

    n_base, first_word, last_word and base_labels cover the exact phrases, labels covers all finds. score is 1 for
    an exact phrase, less by a twentieth for each edit of the best notice otherwise, 0 without finds.
    """
    exact = F.filter("finds", lambda f: f["exact"])
    starts = F.transform(exact, lambda f: f["first_word"])
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")
    sure = F.array_max(F.transform("finds", lambda f: 1 - f["edits"] / F.lit(20.0)))
    return scanned.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("finds")).alias("labels"),
        F.greatest(F.lit(0.0), F.coalesce(sure, F.lit(0.0))).alias("score"))
