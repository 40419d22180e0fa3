"""Rule-based document filter: a short-circuit cascade ordered by rejections per cost."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mothcast.llm.texts import map_texts

SYMBOLS = b"#*$%&|<>"
BLANK_BYTES = b" \t\n\r\v\f"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Text:
    """One text with the counts that rules share, each computed when first asked for.

    Words are runs without ASCII white space.
    """

    def __init__(self, raw: bytes):
        self.raw = raw
        self.words = raw.split()
        self._repeated: int | None = None

    @property
    def word_chars(self) -> int:
        """Code points in words: bytes that neither are white space nor continue a UTF-8 sequence."""
        inside = self.raw.translate(None, BLANK_BYTES)
        if inside.isascii():
            return len(inside)
        return int(np.count_nonzero((np.frombuffer(inside, np.uint8) & 0xC0) != 0x80))

    @property
    def symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @property
    def repeated_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.raw.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @property
    def repeated_words(self) -> int:
        """Words inside three-word windows that the text has twice or more, the first occurrence included."""
        if self._repeated is None:
            self._repeated = _repeated_words(self.words)
        return self._repeated


def _repeated_words(words: list[bytes]) -> int:
    windows = len(words) - 2
    if windows < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # the code of three words would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    codes = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    twice = np.zeros(windows, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    hit = np.zeros(len(words), bool)
    for shift in range(3):
        hit[shift:shift + windows] |= twice
    return int(hit.sum())


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` returns True for a text that has to go."""

    name: str
    rejects: Callable[[Text], bool]


def too_few_words(text: Text) -> bool:
    """Fewer than 50 words."""
    return len(text.words) < MIN_WORDS


def mostly_repeated(text: Text) -> bool:
    """Over half of the words lie in three-word windows that occur twice or more."""
    return 100 * text.repeated_words > MAX_REPEATED_PERCENT * len(text.words)


def too_many_symbols(text: Text) -> bool:
    """More than one symbol such as # or | for ten words."""
    return 10 * text.symbols > len(text.words)


def mostly_capitals(text: Text) -> bool:
    """Over 70% of the A-Z letters are capitals."""
    small = len(text.raw) - len(text.raw.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    capital = len(text.raw) - len(text.raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return 10 * capital > 7 * (small + capital)


def repeated_lines(text: Text) -> bool:
    """Over 30% of the lines equal an earlier one, with three repeats at least."""
    repeats = text.repeated_lines
    return repeats >= 3 and 10 * repeats > 3 * (text.raw.count(b"\n") + 1)


def repeated_neighbours(text: Text) -> bool:
    """Over 20% of the words equal the word before them."""
    words = text.words
    return 5 * sum(map(bytes.__eq__, words, words[1:])) > len(words)


def odd_word_length(text: Text) -> bool:
    """Words of fewer than 2 or more than 20 characters on average."""
    return not 2 * len(text.words) <= text.word_chars <= 20 * len(text.words)


#: Rules that are part of every cascade.
BASE_RULES = (
    Rule("few_words", too_few_words),
    Rule("repeated_words", mostly_repeated),
)
#: The other rules, which a caller may replace.
RULES = (
    Rule("symbols", too_many_symbols),
    Rule("capitals", mostly_capitals),
    Rule("repeated_lines", repeated_lines),
    Rule("repeated_neighbours", repeated_neighbours),
    Rule("word_length", odd_word_length),
)


def order_by_gain(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES, one_in: int = 100) -> list[Rule]:
    """``rules`` by rejected documents per second, highest first, measured on every ``one_in``-th document by hash.

    The order changes the time a cascade takes, never its verdicts. Without rows the order stays as given.
    """
    def measure(raw: bytes) -> tuple[list[float], list[int]]:
        seconds, rejected = [], []
        for rule in rules:
            text = Text(raw)
            began = time.perf_counter()
            rejected.append(int(rule.rejects(text)))
            seconds.append(time.perf_counter() - began)
        return seconds, rejected

    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0).select("text")
    measured = map_texts(sample, "text", measure, "seconds array<double>, rejected array<int>")
    sums = measured.agg(*[F.sum(F.col(c)[i]).alias(f"{c}{i}") for i in range(len(rules)) for c in ("seconds", "rejected")]).first()
    gain = [(sums[f"rejected{i}"] or 0) / (sums[f"seconds{i}"] or 1) for i in range(len(rules))]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain[i])]


class Verdict:
    """The shared counts of a text and whether it stays; the cascade ends at the first rule that rejects it."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules

    def __call__(self, raw: bytes) -> tuple[int, int, int, int, int, bool, bool]:
        text = Text(raw)
        failed = any(rule.rejects(text) for rule in BASE_RULES)
        kept = not failed and not any(rule.rejects(text) for rule in self.rules)
        return len(text.words), text.word_chars, text.symbols, text.repeated_lines, text.repeated_words, failed, kept


VERDICT_COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                   "base_failed boolean, kept boolean")


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id, the counts of each text, base_failed (too few or mostly repeated words) and kept (no rule rejects it).

    One row per row of ``documents``. A null text counts as empty and is rejected, having no words.
    """
    ordered = order_by_gain(documents, BASE_RULES + rules)
    return map_texts(documents.select("doc_id", "text"), "text", Verdict(ordered), VERDICT_COLUMNS)


class Keeps:
    """Whether a text passes, without computing counts that no rule asks for."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules

    def __call__(self, raw: bytes) -> tuple[bool]:
        text = Text(raw)
        return (not any(rule.rejects(text) for rule in self.rules),)


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` that pass every rule, with all their columns."""
    ordered = order_by_gain(documents, BASE_RULES + rules)
    rows = documents.select(F.struct("*").alias("row"), "text")
    return map_texts(rows, "text", Keeps(ordered), "kept boolean").where("kept").select("row.*")
