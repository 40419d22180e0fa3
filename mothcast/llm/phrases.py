"""Phrases whose words stand together more often than the words' own counts explain."""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Times that a phrase has to occur.
MIN_COUNT = 10
#: A phrase is dropped if a longer one with its words has this percentage of its count.
COVERED = 50
PER_LANGUAGE = 2000
#: Words that a task counts before it hands on the counts.
SHARD_WORDS = 2_000_000
#: Bytes of a very long text that are split into words at a time.
STRETCH = 4_000_000
#: Bytes of text whose phrases are counted together, for each language.
RANGE_BYTES = 8_000_000

#: Lower-cases A-Z, turns tabs into spaces and all marks between pieces of a text into full stops.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")


class CountTransducer:
    """A deterministic acyclic automaton that reads one to three words and gives their count.

    ``words`` are the labels in byte order, after an empty one for "no word". The transitions of the first two steps are
    kept as pairs: state k is reached by the labels ``first[k]`` and ``second[k]`` (0: one word only) and has the count
    ``weight[k]``. Those of the last step lead on from state ``parent[k]`` with the label ``third[k]`` and the count
    ``last_weight[k]``. Both lists are sorted, so the states of phrases that begin alike lie together.
    """

    def __init__(self, words, first, second, weight, parent, third, last_weight):
        self.words, self.first, self.second, self.weight = words, first, second, weight
        self.parent, self.third, self.last_weight = parent, third, last_weight

    @classmethod
    def of_text(cls, words: list[bytes]) -> CountTransducer:
        """Counts of all phrases in a sequence of words, with full stops where no phrase may cross."""
        labels = sorted({*words, b"."} - {b"."})
        number = {word: k for k, word in enumerate(labels, 1)} | {b".": 0}
        text = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        text = np.concatenate([text, [0, 0]])
        base, here = len(labels) + 1, np.flatnonzero(text[:-2])
        # a word is a pair with "no word"; sorting brings equal phrases together, in the order of their states
        single, one = np.unique(text[here], return_counts=True)
        here = here[text[here + 1] > 0]
        pairs, state, two = np.unique(text[here] * base + text[here + 1], return_inverse=True, return_counts=True)
        onward = text[here + 2] > 0
        triples, three = np.unique(state[onward] * base + text[here[onward] + 2], return_counts=True)
        keys = np.concatenate([single * base, pairs])
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cls([b"", *labels], keys[order] // base, keys[order] % base, np.concatenate([one, two])[order],
                   place[len(single) + triples // base], triples % base, three)

    @classmethod
    def union(cls, parts: Iterable[CountTransducer]) -> CountTransducer:
        """One automaton for all phrases of ``parts``, with the sums of their counts."""
        parts = list(parts)
        labels = sorted(set().union(*(part.words for part in parts)) | {b""})
        number, base = {word: k for k, word in enumerate(labels)}, len(labels)
        keys, parents, thirds, offset = [], [], [], 0
        for part in parts:
            new = np.fromiter(map(number.__getitem__, part.words), np.int64, len(part.words))
            keys.append(new[part.first] * base + new[part.second])
            parents.append(part.parent + offset)
            thirds.append(new[part.third])
            offset += len(part.first)
        pairs, state = np.unique(np.concatenate(keys), return_inverse=True)
        triples, last = np.unique(state[np.concatenate(parents)] * base + np.concatenate(thirds), return_inverse=True)
        return cls(labels, pairs // base, pairs % base, _sums(state, [p.weight for p in parts], len(pairs)),
                   triples // base, triples % base, _sums(last, [p.last_weight for p in parts], len(triples)))

    def part(self, states: np.ndarray, lasts: np.ndarray) -> CountTransducer:
        """The automaton with only these states and last transitions, both in ascending order, and their labels."""
        used = np.zeros(len(self.words), bool)
        used[0] = True
        for labels in (self.first[states], self.second[states], self.third[lasts]):
            used[labels] = True
        new = np.cumsum(used) - 1
        return CountTransducer([self.words[k] for k in np.flatnonzero(used)], new[self.first[states]], new[self.second[states]],
                               self.weight[states], np.searchsorted(states, self.parent[lasts]), new[self.third[lasts]],
                               self.last_weight[lasts])

    def frequent(self, least: int) -> CountTransducer:
        return self.part(np.flatnonzero(self.weight >= least), np.flatnonzero(self.last_weight >= least))

    def by_range(self, ranges: int) -> Iterator[tuple[int, CountTransducer]]:
        """The automaton in parts, one for each range of its phrases' first two words.

        Ranges are cut over a hash of the two words, so a word that begins many phrases has them in many ranges.
        """
        code = np.array([crc32(word) for word in self.words], np.uint64)
        mixed = (code[self.first] * np.uint64(0x9E3779B97F4A7C15) + code[self.second]) * np.uint64(0xC2B2AE3D27D4EB4F)
        found = ((mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        states, lasts = np.argsort(found, kind="stable"), np.argsort(found[self.parent], kind="stable")
        bounds = np.arange(ranges + 1)
        state_ends = np.searchsorted(found[states], bounds)
        last_ends = np.searchsorted(found[self.parent][lasts], bounds)
        for k in range(ranges):
            if state_ends[k] < state_ends[k + 1]:
                yield k, self.part(states[state_ends[k]:state_ends[k + 1]], lasts[last_ends[k]:last_ends[k + 1]])

    def asked_parts(self) -> CountTransducer:
        """The parts of this automaton's phrases whose counts other ranges have: all single words, and the last two of three."""
        last_two = self.second[self.parent] * len(self.words) + self.third
        longer = np.flatnonzero(self.second)
        singles = np.concatenate([self.first[longer], self.second[longer], self.third]) * len(self.words)
        keys = np.unique(np.concatenate([singles, last_two]))
        none = np.zeros(0, np.int64)
        return CountTransducer(self.words, keys // len(self.words), keys % len(self.words), np.zeros(len(keys), np.int64), none, none, none)

    def compose(self, asked: CountTransducer) -> CountTransducer:
        """``asked`` with the counts that this automaton gives its pairs; all of them are in this automaton."""
        number = {word: k for k, word in enumerate(self.words)}
        new = np.fromiter((number[word] for word in asked.words), np.int64, len(asked.words))
        at = np.searchsorted(self.first * len(self.words) + self.second, new[asked.first] * len(self.words) + new[asked.second])
        asked.weight = self.weight[at]
        return asked

    def dump(self) -> bytes:
        # sorted columns as differences, which compress well
        return pickle.dumps([b" ".join(self.words), *(column.astype(np.int32) for column in (
            np.diff(self.first, prepend=0), self.second, np.diff(self.parent, prepend=0), self.third)), self.weight, self.last_weight], 5)

    @classmethod
    def load(cls, data: bytes) -> CountTransducer:
        words, first, second, parent, third, weight, last_weight = pickle.loads(data)
        return cls(words.split(b" "), np.cumsum(first, dtype=np.int64), second.astype(np.int64), weight,
                   np.cumsum(parent, dtype=np.int64), third.astype(np.int64), last_weight)


def _sums(places: np.ndarray, weights: list[np.ndarray], size: int) -> np.ndarray:
    out = np.zeros(size, np.int64)
    np.add.at(out, places, np.concatenate(weights))
    return out


def _rows(columns: dict, types: dict) -> pa.Table:
    return pa.table({name: pa.array(values, types[name]) for name, values in columns.items()})


COUNTS = {"lang": pa.string(), "range": pa.int64(), "n": pa.int64(), "counts": pa.binary()}
ANSWERS = {"lang": pa.string(), "range": pa.int64(), "home": pa.int64(), "counts": pa.binary()}
SCORED = {"lang": pa.string(), "phrase": pa.string(), "a": pa.int64(), "l": pa.int64(), "r": pa.int64(), "score": pa.int64(), "covered": pa.bool_()}


def count_shards(documents: DataFrame, ranges: int) -> DataFrame:
    """Phrase counts of each task's texts: lang, range, n (words) and counts (an automaton)."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                folded, start = (text.as_py() or b"").translate(FOLD), 0
                while start < len(folded):
                    stop = folded.find(b".", start + STRETCH)
                    end = stop if stop > 0 else len(folded)
                    words = folded[start:end].replace(b".", b" . ").split()
                    held.setdefault(lang, []).extend([*words, b"."])
                    size, start = size + len(words) + 1, end
                    if size >= SHARD_WORDS:
                        yield from held.items()
                        held, size = {}, 0
        yield from held.items()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in shards(batches):
            counts = CountTransducer.of_text(words)
            for k, part in counts.by_range(ranges):
                n = int(part.weight[part.second == 0].sum())
                yield from _rows({"lang": [lang], "range": [k], "n": [n], "counts": [part.dump()]}, COUNTS).to_batches()

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, "lang string, range long, n long, counts binary")


def count_phrases(documents: DataFrame, ranges: int, min_count: int) -> DataFrame:
    """Counts of all phrases of up to three words that occur ``min_count`` times, one row for each lang and range.

    n is the number of all words that begin with the range, rare ones included.
    """
    def unite(table: pa.Table) -> pa.Table:
        whole = CountTransducer.union(map(CountTransducer.load, table["counts"].to_pylist())).frequent(min_count)
        return _rows({"lang": [table["lang"][0].as_py()], "range": [table["range"][0].as_py()],
                      "n": [sum(table["n"].to_pylist())], "counts": [whole.dump()]}, COUNTS)

    shards = count_shards(documents, ranges)
    return shards.groupBy("lang", "range").applyInArrow(unite, shards.schema).checkpoint()


def _scored(counts: CountTransducer, parts: CountTransducer) -> dict[str, list]:
    """Columns phrase, a, l, r, score and covered of the phrases of ``counts``, with the counts of their ``parts``."""
    label = {word: k for k, word in enumerate(parts.words)}
    weight = dict(zip(zip(parts.first.tolist(), parts.second.tolist()), parts.weight.tolist()))
    new = [label.get(word, -1) for word in counts.words]
    rows, covered = [], set()
    pairs = list(zip(counts.first.tolist(), counts.second.tolist(), counts.weight.tolist()))
    for first, second, a in pairs:
        if second:
            left, right = weight[new[first], 0], weight[new[second], 0]
            rows.append((b" ".join((counts.words[first], counts.words[second])), a, left, right, 1_000_000 * a * a // (left * right), False))
    for state, third, a in zip(counts.parent.tolist(), counts.third.tolist(), counts.last_weight.tolist()):
        first, second, front = pairs[state]
        back = weight[new[second], new[third]]
        cuts = ((weight[new[first], 0], back), (front, weight[new[third], 0]))
        score, (left, right) = min(((1_000_000 * a * a // (l * r), (l, r)) for l, r in cuts), key=lambda cut: cut[0])
        words = [counts.words[k] for k in (first, second, third)]
        rows.append((b" ".join(words), a, left, right, score, False))
        covered.update(b" ".join(two) for two, n in ((words[:2], front), (words[1:], back)) if 100 * a >= COVERED * n)
    rows += [(phrase, None, None, None, None, True) for phrase in covered]
    columns = list(zip(*rows)) or [()] * 6
    return {"phrase": [phrase.decode("utf-8", "replace") for phrase in columns[0]], **dict(zip(("a", "l", "r", "score", "covered"), columns[1:]))}


def score_phrases(counts: DataFrame, ranges: int) -> DataFrame:
    """lang, phrase, a, l, r, score and covered of the phrases in ``counts``, from :func:`count_phrases`.

    A phrase that a longer one covers has more rows, with covered set and no numbers. Each range asks the ranges that
    begin with the parts of its phrases for their counts; a part is asked for once, however many phrases it is in.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for k, part in CountTransducer.load(row["counts"]).asked_parts().by_range(ranges):
                    yield from _rows({"lang": [row["lang"]], "range": [k], "home": [row["range"]], "counts": [part.dump()]}, ANSWERS).to_batches()

    def answer(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return _rows({name: [] for name in ANSWERS}, ANSWERS)
        known = CountTransducer.load(own["counts"][0].as_py())
        found = [known.compose(CountTransducer.load(data)).dump() for data in asked["counts"].to_pylist()]
        return _rows({"lang": asked["lang"].to_pylist(), "range": asked["range"].to_pylist(), "home": asked["home"].to_pylist(), "counts": found}, ANSWERS)

    def score(own: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return _rows({name: [] for name in SCORED}, SCORED)
        parts = CountTransducer.union(map(CountTransducer.load, answers["counts"].to_pylist()))
        found = _scored(CountTransducer.load(own["counts"][0].as_py()), parts)
        return _rows({"lang": [own["lang"][0].as_py()] * len(found["phrase"]), **found}, SCORED)

    answer_type = "lang string, range long, home long, counts binary"
    by_range = counts.groupBy("lang", "range")
    answers = by_range.cogroup(counts.mapInArrow(ask, answer_type).groupBy("lang", "range")).applyInArrow(answer, answer_type)
    return by_range.cogroup(answers.groupBy("lang", "home")).applyInArrow(
        score, "lang string, phrase string, a long, l long, r long, score long, covered boolean")


def mine_phrases(documents: DataFrame, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The ``per_language`` best phrases of two or three words of each language in ``documents`` (lang, text).

    lang ('und' for null), rank, phrase, a (its count), l and r (the counts of its two parts), n (all words of the
    language) and score: 1,000,000 * a * a / (l * r), rounded down, for the cut that gives the least. Ties go to the larger a,
    then to the phrase in byte order. Phrases never cross a mark or line end. One with fewer than ``min_count``
    occurrences, or that a longer one covers by half, is left out. Null and empty texts have no words; repeated rows
    count each time.
    """
    size = documents.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    ranges = size // RANGE_BYTES + 1
    counts = count_phrases(documents, ranges, min_count)
    numbers = [F.max(c).alias(c) for c in ("a", "l", "r", "score")]
    whole = score_phrases(counts, ranges).groupBy("lang", "phrase").agg(*numbers, F.max("covered").alias("covered")).where("not covered")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = whole.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return best.join(counts.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
