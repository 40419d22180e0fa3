import random
import re
from collections import Counter, defaultdict

import pytest

from mothcast.llm import phrases
from mothcast.llm.phrases import CountTransducer, mine_phrases
from tests.llm.helpers import ODD

SCHEMA = "doc_id long, text string, lang string, score double"


def grams(text):
    """All phrases of one to three words of a text."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
        words = re.findall("[^\x20\x09]+", piece)
        for k in (1, 2, 3):
            for i in range(len(words) - k + 1):
                yield tuple(words[i:i + k])


def expected(rows, least=10, top=2000):
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        counts[lang or "und"].update(grams(text))
    out = []
    for lang, f in counts.items():
        n = sum(c for g, c in f.items() if len(g) == 1)
        candidates = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        dropped = {g for long, a in candidates.items() if len(long) == 3 for g in (long[:2], long[1:]) if 100 * a >= 50 * f[g]}
        scored = []
        for g, a in candidates.items():
            if g not in dropped:
                score, k = min((1_000_000 * a * a // (f[g[:k]] * f[g[k:]]), k) for k in range(1, len(g)))
                scored.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def invented(seed, rows=400):
    """Made-up texts in which some words like to stand together."""
    draw = random.Random(seed)
    words = ["the", "The", "a", "red", "wine", "new", "york", "city", "é", "漢字", "x-y", "\x1c", "is"]
    def text():
        parts = [draw.choice([*words, "new york city", "red wine", "vis a vis", "qu" + str(draw.randint(1, 60))]) for _ in range(draw.randint(0, 40))]
        return "".join(p + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for p in parts)
    return [(i, text(), draw.choice(["en", "en", "fr", None, "und"]), 0.5) for i in range(rows)]


@pytest.mark.parametrize("shard_words, range_bytes", [(2_000_000, 8_000_000), (700, 3_000)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, shard_words, range_bytes):
    monkeypatch.setattr(phrases, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "STRETCH", shard_words // 20)
    rows = invented(1) + [(1000 + i, t, "en", 0.1) for i, t in enumerate(ODD)]
    found = [tuple(r) for r in mine_phrases(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found) == expected(rows) and len(found) > 50


def test_only_the_best_are_kept_and_ties_are_broken(spark):
    rows = [(i, "b a, d c, a b, zz", "en", 0.0) for i in range(12)]
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA), per_language=2).orderBy("rank").collect()
    assert [(r.phrase, r["rank"], r.score) for r in found] == [("d c", 1, 1_000_000), ("a b", 2, 250_000)]


def test_union_of_parts_equals_the_whole():
    draw = random.Random(2)
    words = [draw.choice([b"a", b"b", b"c", b"dd", b"."]) for _ in range(500)] + [b"."]
    cut = 200 + words[200:].index(b".") + 1
    whole = CountTransducer.of_text(words)
    parts = [part for half in (words[:cut], words[cut:]) for _, part in CountTransducer.of_text(half).by_range(7)]
    joined = CountTransducer.union(CountTransducer.load(part.dump()) for part in parts)
    assert joined.words == whole.words
    for name in ("first", "second", "weight", "parent", "third", "last_weight"):
        assert getattr(joined, name).tolist() == getattr(whole, name).tolist()


def test_tables_without_phrases(spark):
    table = spark.createDataFrame([(1, None, None, 0.0), (2, "", "en", 0.0), (3, "one two", "en", 0.0)], SCHEMA)
    assert mine_phrases(table).count() == 0
    assert mine_phrases(table.where("false")).count() == 0
