from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mothcast.llm.mixing import mixed_texts, shuffled, words_taken
from tests.llm.helpers import ODD, documents, prose


def targets(sizes: dict) -> dict:
    """Share by weight and cut at three times the size, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    done, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in names if s not in done]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return done | share
        for s in over:
            done[s] = 3.0 * sizes[s]
            left -= done[s]


def test_words_taken_come_near_the_targets(spark):
    texts, sources = [], []
    for k, (source, count) in enumerate({"b": 40, "a": 2, None: 30, "c": 5, "Z": 60, "empty": 1}.items()):
        for i in range(count):
            texts.append("" if source == "empty" else prose(100 * k + i, 200 + 17 * i))
            sources.append(source)
    table = documents(spark, texts, sources=sources)
    rows = words_taken(table).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
        assert r["size"] == len(texts[r.doc_id].split()) and 0 <= r.taken <= 3 * r["size"]
    expected = targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(expected[sources[r.doc_id]]) and r.source_size == sizes[sources[r.doc_id]]
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 200
    assert sorted(rows) == sorted(words_taken(table.repartition(3)).collect())


def test_small_sources_meet_their_targets(spark):
    sizes = {f"s{n:03}": n for n in (10, 30, 63, 64, 65, 66, 100, 127, 129, 130, 190, 193, 257, 300)} | {"z": 20_000}
    texts = [prose(n, n) for n in sizes.values()]
    taken = {r.source_size: r for r in words_taken(documents(spark, texts, sources=list(sizes))).collect()}
    assert taken[65].target == 195
    for size, r in taken.items():
        assert r.taken <= 3 * size
        if r.target == 3 * size:
            assert r.taken == 3 * size
        assert abs(r.taken - r.target) < (64 if size <= 300 else 128)


def test_mixed_texts_are_the_words_taken(spark):
    texts = [*ODD, *[prose(s, 300) for s in range(10)]]
    table = documents(spark, texts, sources=["x", None, "y"] * 7)
    spans, taken = mixed_texts(table).collect(), words_taken(table).collect()
    assert sum(r.n_words for r in spans) == sum(r.taken for r in taken)
    for r in spans:
        assert len(r.text.split(" ")) == r.n_words and r.text in " ".join((texts[r.doc_id] or "").split())
    slots = defaultdict(int)
    for r in spans:
        slots[r.shard, r.slot] += r.n_words
    assert max(slots.values()) <= 64


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_shuffled_is_a_permutation(spark, size):
    image = [r[0] for r in spark.range(size).select(shuffled(F.col("id"), F.lit(size), F.lit(5))).collect()]
    assert sorted(image) == list(range(size))
    assert size < 10 or image != sorted(image)


def test_empty_table(spark):
    assert words_taken(documents(spark, [])).count() == 0
    assert words_taken(documents(spark, [None, ""])).agg(F.sum("taken")).first()[0] == 0
