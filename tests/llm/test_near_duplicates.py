import random
import re

import pytest
import xxhash

from mothcast.llm.graphs import components
from mothcast.llm.simhash import close_pairs, keep_one_per_group, near_duplicates
from tests.llm.helpers import ODD, documents, prose


def fingerprint(text: str | None, size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], bits: int) -> list[int]:
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(values))]


def test_fingerprints_and_groups_match_brute_force(spark):
    base = prose(5, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 20)]
    texts = [*ODD, *near, *near[:3], *[prose(s, 30) for s in range(20, 40)], "Two Words", "two words"]
    rows = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == groups(prints, 2)
    assert len(set(groups(prints, 2)[len(ODD):len(ODD) + 20])) < 20


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_close_pairs_finds_every_pair(spark, bits):
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(30)}
    for v in list(values):
        for _ in range(4):
            values.add(v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    found = close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
    assert {frozenset(r) for r in found} == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}
    assert components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = [prose(1, 80), prose(1, 80), None, "", prose(2, 80), prose(2, 80), prose(3, 80)]
    table = documents(spark, texts, ids=[5, 3, None, 8, 4, 4, None])
    kept = keep_one_per_group(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 4, 8]
    assert keep_one_per_group(table.where("false")).count() == 0


def test_no_table_that_grows_with_the_documents_is_broadcast(spark):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    prints = spark.createDataFrame([(1,), (3,), (1 << 40,)], "fp long")
    docs = documents(spark, ["one text", "one text", "another text"])
    for df in (close_pairs(prints, 2), near_duplicates(docs), keep_one_per_group(docs)):
        assert "SortMergeJoin" in plan(df) and "BroadcastHashJoin" not in plan(df)
