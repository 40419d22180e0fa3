"""Each stage of the corpus pipeline takes out what it is there for, and nothing else."""

import re
from collections import Counter

import corpus_pipeline
from mothcast.sources.sinks import materialise
from tests.llm.helpers import documents, prose

PASSAGE, ANSWER = prose(70, 60), prose(71, 14)


def corpus():
    """doc_id -> text: twelve clean documents, then invented faulty ones."""
    texts = {i: prose(100 + i, 150 + 40 * i) for i in range(12)}
    texts[1] = prose(101, 3000)
    texts[2] += "\n" + PASSAGE
    return texts | {
        20: None, 21: prose(21, 90).replace(" ", " | "),  # no text, and marks between all words
        30: texts[0],  # an exact copy
        31: prose(31, 100) + "\n" + PASSAGE,  # has a passage of document 2
        40: texts[1] + " end",  # a near copy
        50: prose(50, 80) + " " + ANSWER + " " + prose(51, 80),  # holds a benchmark item
    }


def test_stages_remove_what_they_are_for(spark, tmp_path):
    texts, folder = corpus(), str(tmp_path)
    documents(spark, list(texts.values()), list(texts), ["ab"[i % 2] for i in texts]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ANSWER.upper()), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder), name)
        kept[name] = {r.doc_id for r in docs.collect()}
        if name != "source_mix":
            assert docs.columns == columns and docs.count() == len(kept[name])
            left = {r.doc_id: r.text for r in docs.collect()}
    gone = [set(texts), *[kept[name] for name, _ in corpus_pipeline.STAGES[:-1]]]
    removed = [before - after for before, after in zip(gone, gone[1:])]
    assert removed[:2] == [{20, 21}, {30}] and removed[3] == {50}
    assert len(removed[2]) == 1 and removed[2] < {1, 40}
    assert left == {i: texts[i] if i != 31 else prose(31, 100) for i in gone[-1]}

    # the mix takes words of the documents that are left, none of them more than three times, as many as there are
    words = {i: Counter(re.findall(r"\S+", text)) for i, text in left.items()}
    taken = {i: Counter() for i in left}
    for r in docs.collect():
        taken[r.doc_id].update(r.text.split(" "))
        assert r.n_words == len(r.text.split(" "))
    assert all(n <= 3 * words[i][w] for i, found in taken.items() for w, n in found.items())
    total = sum(map(Counter.total, words.values()))
    assert abs(sum(map(Counter.total, taken.values())) - total) <= 2 * 64
    assert sorted(map(str, corpus_pipeline.run(spark, folder).collect())) == sorted(map(str, docs.collect()))
