import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mothcast.llm.fill_in_middle import RankIndex, fill_in_middle, restore, token_boundaries
from tests.llm.helpers import ODD, documents, prose

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """The transformation, word for word over a list of tokens."""
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_equals_a_plain_version_and_is_restored(spark):
    draw = random.Random(5)
    mixed = ["".join(draw.choices(["a", "é", "漢", " ", "\t", "\n", "<", ">", "P>", "<S", "word"], k=draw.randint(1, 60))) for _ in range(300)]
    texts = [*ODD, *ODD, "x <P> y", "<S>", *mixed, prose(1, 5000)]
    made = fill_in_middle(documents(spark, texts)).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(texts) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


@pytest.mark.parametrize("error", [1, 5, 100])
def test_rank_index_finds_every_boundary(error):
    draw = np.random.default_rng(error)
    words = [b"a" * int(n) for n in np.concatenate([draw.integers(1, 9, 3000), [70_000], draw.integers(1, 400, 2000), np.ones(1500)])]
    offsets = token_boundaries(b" ".join(words) + b"  ")
    index = RankIndex(offsets, error)
    assert [index.offset(k) for k in range(len(offsets))] == offsets.tolist()
    assert np.abs(index.residual).max() <= error + 1 and len(index.first) < len(offsets) / 2


def test_null_ids_repeats_and_empty_tables(spark):
    table = documents(spark, [prose(1, 50)] * 3, ids=[None, 4, 4])
    rows = fill_in_middle(table).collect()
    assert len(rows) == 3 and len({r.output for r in rows if r.doc_id == 4}) == 1
    assert fill_in_middle(table.where("false")).count() == 0
