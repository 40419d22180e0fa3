"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mothcast.llm.graphs import components
from mothcast.llm.texts import map_texts, row_key

BITS = 64
SEGMENT = 16
SEED = 42
#: Hashes whose bits are counted at once, so that a very long text needs no more memory than a short one.
BLOCK = 65_536


class Fingerprint:
    """SimHash of a text: bit i is set if it is set in over half of the hashes of its word shingles.

    Words are runs without ASCII white space, in lower case for A-Z; a text of fewer words than a shingle
    has one shingle, a text without words has fingerprint zero.
    """

    def __init__(self, shingle_words: int):
        self.shingle_words = shingle_words

    def __call__(self, text: bytes) -> tuple[int]:
        joined = b" ".join(text.lower().split())
        if not joined:
            return (0,)
        gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(joined)][self.shingle_words - 1:] or [len(joined)]
        counts = np.zeros(BITS, np.int64)
        for i in range(0, len(ends), BLOCK):
            parts = map(joined.__getitem__, map(slice, starts[i:i + BLOCK], ends[i:i + BLOCK]))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.uint32)
        return (int(np.packbits(2 * counts > len(ends), bitorder="little").view(np.int64)[0]),)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (u, v) of the distinct ``fp`` values in ``fingerprints`` that differ in 1 to ``max_bits`` (0 to 2) bits.

    Multi-index hashing with four segments: table s holds every fingerprint without segment s. Two fingerprints
    that differ only inside one segment meet in its table. If they differ by one bit in each of two segments, they
    meet in the later one's table, once the earlier segment's ball of radius 1 is enumerated; clearing set bits is
    enough, as one of the two has the bit. A table key has 48 bits, so even the many similar fingerprints of a group
    of near copies share few keys, and the full distance is checked for each match.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    whole = (1 << BITS) - 1
    keys = []
    for s in range(BITS // SEGMENT):
        rest = whole ^ (((1 << SEGMENT) - 1) << (s * SEGMENT))
        keys.append((s, rest, 0))
        if max_bits == 2:
            keys += [(s, rest & ~(1 << b), 1 << b) for b in range(s * SEGMENT)]
    probe = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(_signed(keep)).alias("keep"), F.lit(_signed(bit)).alias("bit"))
                      for s, keep, bit in keys])
    held = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(_signed(keep)).alias("keep"))
                     for s, keep, bit in keys if not bit])
    at = lambda name: F.col("p." + name)
    probes = (fingerprints.select(F.col("fp").alias("u"), F.explode(probe).alias("p"))
              .where((at("bit") == 0) | (F.col("u").bitwiseAND(at("bit")) != 0))
              .select("u", at("s").alias("s"), F.col("u").bitwiseAND(at("keep")).alias("key"), (at("bit") == 0).alias("same")))
    table = (fingerprints.select(F.col("fp").alias("v"), F.explode(held).alias("p"))
             .select("v", at("s").alias("s"), F.col("v").bitwiseAND(at("keep")).alias("key")))
    near = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits
    # the exploded tables are many times larger than Spark estimates, so neither may be broadcast
    return probes.join(table.hint("merge"), ["s", "key"]).where((F.col("u") < F.col("v")) | ~F.col("same")).where(near).select("u", "v")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others, at ``max_bits`` or fewer differing bits.

    One row per row of ``documents`` (doc_id, text): row_key (of both columns), doc_id, fingerprint (16 hex digits),
    component_id (smallest doc_id of the group, null only if all are null) and component (the group's smallest
    fingerprint as a number, never null). Null and empty texts have fingerprint zero and link like any other;
    repeated rows fall into one group. Exact copies collapse to one fingerprint before any search.
    """
    rows = documents.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.col("text").alias("text"))
    prints = map_texts(rows, "text", Fingerprint(shingle_words), "fp long").checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    linked = components(close_pairs(nodes.select("fp"), max_bits))
    # joins on fingerprints and rows grow with the documents and stay off the driver
    placed = (nodes.join(linked, nodes.fp == linked.node, "left")
              .select("fp", "least", F.coalesce("component", "fp").alias("component")))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = placed.join(least.hint("merge"), "component").select(F.col("fp").alias("of"), "component", "component_id")
    return (prints.join(groups.hint("merge"), F.col("fp") == F.col("of"), "left")
            .select("row_key", "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id", "component"))


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the smallest doc_id (nulls last).

    All columns stay as they are. Of rows that are equal in doc_id and text, one stays.
    """
    groups = near_duplicates(documents, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key"))
    kept = groups.groupBy("component").agg(first.alias("first")).select(F.col("first.row_key").alias("kept_key"))
    rows = documents.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key"))
    return (rows.join(kept.hint("merge"), F.col("row_key") == F.col("kept_key"), "left_semi")
            .dropDuplicates(["row_key"]).select("row.*"))
