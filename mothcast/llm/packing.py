"""Packing of tokenised documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens of a sequence.
CAPACITY = 1024
#: Id that ends each document.
END = 0
#: Bytes of text that are packed together. A group's ids take about twice as much memory.
GROUP_BYTES = 2_000_000
#: Bytes that the remembered ids of words may take in a Python worker, and about what an entry takes beside its text.
REMEMBERED_BYTES, ENTRY_BYTES = 200_000_000, 200
#: Characters of a long text that are encoded at a time.
STRETCH = 1_000_000

# How a byte-level tokenizer splits a text before it looks for pieces. The second pattern does the same, faster, for texts
# without characters above U+024F, whose letters, numbers and white space it lists.
WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_L, _N, _S = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
LATIN_WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
BEYOND_LATIN = re.compile("[^\x00-\u024f]")
# The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: b for b in _SHOWN} | {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}
#: Between two words joined by one space, no piece crosses the start of the space.
BREAK = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers, remembering those of words."""

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        # the model alone takes words; names of special tokens inside a text are ordinary text to it
        self.model = Tokenizer.from_str(definition.decode()).model
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, text: str) -> bytes:
        start, parts = 0, []
        while start < len(text):
            cut = BREAK.search(text, start + STRETCH) if len(text) > start + STRETCH else None
            end = cut.start() if cut else len(text)
            parts.append(self._encode(text[start:end] if start or cut else text))
            start = end
        return b"".join(parts)

    def _encode(self, text: str) -> bytes:
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        words = (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)
        for word in set(words).difference(self.known):
            pieces = self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))
            self.known[word] = b"".join([piece.id.to_bytes(4, "little") for piece in pieces])
            self.held += ENTRY_BYTES + 5 * len(word)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> Encoder:
    return Encoder(definition)


def tokenised_pieces(documents: DataFrame, definition: bytes, capacity: int, end: int) -> DataFrame:
    """Documents as ids, cut into pieces of ``capacity`` ids and a rest: doc_id, start, ids and doc_tokens."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step, last = _encoder(definition), 4 * capacity, np.array([end], "<u4").tobytes()
        for batch in batches:
            for row in range(batch.num_rows):
                ids = encoder.encode(batch.column(1)[row].as_py() or "") + last
                starts = range(0, len(ids), step)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[row].as_py()] * len(starts), batch.schema.field(0).type),
                     pa.array([s // 4 for s in starts], pa.int64()), pa.array([ids[s:s + step] for s in starts], pa.binary()),
                     pa.array([len(ids) // 4] * len(starts), pa.int64())], names=["doc_id", "start", "ids", "doc_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, start long, ids binary, doc_tokens long")


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin of each length, and its offset there: the first bin with enough room takes it.

    A tournament tree holds the most room of any bin below each of its nodes, so a bin is found in as many steps as the
    tree has levels.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """The pieces of all rows of ``documents`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    doc_id, start (tokens of the document before the piece), length, ids (little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset in the sequence. Every document, null and empty ones included, ends with the id ``end``. Only
    documents longer than a sequence are cut. Pieces are packed longest first, each into the first sequence with room
    for it, within random groups of documents of about GROUP_BYTES of text. Repeated rows are packed like any others.

    ``tokenizer`` is a file of the tokenizers library, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        definition = file.read()
    size = documents.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    # the partition keeps rows with one doc_id, however many, from meeting in one group
    group = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.lit(size // GROUP_BYTES + 1))
    pieces = tokenised_pieces(documents, definition, capacity, end).withColumn("group", group)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def pack(table: pa.Table) -> pa.Table:
        import pyarrow.compute as pc

        table = table.append_column("length", pc.cast(pc.divide(pc.binary_length(table["ids"]), 4), pa.int64()))
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        table = table.append_column("sequence_id", pa.array(np.array(bins, np.int64) + (table["group"][0].as_py() << 32)))
        return table.append_column("offset", pa.array(offsets, pa.int64())).select(
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return pieces.groupBy("group").applyInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
