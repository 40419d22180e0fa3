"""Word-piece token counts by a longest-match automaton."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections import deque
from functools import lru_cache

from pyspark.sql import DataFrame

from mothcast.llm.texts import map_texts

#: Words, and marks between them, each taken as one word.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]")
#: Words whose counts a task remembers before it starts afresh, and bytes of the longest word that it remembers.
REMEMBERED, LONGEST = 500_000, 48


class Automaton:
    """Counts the pieces that greedy longest-match would cut a word into, reading each byte once.

    A trie over the vocabulary has, for each node, the number of pieces that can be cut off for good when no longer
    match is possible, and the node that stands for the rest. ``tail`` is the number of pieces of a node's own
    string. No piece is ever built. A byte that no piece starts with counts as one piece.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.next: list[dict[int, int]] = [{}]
        piece = [False]
        for token in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    piece.append(False)
                node = self.next[node][byte]
            piece[node] = True
        size = len(self.next)
        self.fail, self.popped, self.tail = array("i", [-1]) * size, array("i", [0]) * size, array("i", [0]) * size
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if piece[node]:
                    self.fail[node], self.popped[node] = 0, 1
                else:
                    self.fail[node], self.popped[node] = self._step(self.fail[parent], byte, self.popped[parent])
                self.tail[node] = self.popped[node] + self.tail[self.fail[node]]

    def _step(self, node: int, byte: int, count: int) -> tuple[int, int]:
        while byte not in self.next[node]:
            count += self.popped[node]
            node = self.fail[node]
        return self.next[node][byte], count

    def count(self, word: bytes) -> int:
        node = total = 0
        for byte in word:
            node, total = self._step(node, byte, total)
        return total + self.tail[node]


class _Counts(dict):
    """Piece counts by word; a missing word goes through the automaton. Long ones, such as lines without spaces, always do."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        n = self.automaton.count(b" " + word)
        if len(word) <= LONGEST:
            self[word] = n
        return n


@lru_cache(maxsize=1)
def _counts(encoded: bytes) -> _Counts:
    return _Counts(Automaton([base64.b64decode(line.split()[0]) for line in encoded.splitlines() if line.strip()]))


class TokenCount:
    """(words, tokens) of a text, for a vocabulary given as the content of a rank file."""

    def __init__(self, encoded: bytes):
        self.encoded = encoded

    def __call__(self, text: bytes) -> tuple[int, int]:
        counts = _counts(self.encoded)
        words = WORD.findall(text)
        total = sum(map(counts.__getitem__, words))
        if len(counts) > REMEMBERED:
            counts.clear()
        return len(words), total


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens (long) of every row of ``documents``; null and empty texts have 0 of both.

    ``vocabulary`` is a file with one base64-encoded piece per line, its rank after it, where pieces that start a
    word begin with a space. By default it is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names. The file
    is read once, by the session's own process, and sent to the tasks; its size is that of the vocabulary.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        encoded = file.read()
    return map_texts(documents.select("doc_id", "text"), "text", TokenCount(encoded), "n_words long, n_tokens long")
