"""Fill-in-the-middle training texts: documents with their middle moved to the end."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of documents that are transformed, and of these the percentage with the suffix first.
RATE, SUFFIX_FIRST = 50, 80
#: Bytes by which a fitted line may miss a boundary; residuals then fit into one byte each.
ERROR = 100


def token_boundaries(text: bytes) -> np.ndarray:
    """Byte offsets of the cuts between a text's tokens, from 0 to its length.

    A token is a word with the ASCII white space before it; white space at the end of a text is a token of its own.
    """
    codes = np.frombuffer(text, np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1
    return np.concatenate([[0], ends, [len(codes)] if len(codes) and blank[-1] else []]).astype(np.int64)


class RankIndex:
    """Offset of the k-th boundary from a piecewise-linear model of all boundaries and their stored residuals.

    Segments are grown greedily: from its first boundary on, a segment takes in boundaries as long as one slope stays
    within ``error`` of all of them.
    """

    def __init__(self, offsets: np.ndarray, error: int = ERROR):
        self.first, self.slope, start = [], [], 0
        while start < len(offsets):
            end, slope = self._grow(offsets, start, error)
            self.first.append(start)
            self.slope.append(slope)
            start = end
        self.base = offsets[self.first]
        ranks = np.arange(len(offsets))
        segment = np.repeat(np.arange(len(self.first)), np.diff([*self.first, len(offsets)]))
        line = self.base[segment] + np.rint(np.take(self.slope, segment) * (ranks - np.take(self.first, segment)))
        self.residual = (offsets - line).astype(np.int8)

    @staticmethod
    def _grow(offsets: np.ndarray, start: int, error: int) -> tuple[int, float]:
        """End of the longest segment from ``start`` on, and its slope."""
        low, high, end, step = -np.inf, np.inf, start + 1, 512
        while end < len(offsets):
            rise = offsets[end:end + step] - offsets[start]
            run = np.arange(end - start, end - start + len(rise))
            lows = np.maximum.accumulate(np.maximum((rise - error) / run, low))
            highs = np.minimum.accumulate(np.minimum((rise + error) / run, high))
            fits = int(np.searchsorted(lows > highs, True))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if fits < len(rise):
                break
            step *= 2
        return end, float((low + high) / 2) if end > start + 1 else 0.0

    def offset(self, rank: int) -> int:
        k = int(np.searchsorted(self.first, rank, "right")) - 1
        return int(self.base[k] + np.rint(self.slope[k] * (rank - self.first[k])) + self.residual[rank])


def _characters(text: bytes) -> int:
    return len(text.decode("utf-8", "replace"))


def rearrange(text: bytes, key: str, rate: int, suffix_first: int) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of a text; ``key`` decides the draws."""
    offsets = token_boundaries(text)
    n = len(offsets) - 1
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = RankIndex(offsets)
    low, high = (index.offset(rank) for rank in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return n, form, _characters(prefix), _characters(middle), output


def fill_in_middle(documents: DataFrame, rate: int = RATE, suffix_first: int = SUFFIX_FIRST, seed: int = 42) -> DataFrame:
    """doc_id, n (tokens), form, prefix_chars, middle_chars and output (text) of every row of ``documents`` (doc_id, text).

    ``rate`` percent of the documents are cut in two places between tokens. Of these, ``suffix_first`` percent get the
    form spm (suffix, prefix, middle), the others psm. The rest stay plain, as do null and empty texts (output is then
    empty) and texts that contain a mark; they have no prefix_chars and middle_chars. Draws hang on ``seed`` and doc_id
    alone: rows with the same id are cut at the same draws, and a null id counts as an empty one.
    """
    schema = "doc_id {}, n long, form string, prefix_chars long, middle_chars long, output string".format(
        documents.schema["doc_id"].dataType.simpleString())
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, texts = batch.column(0), batch.column(1).cast(pa.binary())
            made = [rearrange(text.as_py() or b"", f"{seed}:{'' if i is None else i}", rate, suffix_first)
                    for i, text in zip(ids.to_pylist(), texts)]
            columns = [pa.array(values, type=t) for values, t in zip(zip(*made), types)]
            yield pa.RecordBatch.from_arrays([ids, *columns[:-1], columns[-1].cast(pa.string())],
                                             names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    part = F.split(output, "<[PSM]>")
    piece = lambda i: F.get(part, F.lit(i))
    return (F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
            .when(form == "spm", F.concat(piece(2), piece(3), piece(1))).otherwise(output))
