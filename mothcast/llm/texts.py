"""Helpers shared by the text operators: row keys, and per-text Python work in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java pattern of the white space that separates words.
BLANKS = "[ \\t-\\r]+"


def word_array(text: Column) -> Column:
    """The words of a text, runs without ASCII white space; empty for null."""
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANKS)).otherwise(F.array().cast("array<string>"))


def row_key(*columns: str) -> Column:
    """A 96-bit key of a row's ``columns`` that is never null.

    Tables may hold null or repeated ids, so operators that take a document apart and put it together again
    join on this key. Rows that are equal in ``columns`` share a key and get the same result.
    """
    return F.struct(F.xxhash64(*columns).alias("a"), F.hash(*reversed(columns)).alias("b"))


def map_texts(rows: DataFrame, column: str, describe: Callable[[bytes], tuple], schema: str) -> DataFrame:
    """Replace the text ``column`` by the columns of ``schema`` that ``describe`` returns for each text.

    ``describe`` gets the UTF-8 bytes of one text, empty for null. The other columns pass through unchanged.
    """
    kept = [f for f in rows.schema.fields if f.name != column]
    added = rows.sparkSession.createDataFrame([], schema).schema
    out = rows.select(*[f.name for f in kept]).schema
    for field in added.fields:
        out = out.add(field)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(out)
        types = [target.field(f.name).type for f in added.fields]
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
            found = zip(*[describe(text.as_py() or b"") for text in texts])
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
            arrays += [pa.array(values, type=t) for values, t in zip(found, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in out.fields])

    return rows.mapInArrow(run, out)
