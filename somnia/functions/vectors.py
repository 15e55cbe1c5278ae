"""Vectors written as comma-joined numbers, parsed in Arrow batches.

The text of a spectrum is long, so it is parsed once, where Catalyst cannot repeat it:
a filter on the parsed values stays above the parse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?|nan)$"


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that what a task computes from them at a time stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.take(pa.array(np.arange(start, min(start + rows, batch.num_rows))))


def number_lists(texts: pa.Array) -> pa.ListArray:
    """A list of doubles for each text; parts that are no numbers become null, and so does a null text."""
    lists = pc.split_pattern(texts, ",")
    parts = lists.values
    try:
        numbers = parts.cast(pa.float64())
    except pa.ArrowInvalid:
        parts = pc.utf8_trim_whitespace(parts)
        numbers = pc.if_else(pc.match_substring_regex(parts, NUMBER), parts, None).cast(pa.float64())
    return pa.ListArray.from_arrays(lists.offsets, numbers, mask=texts.is_null())


def with_vectors(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the texts in ``columns`` replaced by their ``array<double>``."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            yield pa.RecordBatch.from_arrays([number_lists(c) if n in columns else c for n, c in zip(batch.schema.names, batch.columns)],
                                             names=batch.schema.names)

    return rows.mapInArrow(parse, T.StructType([
        T.StructField(f.name, T.ArrayType(T.DoubleType()) if f.name in columns else f.dataType) for f in rows.schema.fields]))
