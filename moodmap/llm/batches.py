"""Helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

#: Rows that a worker handles at once, and the bytes of text that end a slice early.
ROWS, BYTES = 1000, 1 << 20
#: Words whose results a worker remembers before it lets go of those not used since, and their longest length.
KNOWN_WORDS, KNOWN_LENGTH = 500_000, 100

#: Bytes that Spark hands to a worker at once, whatever the length of the rows.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by bytes too, unless it has a limit of its own.

    By default a batch holds thousands of rows, which for long texts takes gigabytes.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Parts of batches with few rows and, but for single long texts, little text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0)
        ends = np.cumsum(np.r_[0, sizes.to_numpy(zero_copy_only=False)])
        first = 0
        while first < len(batch):
            last = min(first + ROWS, len(batch), max(first + 1, int(np.searchsorted(ends, ends[first] + BYTES, "right")) - 1))
            yield batch.slice(first, last - first)
            first = last


def lists(values: np.ndarray, lengths: list[int] | np.ndarray) -> pa.ListArray:
    """An Arrow list column from the values of all rows and each row's length."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32)), pa.array(values))


def extended(schema: StructType, columns: str) -> StructType:
    """A schema with further columns, given as in ``name type, name type``."""
    return StructType(schema.fields + StructType.fromDDL(columns).fields)


class Known(dict):
    """Results by word: those of recent words, and of the ones before while they are still used."""

    def __init__(self, find) -> None:
        self.find, self.earlier = find, {}

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        if found is None:
            found = self.find(word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.earlier = dict(self)
                self.clear()
            self[word] = found
        return found
