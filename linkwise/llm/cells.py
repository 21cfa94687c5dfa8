"""A bit for each of many cells of hashes: were hashes of that cell met often enough?

The table has a fixed size, so every task can hold it.  Hashes that share a cell
can only make it say yes, so it rules hashes out and never in.  On inputs so
large that most bits are set it rules out less, and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

CELL_BITS = 27
#: The table is made in ranges of this many cells.
RANGE_BITS = 20


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the cell of each hash is set."""
    cell = cells(hashes)
    return (table[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)


def met(rows: DataFrame, cells_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], times: int) -> np.ndarray:
    """Table of the cells that ``cells_of`` yields at least ``times`` times over all ``rows``: 16 MB, whatever the input."""
    ranges, inside = 1 << CELL_BITS - RANGE_BITS, 1 << RANGE_BITS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in cells_of(batches):
            once, n = np.unique(found, return_counts=True)
            found = np.repeat(once, np.minimum(n, times))
            borders = np.searchsorted(found, np.arange(ranges + 1) * inside)
            parts = [(found[a:b] % inside).astype(np.uint32).tobytes() for a, b in zip(borders, borders[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array(parts, pa.binary())], names=["range", "cells"])

    def count(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(inside, np.uint8)
        for row in parts["cells"]:
            once, n = np.unique(np.frombuffer(row, np.uint32), return_counts=True)
            total[once] = np.minimum(total[once] + n, times)
        return pd.DataFrame({"range": parts["range"].iloc[:1], "cells": [np.packbits(total >= times).tobytes()]})

    return _table(rows.mapInArrow(gather, "range int, cells binary").groupBy("range").applyInPandas(count, "range int, cells binary"))


def met_twice(rows: DataFrame, hashes_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """Table of the cells of those hashes that ``hashes_of`` yields more than once over all ``rows``.

    Unlike in ``met``, two different hashes of one cell do not count as one
    that is met twice.  They are told apart by 32 bits beside their range, so
    the table fills with the hashes that are shared, however many are not.
    """
    range_bits = CELL_BITS - RANGE_BITS
    ranges, inside = 1 << range_bits, 1 << RANGE_BITS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in hashes_of(batches):
            found = np.sort(hashes >> np.uint64(32 - range_bits))
            borders = np.searchsorted(found, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
            parts = [found[a:b].astype(np.uint32).tobytes() for a, b in zip(borders, borders[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array(parts, pa.binary())], names=["range", "hashes"])

    def count(parts: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(np.frombuffer(b"".join(parts["hashes"]), np.uint32))
        twice = np.zeros(inside, bool)
        twice[found[1:][found[1:] == found[:-1]] >> np.uint32(32 - RANGE_BITS)] = True
        return pd.DataFrame({"range": parts["range"].iloc[:1], "cells": [np.packbits(twice).tobytes()]})

    return _table(rows.mapInArrow(gather, "range int, hashes binary").groupBy("range").applyInPandas(count, "range int, cells binary"))


def _table(parts: DataFrame) -> np.ndarray:
    table = np.zeros((1 << CELL_BITS - RANGE_BITS, (1 << RANGE_BITS) // 8), np.uint8)
    for row in parts.collect():
        table[row["range"]] = np.frombuffer(row["cells"], np.uint8)
    return table.reshape(-1)
