"""Helpers for iterative fits: training sets for MLlib, and feature blocks for numpy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

#: Rows whose features are multiplied at once.
BLOCK_ROWS = 256
#: From this many vectors on, multiplying a block with zeros filled in is faster than going through its entries.
FILL_FROM = 24

# Rows per partition of a cached training set. Every optimiser iteration is
# one job over all partitions, so tiny partitions cost scheduling time while
# huge ones limit parallelism.
ROWS_PER_FIT_PARTITION = 50_000


def sized_for_fit(df: DataFrame, n_rows: int) -> DataFrame:
    """Spread a training set over partitions of about ROWS_PER_FIT_PARTITION
    rows and cache it for the iterations of a fit. The rows are still built in parallel."""
    return df.repartition(max(1, math.ceil(n_rows / ROWS_PER_FIT_PARTITION))).persist()


@dataclass
class Block:
    """Up to BLOCK_ROWS rows of one class. ``places`` are the features that occur in them, in
    order; entry i has ``values[i]`` in row ``row[i]`` for the feature ``places[column[i]]``.
    Only these entries are kept and cached, as most rows have few of all features. If every row has
    all of ``places``, the values alone tell where they belong, and ``entry_places`` is None."""

    group: int
    count: int
    places: np.ndarray
    entry_places: tuple[np.ndarray, np.ndarray] | None
    values: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), len(self.places)) if self.entry_places is None else self.entry_places[0]

    @property
    def column(self) -> np.ndarray:
        return np.tile(np.arange(len(self.places)), self.count) if self.entry_places is None else self.entry_places[1]

    @cached_property
    def filled(self) -> np.ndarray:
        """The rows with a column for each of ``places``."""
        if self.entry_places is None:
            return self.values.reshape(self.count, len(self.places))
        filled = np.zeros((self.count, len(self.places)))
        filled[self.row, self.column] = self.values
        return filled

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """The rows times ``vectors``, which have a row for each of ``places``."""
        if self.entry_places is None or vectors.shape[1] >= FILL_FROM:
            return self.filled @ vectors
        return np.column_stack([np.bincount(self.row, self.values * v[self.column], self.count) for v in vectors.T])

    def turned_times(self, vectors: np.ndarray) -> np.ndarray:
        """The transposed rows times ``vectors``, which have a row for each row of the block."""
        if self.entry_places is None or vectors.shape[1] >= FILL_FROM:
            return self.filled.T @ vectors
        return np.column_stack([np.bincount(self.column, self.values * v[self.row], len(self.places)) for v in vectors.T])


def feature_blocks(rows: DataFrame) -> RDD:
    """Cached blocks of ``rows`` (class int, at, value): the places and values of each row's features.
    A block's size depends on its own rows only, not on all features."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = np.asarray(batch["class"])
            order = np.argsort(group, kind="stable")
            batch, group = batch.take(pa.array(order)), group[order]
            for own in np.unique(group):
                start, end = np.searchsorted(group, own), np.searchsorted(group, own, "right")
                for i in range(start, end, BLOCK_ROWS):
                    some = batch.slice(i, min(BLOCK_ROWS, end - i))
                    places, column = np.unique(some["at"].flatten().to_numpy(zero_copy_only=False).astype(np.int64), return_inverse=True)
                    row = np.repeat(np.arange(some.num_rows), some["at"].value_lengths().to_numpy(zero_copy_only=False))
                    values = some["value"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    full = np.array_equal(column, np.tile(np.arange(len(places)), some.num_rows)) and np.array_equal(row, np.repeat(np.arange(some.num_rows), len(places)))
                    parts = [places.tobytes(), *(None if full else x.astype(np.int32).tobytes() for x in (row, column)), values.tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), pa.array([some.num_rows], pa.int32()), *(pa.array([x], pa.binary()) for x in parts)], ["class", "count", "places", "row", "column", "values"])

    def unpack(packed) -> Block:
        group, count, places, row, column, values = packed
        entry_places = None if row is None else (np.frombuffer(row, np.int32), np.frombuffer(column, np.int32))
        return Block(group, count, np.frombuffer(places, np.int64), entry_places, np.frombuffer(values, np.float64))

    packed = rows.select("class", "at", "value").mapInArrow(pack, "class int, count int, places binary, row binary, column binary, values binary")
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
