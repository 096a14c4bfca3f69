"""Feature binning for tree training: one byte per feature value, packed into blocks of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.models.regressors import LABEL
from shelfcast.schemas import SALE_KEY

# Bins per feature, matching MLlib's default maxBins.
BINS = 32
BLOCK_ROWS, TASK_ROWS = 50_000, 4_000_000
# Truncate values to about four significant digits, so the number of distinct values is bounded at any row count.
_LEADING_BITS = -1 << 39


class Block(NamedTuple):
    """A block of rows: bin indexes per feature, training targets and key hashes."""

    bins: np.ndarray
    targets: np.ndarray
    hashes: np.ndarray | None = None


class BinnedRows(NamedTuple):
    """The binned training set and, for each feature, the upper edge of every bin except the last."""

    blocks: RDD[Block]
    edges: list[np.ndarray]


@contextmanager
def binned(
    encoded: DataFrame, inputs: Sequence[str], row_count: int
) -> Iterator[BinnedRows]:
    """Bin the rows and persist them on the executors, partitioned evenly across cores. Scans ``encoded`` twice."""
    feature_cols = [F.col(name).cast("double") for name in inputs]
    edges = _bin_edges(encoded.select(*feature_cols))

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for targets, hashes, *columns in _batches_to_blocks(batches):
            bins = to_bins(edges, columns)
            yield pa.record_batch(
                [[array.tobytes()] for array in (bins, targets, hashes)],
                names=Block._fields,
            )

    def deserialize_block(row: Row) -> Block:
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(edges), -1)
        return Block(
            bins, np.frombuffer(row.targets), np.frombuffer(row.hashes, np.uint32)
        )

    num_cores = encoded.sparkSession.sparkContext.defaultParallelism
    blocks = (
        encoded.select(
            F.col(LABEL).cast("double"),
            F.hash(*SALE_KEY).alias("key_hash"),
            *feature_cols,
        )
        .mapInArrow(serialize_blocks, "bins binary, targets binary, hashes binary")
        .repartition(num_cores * math.ceil(row_count / (num_cores * TASK_ROWS)))
        .rdd.map(deserialize_block)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        yield BinnedRows(blocks, edges)
    finally:
        blocks.unpersist()


def to_bins(edges: Sequence[np.ndarray], columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of every value, per feature. Upper bin edges are inclusive."""
    masks = (
        column > bounds[:, None] for bounds, column in zip(edges, columns, strict=True)
    )
    return np.stack([is_above.sum(axis=0, dtype=np.uint8) for is_above in masks])


def _batches_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    batches = iter(batches)
    for first_batch in batches:
        buffer, row_count = [first_batch], len(first_batch)
        while row_count < BLOCK_ROWS and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            row_count += len(batch)
        yield [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]


def _bin_edges(features: DataFrame) -> list[np.ndarray]:
    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _batches_to_blocks(batches):
            for position, column in enumerate(columns):
                values, counts = np.unique(
                    (column.view(np.int64) & _LEADING_BITS).view(np.float64),
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "position": np.full(len(values), position),
                        "value": values,
                        "rows": counts,
                    }
                )

    partial_counts = features.mapInArrow(
        count_values, "position long, value double, rows long"
    )
    totals = (
        partial_counts.groupBy("position", "value")
        .sum("rows")
        .toArrow()
        .sort_by("value")
    )
    positions, values, counts = (column.to_numpy() for column in totals.columns)
    return [
        _quantile_edges(values[positions == i], counts[positions == i])
        for i in range(len(features.columns))
    ]


def _quantile_edges(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, chosen from the midpoints between sorted values."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(midpoints) < BINS:
        return midpoints
    steps = np.arange(1, BINS)
    nearest = np.searchsorted(
        (np.cumsum(counts) - counts / 2)[1:], steps * counts.sum() / BINS, side="right"
    )
    # When a frequent value spans several quantiles, shift the duplicate edges to the following values.
    edge_indexes = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indexes[edge_indexes < len(midpoints)]]
