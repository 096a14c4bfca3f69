"""Helpers for applying vectorized functions to a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.frames import unique_column_name

CHUNK_SIZE = 1 << 20
ROW_OVERHEAD = 512
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_SIZE

Built = TypeVar("Built")
BatchFunction = Callable[[pa.Array], Sequence]


def with_computed_columns(
    df: DataFrame, column: Column, schema_ddl: str, init_fn: Callable[[], BatchFunction]
) -> DataFrame:
    """Add or replace the columns declared in ``schema_ddl``, computing them from one column with an Arrow UDF.

    Each task calls ``init_fn`` once to get a function that maps a chunk of values to one
    sequence per output field. Only ``column`` is sent from the JVM to Python.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = init_fn()
        for batch in batches:
            for chunk_slice in chunk_slices(batch):
                results = zip(batch_fn(batch[chunk_slice]), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in every filter on its result.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = f"{unique_column_name(df)}annotations"
    annotated_df = df.withColumn(result_col, batch_udf(column))
    return annotated_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already configures a limit.

    By default a batch of documents takes tens of megabytes, with several copies in both the JVM and Python.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Memoize ``factory`` per Python worker, so successive tasks reuse the same instance and its caches."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def chunk_slices(values: pa.Array) -> list[slice]:
    """Slice a string, binary or list array into chunks of about ``CHUNK_SIZE`` elements, never splitting a value."""
    length_fn = (
        pc.list_value_length
        if isinstance(values, (pa.ListArray, pa.LargeListArray))
        else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // CHUNK_SIZE).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(values)])
    ]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On integers this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
