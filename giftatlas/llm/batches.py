"""Helpers for running NumPy code over columns in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

Built = TypeVar("Built")

# Task memory usage depends on these limits (or the longest single text), not on Spark's Arrow batch size.
MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_ROWS = 4096


def slices(
    columns: Sequence[pa.Array], slice_bytes: int = MAX_BATCH_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield consecutive slices of text columns, about ``slice_bytes`` each. Nulls are replaced with empty strings."""
    columns = [pc.fill_null(column, "") for column in columns]
    end_offsets = np.cumsum(
        sum(pc.binary_length(column).to_numpy() for column in columns), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        stop = min(
            np.searchsorted(end_offsets, end_offsets[start] + slice_bytes, "right"),
            start + MAX_BATCH_ROWS,
        )
        yield [column[start:stop] for column in columns]
        start = stop
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def as_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(column)


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    *text_cols: Column | str,
    slice_bytes: int = MAX_BATCH_BYTES
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``text_cols``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in slices(batch.flatten(), slice_bytes):
                yield func(*columns)

    return arrow_udf(process_batches, return_type)(struct(*map(as_text, text_cols)))


def cache_per_worker(factory: Callable[[], Built]) -> Callable[[], Built]:
    """Return a getter that calls ``factory`` once per Python worker, rather than once per task, and caches the result.

    Workers retain broadcast values across tasks, so an empty broadcast list serves as the cache.
    """
    cache = SparkSession.active().sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into an Arrow list array with the given list ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a well-mixed bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
