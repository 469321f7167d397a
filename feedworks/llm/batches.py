"""Helpers that bound a Python task's memory use, regardless of Spark's Arrow batch size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Small enough that arrays with one element per character of a slice fit in the CPU cache.
SLICE_BYTES = 1 << 18
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at a few MB, unless a limit is already configured.

    By default a batch holds 10,000 texts, and both the JVM and Python keep copies of it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def split_ranges_by_size(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges that each fit in ``budget``, excluding their last item."""
    if len(sizes):
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        split_points = np.flatnonzero(np.diff(offsets // budget)) + 1
        yield from pairwise([0, *split_points.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices that each hold about ``budget`` bytes of ``column``."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            _estimate_byte_sizes(batch[column]), budget
        ):
            yield batch.slice(start, end - start)
        # Workers are reused, so Arrow would otherwise retain its peak memory into the next stage.
        pa.default_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[list[str]]:
    """Yield texts decoded by ``decode_texts``, in slices of about ``SLICE_BYTES``."""
    for start, end in split_ranges_by_size(_estimate_byte_sizes(texts), SLICE_BYTES):
        yield decode_texts(texts[start:end])


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode non-null texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return each value's byte length plus a fixed overhead, so empty values also fill a slice."""
    return pc.binary_length(values).to_numpy() + 16
