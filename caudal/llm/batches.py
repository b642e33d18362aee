"""Arrow batches for tasks that work on many short texts and a few very long ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # text that is worked on at a time, or one longer document


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """``batches`` cut after about ``SLICE_BYTES`` of the texts or ids in ``column``, so that little is worked on at a time."""
    for batch in batches:
        values = batch.column(column)
        width, length = (4, pc.list_value_length) if pa.types.is_list(values.type) else (1, pc.binary_length)
        sizes = width * length(values).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
        for start, stop in zip(starts, starts[1:]):
            yield batch.slice(start, stop - start)


def arrow_batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, (list, np.ndarray)) else c for c in columns.values()], list(columns))
