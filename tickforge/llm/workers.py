"""Memory of Python workers, which Spark keeps and uses again for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def released(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same function for ``mapInArrow``, giving memory it has freed back to the system when a task ends."""

    @wraps(run)
    def running(batches: Iterator) -> Iterator:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
                trim(0)

    return running


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that few texts at a time exist as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
