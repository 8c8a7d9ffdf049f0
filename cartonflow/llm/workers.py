"""Memory of the Python workers that run the operators' Arrow functions."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

ArrowStep = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(step: ArrowStep) -> ArrowStep:
    """Release memory after each task of ``step``.

    Spark keeps a worker for later tasks, and while it waits, what it holds
    counts against its executor.
    """

    @functools.wraps(step)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run
