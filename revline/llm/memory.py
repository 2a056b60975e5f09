"""Keep Python workers small between batches and tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system.

    Workers stay for later tasks. What they freed stays with them by default, and so adds to the memory of
    every later step.
    """
    pa.default_memory_pool().release_unused()
    # Only glibc has this function; elsewhere nothing needs it.
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; what was freed while one was worked on is given back after it."""
    for batch in batches:
        yield batch
        del batch
        give_back()
