"""Release unused memory in Python workers.

Workers are reused across tasks, and Arrow and NumPy each have an allocator that retains freed
memory. Without trimming, a worker would hold the sum of both allocators' peak usage.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the operating system before and after the wrapped code."""
    _trim_heap()
    yield
    _trim_heap()


def _trim_heap() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
