"""Caching and memory management across tasks in a Python worker.

Spark reuses its workers for every step of a job. A cache should live for all tasks of the step
that populates it, and then be evicted to free memory for the next step.
"""

import ctypes
from collections.abc import Callable, Hashable
from contextlib import suppress

import pyarrow as pa

_caches_by_step: dict[str, dict] = {}


def begin_step(step: str) -> None:
    """Set the step for the next task, evicting anything cached by a different step."""
    if step not in _caches_by_step:
        _caches_by_step.clear()
        _caches_by_step[step] = {}
        release_unused_memory()
        # Sharing one allocator lets NumPy reuse memory freed by Arrow, and vice versa.
        pa.set_memory_pool(pa.system_memory_pool())


def get_or_create_for_step[T](key: Hashable, factory: Callable[[], T]) -> T:
    """Return a value created once per worker and step. Outside a step, nothing is cached."""
    cache = next(iter(_caches_by_step.values()), {})
    if key not in cache:
        cache[key] = factory()
    return cache[key]


def release_unused_memory() -> None:
    """Release to the OS any freed memory that the allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
