"""Memory management for Python workers, which are reused across tasks and share executor memory with the JVM."""

import gc
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy each retain freed memory that the other cannot reuse."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def settle_worker() -> None:
    """Exclude loaded modules from the garbage collection that Spark triggers after every task. Runs once per worker."""
    gc.collect()
    gc.freeze()


def with_memory_release(task: ArrowTask) -> ArrowTask:
    """Wrap a ``mapInArrow`` function so that the worker releases unused memory when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper
