"""Precompute a test module's Spark results in background threads.

Small jobs spend most of their time waiting, so they benefit from running concurrently.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def computed_ahead(work: Callable, keys: Iterable[Hashable]) -> Iterator[Callable]:
    """Submit ``work`` for each key and yield a function that waits for a given key's result."""
    pool = ThreadPoolExecutor(5)
    futures = {key: pool.submit(work, key) for key in keys}
    try:
        yield lambda key: futures[key].result()
    finally:
        pool.shutdown(cancel_futures=True)
