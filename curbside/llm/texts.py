"""Cutting long texts into parts that can be worked on apart, and giving memory back between them."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterator

import pyarrow as pa

SPACE = re.compile(r"[ \t-\r]+")


def parts(text: str, size: int) -> Iterator[str]:
    """Parts of at least ``size`` characters, cut at white space; a text without any stays whole."""
    start = 0
    while space := SPACE.search(text, start + size):
        yield text[start : space.start()]
        start = space.end()
    yield text[start:]


def return_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps its Python workers for later tasks, and allocators keep what was
    freed, so without this an executor pays for the largest batch of every worker.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def returning_memory(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``work`` on one group of rows, after which its freed memory goes back to the system."""

    def run(table: pa.Table) -> pa.Table:
        out = work(table)
        return_memory()
        return out

    return run
