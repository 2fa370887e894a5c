"""What a Python worker keeps between tasks: one object, the latest.

Spark reuses its Python workers, so word memories of a finished step would stay
in them while other steps need the room.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_kept: dict[Hashable, object] = {}


def release() -> None:
    """Forget what an earlier step kept."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """The object kept under ``key``; else a new one, which takes the place of any other."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]
