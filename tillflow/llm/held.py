"""One table that a Python worker keeps from task to task.

Spark reuses its workers, so a table that takes long to build serves all tasks of a stage.  It
stays until another one is held or until a task of a later job needs the memory.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")

_HELD: dict[Hashable, object] = {}


def held(key: Hashable, make: Callable[[], T]) -> T:
    """The table under ``key``, made if the worker has none or another one."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def give_back() -> None:
    """Return the memory of freed Arrow data to the system.  A worker lives on between tasks and
    would keep as much as its largest batches took."""
    pa.default_memory_pool().release_unused()


def release_held() -> None:
    """Let the worker's table go, and what earlier tasks have freed."""
    _HELD.clear()
    give_back()
