"""Memory that Python workers keep between tasks."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa

from tillflow.llm.held import held, release_held


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_release_returns_freed_arrow_memory():
    release_held()
    start = resident_mb()
    table = held("texts", lambda: [pa.array([b"x" * 1000] * 1000) for _ in range(200)])
    assert resident_mb() > start + 150
    del table
    release_held()
    assert resident_mb() < start + 50
