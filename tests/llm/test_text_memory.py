"""Memory that Python workers keep after going through a text column."""

from __future__ import annotations

import sys
from pathlib import Path

import pyarrow as pa
import pytest

from chatpulse.llm import text


def resident_mb() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20


@pytest.mark.skipif(not sys.platform.startswith("linux") or text._trim is None, reason="reads Linux memory figures of glibc")
def test_freed_memory_goes_back_to_the_system():
    blocks = [b"x" * 100_000 for _ in range(2000)]
    last = b"y" * 100_000  # keeps the heap from shrinking by itself
    full = resident_mb()
    del blocks
    assert [(first, end) for first, end, _, _ in text.pieces(pa.array(["a", None, "b"]))] == [(0, 3)]
    assert full - resident_mb() > 100 and last
