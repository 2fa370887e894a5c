"""A worker keeps the latest object only."""

from __future__ import annotations

from starwright.llm import worker_memory


def test_keeps_the_latest_object():
    first = worker_memory.kept("a", list)
    assert worker_memory.kept("a", list) is first
    worker_memory.kept("b", dict)
    assert worker_memory.kept("a", list) is not first
