"""Submitting independent Spark jobs side by side from the driver.

Dimension loads share no data, so their jobs can run at the same time: the
scheduler interleaves their tasks and small loads stop waiting on each other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(steps: Mapping[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run every step in its own driver thread; return results by name.

    The first failure is raised after all steps have finished, so no step is
    left writing in the background.
    """
    if len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
