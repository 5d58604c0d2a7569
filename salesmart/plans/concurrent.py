"""Submitting independent Spark jobs together.

Writes of independent tables are separate Spark jobs; submitted from separate driver
threads they run side by side and share the cluster, instead of each waiting for
the previous one's last task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(*steps: Callable[[], object]) -> list[object]:
    """Run each step in its own thread; return their results in order.

    The first failure is raised after every step has finished, so no step is left
    running in the background.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
