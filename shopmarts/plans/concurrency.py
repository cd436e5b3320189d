"""Submitting independent Spark jobs at the same time.

Copies of five tables, or four marts built from shared checkpoints, do not
depend on each other.  Submitting them from several driver threads lets
the scheduler run their stages side by side, so small tables do not leave
most of the cluster idle while they run one after another.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterable, TypeVar

T = TypeVar("T")

DEFAULT_WORKERS = 4


def run_all(tasks: Iterable[Callable[[], T]], workers: int = DEFAULT_WORKERS) -> list[T]:
    """Run the callables concurrently; results in task order.  The first
    failure is raised once every task has finished."""
    tasks = list(tasks)
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
