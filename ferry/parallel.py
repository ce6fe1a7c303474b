"""Submitting independent Spark jobs together from driver threads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


def run_parallel(fn, items, workers: int = 8):
    """Run ``fn`` over ``items`` from driver threads so Spark schedules the jobs together.

    Results keep the order of ``items``. Each call only submits Spark jobs;
    the work itself runs on the executors.
    """
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))
