"""Connected components of a graph too large for one machine.

Union-find first shrinks the links inside each partition to stars, and then those of as few
partitions as the links fill. If that is more than one, rounds of the large-star and small-star steps (Kiveris et al., 2014) then join the stars across
partitions. A node with very many links is spread over tasks by skewed-join handling,
and each round is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import WorkTables

_LINKS = "a long, b long"
#: Links that a task joins in its memory.
PER_TASK = 500_000


def _stars(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Replace links by links from each node to the smallest node it is joined with here."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    def emit() -> pa.RecordBatch:
        found = [(x, r) for x in parent if (r := root(x)) != x]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) > most:
            yield emit()
            parent.clear()
    yield emit()


def _is_settled(links: DataFrame) -> bool:
    """Whether every node links to one smaller node that links no further."""
    centres = links.select(F.col("b").alias("a")).distinct()
    onward = links.join(centres, "a", "left_semi").limit(1)
    double = links.groupBy("a").count().where("count > 1").select("a").limit(1)
    return onward.select("a").union(double).isEmpty()


def components(links: DataFrame, work: WorkTables) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two long columns without NULLs. Repeated links, links in both directions
    and links of a node with itself are fine. Nodes without links to others are left out.
    """
    stars = work.write(links.toDF("a", "b").where("a <> b").mapInArrow(_stars, _LINKS))
    while True:
        tasks = max(1, -(-stars.count() // PER_TASK))
        fewer = work.write(stars.coalesce(tasks).mapInArrow(_stars, _LINKS))
        work.drop(stars)
        stars = fewer
        # One task gives every node a single link, to the smallest node of its component.
        if tasks == 1 or _is_settled(stars):
            break
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        large = work.write(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        closer = work.write(small.mapInArrow(_stars, _LINKS).distinct())
        work.drop(stars, large)
        stars = closer
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
