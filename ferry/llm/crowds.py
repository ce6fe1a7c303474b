"""Joins groups of similar rows, also where very many rows are alike.

In a crowd of near copies, a row's nearest neighbours in an order may all differ too much from
it, while others that it resembles lie out of reach. Comparing all pairs is no way out. So the
crowd is sorted again and again by other draws, and only rows of different groups meet. Groups
grow with every turn, and the search ends when a turn finds nothing more to join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import components
from ferry.llm.neighbours import ROWS, Compare, neighbour_pairs
from ferry.llm.storage import WorkTables

#: How many partners a row tries in each order of the first turn, when most are still apart.
FEW = 2

Plant = Callable[[int], Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]


def closest(pairs: DataFrame) -> DataFrame:
    """The pairs that are among the most alike of either side; one link joins two groups as well as many."""
    both = pairs.select("a", "b", "unlike", F.explode(F.array("a", "b")).alias("node"))
    ranked = both.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("unlike", "a", "b"))), 1, 3).alias("pairs"))
    return ranked.select(F.explode("pairs").alias("pair")).select("pair.a", "pair.b").distinct()


def join_groups(
    links: DataFrame, rows: DataFrame, plant: Plant, depth: int, compare: Compare, verify: Callable[[DataFrame], DataFrame], work: WorkTables, reach: int = 48
) -> DataFrame:
    """Links that give the groups of ``links`` (``a``, ``b``) and of all that can be found between them.

    ``rows`` has a column ``node`` and what ``plant`` needs to give each row's keys and sketch in
    the orders of a turn; see ``neighbour_pairs`` for these, ``depth``, ``compare`` and ``reach``.
    ``verify`` keeps the true links of some pairs. All rows are searched in the first turn, and
    later only those in places too crowded to look at every neighbour.

    One link joins two groups as well as many, so in the first turn a row tries only its most alike
    partners. The others wait. Most are in its own group by the next turn, which tries them all.
    """
    searched, joined = rows, links
    for turn in count(1):
        groups = components(joined, work)
        # The row with the most links is often the one that a group's others were copied from.
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
        hubs = groups.join(degrees, "node").groupBy("component").agg(F.max_by("node", F.struct("n", "node")).alias("hub"))
        placed = work.write(groups.join(hubs, "component").select("node", F.col("component").alias("grp"), "hub"))
        grouped = searched.join(placed.drop("hub"), "node", "left").withColumn("grp", F.coalesce("grp", "node"))
        between, again = neighbour_pairs(grouped.mapInArrow(plant(turn), ROWS), work, reach, depth, compare, FEW if turn == 1 else reach)
        a, b = (placed.select(F.col("node").alias(x), F.col("hub").alias(f"hub_{x}")) for x in "ab")
        met = F.expr("inline(array(struct(a, hub_b AS b), struct(b AS a, hub_a AS b)))")
        central = between.join(a, "a", "left").join(b, "b", "left").select(met).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        tried = work.write(between.select("a", "b").union(central).distinct())
        found = verify(tried)
        work.drop(placed, tried)
        # Groups that are known already need no links of their own.
        links, joined = links.union(found), groups.union(found)
        if turn > 1 and found.isEmpty():
            return joined
        searched = rows.join(again.withColumnRenamed("a", "node"), "node", "left_semi")
