"""Mix the documents of several sources towards target weights.

Each source's documents are dealt into blocks by a keyed permutation. A source's target
is a number of full passes over its blocks and a rest, which the first blocks of its order
fill; only the last of them is cut, between documents. A splitting tree then halves the
output shards again and again and draws how many blocks of each source go to either side
from the multivariate hypergeometric distribution, so every shard is a fair sample while
the quotas stay exact. Blocks go to shards in permuted order, and a shard is shuffled by itself.

Only one row for each block and source reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import WorkTables

WORD = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 3
_SOURCE = "mix_source"


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Share the sum of all sizes by weight, with no share above ``most`` times its own size.

    What goes beyond a limit is shared again by weight among the sources below theirs.
    """
    found, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        for i in over or free:
            found[i] = float(most * sizes[i]) if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(found[i] for i in over)
        free -= over
    return found


def split_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source each shard gets; columns sum to ``blocks``."""
    quotas = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(held: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            quotas[first] = held
            return
        middle = (first + last) // 2
        draws = np.random.default_rng([seed, first, last])
        share = int(held.sum()) * (middle - first) // (last - first)
        left = draws.multivariate_hypergeometric(held, share, method="marginals")
        split(left, first, middle)
        split(held - left, middle, last)

    split(np.asarray(blocks, dtype=np.int64), 0, shards)
    return quotas


@dataclass
class Mix:
    """The plan of a mix, and the columns that apply it to a document."""

    blocks: DataFrame
    place: Column
    order: Column


def plan_mix(documents: DataFrame, id_column: str, text_column: str, source_column: str, weights: tuple[float, ...], shards: int, most_blocks: int, seed: int) -> Mix:
    spark = documents.sparkSession
    work = WorkTables(spark, "mix")
    order = F.xxhash64(documents[id_column].cast("string"), F.lit(seed))
    sized = work.write(documents.select(documents[source_column].alias("source"), order.alias("order"), size_in_words(documents[text_column]).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy(F.asc_nulls_last("source")).collect()
    wanted = targets([s["size"] for s in sources], [weights[i % len(weights)] for i in range(len(sources))])
    rows = sum(s["rows"] for s in sources)
    schema = "source string, n_blocks int, source_size long, target double"
    # As many blocks for each source as its share of the rows asks for, at least one.
    dealt = [(s["source"], 1 + most_blocks * s["rows"] // (rows + 1), s["size"], t) for s, t in zip(sources, wanted)]
    of_source = F.broadcast(spark.createDataFrame(dealt, schema))
    block = F.pmod(F.shiftright("order", 20), F.col("n_blocks")).cast("int")
    held = sized.join(of_source, sized["source"].eqNullSafe(of_source["source"])).select(sized["source"], "order", "size", block.alias("block"))
    sizes = {(r["source"], r["block"]): r["size"] for r in held.groupBy("source", "block").agg(F.sum("size").alias("size")).collect()}

    passes, cut = {}, []
    for source, n_blocks, size, target in dealt:
        full = min(int(target // size), MOST_PASSES) if size else 0
        rest = target - full * size if full < MOST_PASSES else 0.0
        for b in range(n_blocks):
            part = sizes.get((source, b), 0)
            passes[source, b] = full + (0 < part <= rest)
            if 0 < rest < part:
                cut.append((source, b, rest))
            rest = max(0.0, rest - part)
    # In the block where a source's rest ends, documents count up to the nearest one.
    ends = F.broadcast(spark.createDataFrame(cut, "source string, block int, rest double"))
    partial = held.join(ends, held["source"].eqNullSafe(ends["source"]) & (held["block"] == ends["block"])).select(held["source"], held["block"], "order", "size", "rest")
    upto = F.expr("sum(size) OVER (PARTITION BY source, block ORDER BY order RANGE UNBOUNDED PRECEDING)")
    last = partial.withColumn("upto", upto).where("upto - size / 2 <= rest").groupBy("source", "block").agg(F.max("order").alias("last"))
    lasts = {(r["source"], r["block"]): r["last"] for r in last.collect()}

    names = [source for source, *_ in dealt]
    draws = {s: [(b, turn) for turn in range(MOST_PASSES) for b in range(n) if turn < passes[s, b] + ((s, b) in lasts)] for s, n, *_ in dealt}
    quotas = split_quotas(np.array([len(draws[s]) for s in names]), shards, seed)
    shard_of = {}
    for i, source in enumerate(names):
        mixed = np.random.default_rng([seed, i]).permutation(len(draws[source]))
        for at, shard in zip(mixed, np.repeat(np.arange(shards), quotas[:, i])):
            shard_of[source, *draws[source][at]] = int(shard)
    table = [
        (s, n, size, target, b, passes[s, b], lasts.get((s, b)), [shard_of[s, b, t] for t in range(MOST_PASSES) if (s, b, t) in shard_of])
        for s, n, size, target in dealt for b in range(n)
    ]
    blocks = spark.createDataFrame(table, f"{_SOURCE} string, n_blocks int, source_size long, target double, block int, passes int, last long, shards array<int>")
    n_blocks = F.create_map(*(x for s, n, *_ in dealt if s is not None for x in (F.lit(s), F.lit(n)))) if any(s is not None for s in names) else None
    of_null = next((n for s, n, *_ in dealt if s is None), 1)
    source = documents[source_column]
    count = F.lit(of_null) if n_blocks is None else F.when(source.isNull(), of_null).otherwise(F.try_element_at(n_blocks, source))
    return Mix(blocks, F.pmod(F.shiftright(order, 20), count).cast("int"), order)


def _dealt(documents: DataFrame, mix: Mix, source_column: str) -> DataFrame:
    """Documents with their block's plan and ``copies``, the times the mix takes them."""
    blocks = F.broadcast(mix.blocks)
    placed = documents.join(blocks, documents[source_column].eqNullSafe(blocks[_SOURCE]) & (mix.place == blocks["block"]))
    return placed.withColumn("copies", F.col("passes") + F.coalesce(mix.order <= F.col("last"), F.lit(False)).cast("int"))


def mix_report(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), shards: int = 64, most_blocks: int = 4096, seed: int = 17,
) -> DataFrame:
    """What the mix takes of each document: its size, its source's size and target, and ``taken``.

    Sources sort by code point, NULL last, and take ``weights`` in turn. A NULL text has size
    0. Repeated rows share their fate, NULL ids are ordinary, other columns are ignored, and
    an empty table gives an empty result. The same input gives the same mix.
    """
    rows = documents.select(documents[id_column], documents[text_column], documents[source_column])
    mix = plan_mix(rows, id_column, text_column, source_column, weights, shards, most_blocks, seed)
    dealt = _dealt(rows, mix, source_column).withColumn("size", size_in_words(F.col(text_column)))
    return dealt.select(id_column, "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", F.slice("shards", F.lit(1), F.col("copies")).alias("shards"))


def mix_sources(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[float, ...] = (1, 2, 3), shards: int = 64, most_blocks: int = 4096, seed: int = 17,
) -> DataFrame:
    """The mix itself: the documents' rows and columns, each as often as taken, shuffled by shard.

    The documents' columns may have any names.
    """
    whole = F.struct(*(documents[c] for c in documents.columns)).alias("document")
    rows = documents.select(whole, documents[id_column].alias("id"), documents[text_column].alias("text"), documents[source_column].alias("source"))
    mix = plan_mix(rows, "id", "text", "source", weights, shards, most_blocks, seed)
    dealt = _dealt(rows, mix, "source").withColumn("mix_shard", F.explode(F.slice("shards", F.lit(1), F.col("copies"))))
    turn = F.xxhash64("mix_shard", mix.order, F.lit(seed))
    spread = dealt.withColumn("mix_turn", turn).repartitionByRange("mix_shard", "mix_turn").sortWithinPartitions("mix_shard", "mix_turn")
    return spread.select("document.*")
