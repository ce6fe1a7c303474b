"""All pairs of vectors within a cosine bound, by an exact metric range join.

For unit vectors a cosine bound is a distance. Pivots divide the vectors of each label into
cells of nearest pivots. A vector also visits every cell before its own that its distance
ball may reach; the triangle inequality tells which. Cells then join on their own. A cell
with many vectors is cut into blocks, and every pair of blocks is a task.

Equal vectors are one class first, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import components
from ferry.llm.storage import WorkTables

CELL_SIZE = 1024
#: Pivots reach every task, so their number is bounded; larger cells have more blocks instead.
MOST_PIVOTS = 4096
_SLACK = 1e-7


def _valid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as they are, the vector as bytes of doubles, or NULL if it can't have links."""
    for batch in batches:
        vectors = []
        for label, values in zip(batch.column("label"), batch.column("vector")):
            vector = None
            if label.is_valid and values.is_valid and values.values.null_count == 0:
                found = values.values.to_numpy(zero_copy_only=False).astype("<f8") + 0.0
                with np.errstate(over="ignore"):
                    length = float(found @ found)
                if 0 < length < np.inf:
                    vector = found.tobytes()
            vectors.append(vector)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(vectors, pa.binary())], ["id", "label", "vector"])


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _cells(pivots: dict[str, np.ndarray], radius: float):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = batch.column("space").to_numpy(zero_copy_only=False)
            held = batch.column("vector")
            nodes, names, cells, own = [], [], [], []
            for space in dict.fromkeys(spaces):
                rows = np.flatnonzero(spaces == space)
                centres = pivots.get(space)
                if centres is None:
                    nodes.append(rows)
                    cells.append(np.zeros(len(rows), dtype=np.int64))
                    own.append(np.ones(len(rows), dtype=bool))
                    continue
                for some in np.array_split(rows, -(-len(rows) // 2048)):
                    points = _unit(_matrix(held.take(pa.array(some)).to_pylist()))
                    squares = np.maximum(2 - 2 * points @ centres.T, 0)
                    home = squares.argmin(axis=1)
                    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-30))
                    # How far a point lies beyond the plane halfway between its pivot and another.
                    reach = (squares - squares[np.arange(len(some)), home][:, None]) / (2 * between[home])
                    visits = (reach <= radius) & (np.arange(len(centres)) < home[:, None])
                    visits[np.arange(len(some)), home] = True
                    row, cell = np.nonzero(visits)
                    nodes.append(some[row])
                    cells.append(cell)
                    own.append(cell == home[row])
            if nodes:
                at = pa.array(np.concatenate(nodes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(at) for c in ("space", "node", "copies", "vector")] + [pa.array(np.concatenate(cells)), pa.array(np.concatenate(own))],
                    ["space", "node", "copies", "vector", "cell", "own"],
                )

    return assign


def _join_blocks(bound: float):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one pair of blocks: for each vector its number, and one link to its group."""
        rows = rows.sort_values(["own", "node"], ascending=[False, True]).reset_index(drop=True)
        own, block, copies = (rows[c].to_numpy() for c in ("own", "block", "copies"))
        n_own = int(own.sum())
        raw = _matrix(rows["vector"].tolist())
        lengths = np.sqrt(np.einsum("ij,ij->i", raw, raw))
        linked = raw[:n_own] @ raw.T
        linked /= lengths[:n_own, None]
        linked /= lengths[None, :]
        close = linked >= bound
        if rows["left"].iloc[0] != rows["right"].iloc[0]:
            close &= block[:n_own, None] != block[None, :]
        close[np.arange(n_own), np.arange(n_own)] = False
        counts = (close @ copies).astype(np.int64)
        counts = np.concatenate([counts, copies[:n_own] @ close[:, n_own:]])
        group = np.arange(len(rows))
        touched = np.flatnonzero(close.any(axis=1))
        while len(touched):
            before = group.copy()
            for i in touched:
                mates = close[i]
                least = min(group[i], group[mates].min())
                group[i] = least
                group[mates] = np.minimum(group[mates], least)
            if (before == group).all():
                break
        some = np.flatnonzero(counts)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes[some], "n": counts[some].astype(np.int64), "mate": nodes[group[some]]})

    return join


def link_similar(vectors: DataFrame, bound: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Count each vector's links and name its component; vectors link at a cosine of ``bound`` or more.

    Returns the id of each row with ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links, its own included) and ``kept`` (whether that is its
    own id). Only vectors with equal, non-NULL labels and equal lengths are compared.

    A vector that is NULL, zero or has NULL or non-finite parts links with nothing. Repeated
    rows are vectors of their own and link with each other. A row with a NULL id links like
    others but names no component. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "metric")
    rows = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[label_column].cast("string").alias("label"), vectors[vector_column].alias("vector"))
    rows = work.write(rows.mapInArrow(_valid, "id long, label string, vector binary"))
    classes = rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    space = F.concat_ws(":", F.length("vector").cast("string"), "label").alias("space")
    classes = work.write(classes.select(space, "label", "vector", "id", "copies", F.monotonically_increasing_id().alias("node")))

    every = max(CELL_SIZE, -(-classes.count() // MOST_PIVOTS))
    chosen = classes.where(F.pmod(F.xxhash64("vector"), F.lit(every)) == 0).select("space", "vector").orderBy("space", "vector").toPandas()
    pivots = {name: _unit(_matrix(some["vector"].tolist())) for name, some in chosen.groupby("space")}

    radius = (2 - 2 * bound) ** 0.5 + _SLACK
    kind = "space string, node long, copies long, vector binary, cell long, own boolean"
    placed = work.write(classes.select("space", "node", "copies", "vector").mapInArrow(_cells(pivots, radius), kind))
    blocks = placed.groupBy("space", "cell").agg(F.ceil(F.count("*") / (2 * CELL_SIZE)).cast("int").alias("blocks"))
    placed = placed.join(blocks, ["space", "cell"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = placed.withColumn("other", other).withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("other", "blocks")
    joined = paired.groupBy("space", "cell", "left", "right").applyInPandas(_join_blocks(bound), "node long, n long, mate long")
    joined = work.write(joined)

    links = components(joined.select("node", "mate"), work)
    counts = joined.groupBy("node").agg(F.sum("n").alias("n"))
    grouped = classes.join(counts, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(least, "component").select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = rows.join(found, ["label", "vector"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True))
    )
