"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every tree of the forest sorts all signatures by its own hash functions. Documents with
the longest common prefix are neighbours there, so crowded regions are told apart deep in
the order and sparse ones near the top, without a fixed band width. Neighbours are
candidates; a link needs the exact similarity of the full shingle sets.

Where more documents share a prefix than an order lets meet, they are sorted anew by deeper
draws of their signatures, group against group, until a turn finds nothing more to join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import components
from ferry.llm.crowds import closest, join_groups
from ferry.llm.hashing import (
    binary_column, byte_rows, compare_maps, constants, distinct_sets, min_hashes, mix64, parity_maps, sums, text_slices, word_shingles,
)
from ferry.llm.neighbours import ROWS, neighbour_pairs
from ferry.llm.storage import WorkTables

TREES, DEPTH = 12, 8
SIGNATURE = TREES * DEPTH
#: Values that an order of a crowd reads.
CROWD_DEPTH = 16
#: How far neighbours may lie apart in the order at first, when most copies are found.
REACH = 2
#: The least common prefix of a candidate pair.
LEAST_PREFIX = 2
_MARKS = constants(2, 7)
#: Bytes of a set's parity map.
PARITY = 32


def _fingerprints(values: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit sums that tell sets apart."""
    return [sums(mix64(values ^ mark), at).astype(np.int64) for mark in _MARKS]


def _alike(percent: int):
    """Compares sketches: low bits of the signature, then the parity map.

    Maps tell most where sets are not much larger than they are. The low bits may differ by
    four standard deviations more than the least similarity gives on average.
    """
    expected = (1 - percent / 100) / 2
    most = SIGNATURE * (expected + 4 * (expected * (1 - expected) / SIGNATURE) ** 0.5)

    def compare(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, maps = SIGNATURE // 8, [side[:, SIGNATURE // 8 :] for side in (a, b)]
        differ = np.bitwise_count(a[:, :low] ^ b[:, :low]).sum(axis=1, dtype=np.int64)
        good, unlike = compare_maps(*maps, percent)
        return good & (differ <= most), unlike + differ

    return compare


def _plant(turn: int):
    """One row for each tree and document, its signature in the order of the turn's trees."""
    draws = np.random.default_rng(turn)
    if turn < 2:
        trees = draws.permutation(SIGNATURE).reshape(TREES, DEPTH)
    else:
        trees = np.stack([draws.permutation(SIGNATURE)[:CROWD_DEPTH] for _ in range(TREES)])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = byte_rows(batch.column("signature")).reshape(batch.num_rows, SIGNATURE, 4)
            for number, order in enumerate(trees):
                tree = np.tile(np.array([0, 0, 0, number], np.uint8), (batch.num_rows, 1))
                key = np.concatenate([tree, values[:, order].reshape(batch.num_rows, -1)], axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("node"), binary_column(key), batch.column("sketch"), batch.column("grp")], ["id", "key", "sketch", "grp"])

    return plant


def _sets(texts: pa.Array, marks: list[np.ndarray], width: int) -> list[np.ndarray | None]:
    """The shingle set of each text; None where it doesn't have the fingerprint asked for."""
    sets: list[np.ndarray | None] = []
    for first, data, offsets in text_slices(texts):
        values, at = distinct_sets(*word_shingles(data, offsets, width))
        right = np.logical_and(*(own == mark[first : first + len(own)] for own, mark in zip(_fingerprints(values, at), marks)))
        sets += [values[at[i] : at[i + 1]] if right[i] else None for i in range(len(right))]
    return sets


def _verified(width: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                _sets(batch.column(f"text_{side}"), [batch.column(f"{mark}_{side}").to_numpy() for mark in "fg"], width) for side in "ab"
            ]
            linked = []
            for x, y in zip(*sides):
                # Repeated ids bring texts of other rows along; those are None here.
                shared = 0
                if x is not None and y is not None:
                    both = np.concatenate([x, y])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                linked.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return verify


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents that share ``percent`` of the union of their shingles of ``width`` words.

    Returns the id of each row with ``n_shingles``, ``component_id`` (the smallest id
    reachable by links, its own included) and ``kept`` (whether that is its own id).

    Whole texts count, with A-Z lower-cased. A shorter text is one shingle; an empty, blank
    or NULL text has none and links with nothing. Rows with a NULL id link with nothing and
    are kept, with a NULL component. Repeated rows all come back; rows with one id are one
    document. Other columns are ignored, and an empty table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "forest")
    rows = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, signatures, sketches = [], ([], []), [], []
            for _, data, offsets in text_slices(batch.column("text")):
                shingles, places = word_shingles(data, offsets, width)
                values, at = distinct_sets(shingles, places)
                sizes.append(np.diff(at))
                for held, mark in zip(marks, _fingerprints(values, at)):
                    held.append(mark)
                signature = min_hashes(shingles, places, SIGNATURE)
                signatures.append(signature.astype(">u4").view(np.uint8))
                low = np.packbits((signature & 1).astype(bool), axis=1)
                sketches.append(np.concatenate([low, parity_maps(values, at, PARITY)], axis=1))
            if signatures:
                counted = [pa.array(np.concatenate(part)) for part in (sizes, *marks)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *counted, *(binary_column(np.concatenate(part)) for part in (signatures, sketches))],
                    ["id", "n_shingles", "f", "g", "signature", "sketch"],
                )

    sketched = work.write(rows.mapInArrow(sketch, "id long, n_shingles long, f long, g long, signature binary, sketch binary"))
    # Equal sets are one class from here on, however many copies it has.
    classes = sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy("f", "g")
    classes = classes.agg(F.min("id").alias("doc"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
    classes = work.write(classes.withColumn("node", F.monotonically_increasing_id()))

    def verify(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = classes.select("node", "doc", "f", "g").join(wanted, "node")
        texts = work.write(wanted.join(rows.withColumnRenamed("id", "doc"), "doc").select("node", "f", "g", "text"))
        a, b = (texts.toDF(x, f"f_{x}", f"g_{x}", f"text_{x}") for x in "ab")
        linked = work.write(pairs.join(a, "a").join(b, "b").mapInArrow(_verified(width, percent), "a long, b long"))
        work.drop(texts)
        return linked

    alone = classes.withColumn("grp", F.col("node")).mapInArrow(_plant(0), ROWS)
    near, _ = neighbour_pairs(alone, work, REACH, 1 + LEAST_PREFIX, _alike(percent), REACH)
    links = join_groups(verify(work.write(closest(near))), classes, _plant, 1 + LEAST_PREFIX, _alike(percent), verify, work)

    # Rows with one id are one document, so classes that share an id join too.
    ids = sketched.where("n_shingles > 0 AND id IS NOT NULL").select("id", "f", "g").distinct().join(classes.select("f", "g", "node"), ["f", "g"])
    shared = ids.groupBy("id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("id", "a")
    links = links.union(ids.join(shared, "id").select("a", F.col("node").alias("b")))
    groups = classes.select("f", "g", "doc", "node").join(components(links, work), "node", "left")
    least = groups.groupBy(F.coalesce("component", "node").alias("component")).agg(F.min("doc").alias("component_id"))
    found = groups.withColumn("component", F.coalesce("component", "node")).join(least, "component").select("f", "g", "component_id")
    result = sketched.select("id", "n_shingles", "f", "g").join(found, ["f", "g"], "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")))
    return result.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True))
    )
