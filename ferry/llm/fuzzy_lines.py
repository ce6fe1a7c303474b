"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Exact repeats collapse first. Each distinct line gets MinHash values over its character
shingles, and bands of a few values that nearly every similar pair shares at least once.
Lines that meet in a band are compared by the exact Jaccard similarity of their shingles.
Bands with more lines than can meet at once are searched further, until nothing more joins.
Distributed union-find joins the links, and the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.components import components
from ferry.llm.crowds import join_groups
from ferry.llm.hashing import (
    Spans, binary_column, byte_rows, character_shingles, compare_maps, constants, distinct_sets, min_hashes, mix64, parity_maps, sums, text_slices,
)
from ferry.llm.neighbours import band_pairs
from ferry.llm.storage import WorkTables, unused_name

#: With similarity 0.8, a pair misses all bands once in 1,000 times.
BANDS, ROWS_IN_BAND = 10, 3
SHINGLE = 8
#: Lines that share a band meet this many others on each side at first; crowded bands are searched again.
REACH = 12
CROWD_REACH = 400
#: Bytes of a line's parity map.
PARITY = 128
#: Bytes hashed at a time, so that the arrays stay in a core's cache.
SLICE = 100_000
_BAND_NAMES = [f"band_{i}" for i in range(BANDS)]
_IN_BAND = constants(BANDS * ROWS_IN_BAND, 11).reshape(BANDS, ROWS_IN_BAND)
#: A line's document and number as one number that sorts by both.
_PLACE = "(CAST(doc AS DECIMAL(20, 0)) + 9223372036854775808BD) * 2147483648BD + line"
_LINE = "CAST(place % 2147483648BD AS LONG) AS line"
_DOC = "CAST((place - place % 2147483648BD) / 2147483648BD - 9223372036854775808BD AS LONG) AS doc"


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The lines of each text that hold a word: row and number of each, and the lines."""
    rows, numbers, lines = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        for number, line in enumerate(text.split("\n") if text else ()):
            if line and not line.isspace():
                rows.append(row)
                numbers.append(number)
                lines.append(line)
    return np.array([rows, numbers], dtype=np.int64), pa.array(lines, pa.large_string())


def _fingerprints(spans: Spans, offsets: np.ndarray, shingles: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit hashes of each line: one of the whole line, one of its shingles."""
    return [spans.hash(offsets[:-1], offsets[1:]).astype(np.int64), sums(shingles, at).astype(np.int64)]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, lines = _split(batch.column("text"))
        ids = batch.column("doc")
        for first, data, offsets in text_slices(lines, SLICE):
            here = slice(first, first + len(offsets) - 1)
            spans = Spans(data)
            shingles, at = character_shingles(data, offsets, SHINGLE, spans)
            values = min_hashes(shingles, at, BANDS * ROWS_IN_BAND).reshape(-1, BANDS, ROWS_IN_BAND)
            bands = mix64((values * _IN_BAND).sum(axis=2, dtype=np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(places[0, here])), pa.array(places[1, here]), *map(pa.array, _fingerprints(spans, offsets, shingles, at)),
                 *(pa.array(np.ascontiguousarray(band)) for band in bands.T)],
                ["doc", "line", "f", "g", *_BAND_NAMES],
            )


def _shingles(lines: pa.Array, bits: int, side: int) -> np.ndarray:
    """All shingles of the lines, the line's number in the top ``bits`` and the side in the last one."""
    found = [np.zeros(0, np.uint64)]
    for first, data, offsets in text_slices(lines, SLICE):
        shingles, at = character_shingles(data, offsets, SHINGLE)
        row = np.repeat(np.arange(first, first + len(offsets) - 1, dtype=np.uint64), np.diff(at))
        found.append(row << np.uint64(64 - bits) | shingles >> np.uint64(bits + 1) << np.uint64(1) | np.uint64(side))
    return np.concatenate(found)


def _compare(similarity: float, most: int = 4_000_000):
    def alike(a: pa.Array, b: pa.Array) -> np.ndarray:
        bits = max(1, len(a).bit_length())
        values = np.concatenate([_shingles(a, bits, 0), _shingles(b, bits, 1)])
        values.sort()
        values = values[np.append(True, values[1:] != values[:-1])[: len(values)]]
        # A shingle of both sides now stands next to itself.
        twice = values[1:][values[1:] >> np.uint64(1) == values[:-1] >> np.uint64(1)]
        all_, shared = (np.bincount((v >> np.uint64(64 - bits)).astype(np.int64), minlength=len(a)) for v in (values, twice))
        return shared >= similarity * (all_ - shared)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(pc.binary_length(batch.column(f"text_{side}")).to_numpy().astype(np.int64) for side in "ab")
            # Pairs are compared some at a time, so long lines don't add up.
            part = np.cumsum(sizes) // most
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for start, end in zip(cuts, cuts[1:]):
                some = batch.slice(start, end - start)
                yield some.select(["a", "b"]).filter(pa.array(alike(some.column("text_a"), some.column("text_b"))))

    return compare


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of the listed lines, and the parity maps of their shingles."""
    for batch in batches:
        texts, wanted = batch.column("text").to_pylist(), batch.column("lines").to_pylist()
        found = [(w["node"], lines[w["line"]]) for text, some in zip(texts, wanted) for lines in [text.split("\n")] for w in some if w["line"] < len(lines)]
        nodes, lines = (pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.string())))
        for first, data, offsets in text_slices(lines, SLICE):
            values, at = distinct_sets(*character_shingles(data, offsets, SHINGLE))
            sketch, rows = binary_column(parity_maps(values, at, PARITY)), len(offsets) - 1
            yield pa.RecordBatch.from_arrays([nodes.slice(first, rows), lines.slice(first, rows), sketch], ["node", "text", "sketch"])


def _likely(similarity: float):
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                good, _ = compare_maps(*(byte_rows(batch.column(f"sketch_{side}")) for side in "ab"), 100 * similarity)
                yield batch.select(["a", "b"]).filter(pa.array(good))

    return likely


def _plant(turn: int):
    """One row for each line and band; lines of a band are sorted by some of their other bands."""
    draws = np.random.default_rng(turn)
    orders = [[i, *draws.permutation([j for j in range(BANDS) if j != i])[:3]] for i in range(BANDS)]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(name).to_numpy() for name in _BAND_NAMES], axis=1)
            for order in orders:
                key = np.ascontiguousarray(values[:, order]).view(np.uint8)
                yield pa.RecordBatch.from_arrays([batch.column("node"), binary_column(key), batch.column("sketch"), batch.column("grp")], ["id", "key", "sketch", "grp"])

    return plant


def remove_repeated_lines(documents: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows and columns, the text without repeated lines, and ``n_lines`` and ``n_removed``.

    Lines are what ``\\n`` separates; a line without a word is left alone and not counted.
    The line that stays is the one in the document with the smallest id, first line first.

    A NULL text stays NULL with no lines. Rows with a NULL id keep all their lines. Rows with
    one id are one document: what is removed by line number is removed from each. An empty
    table stays empty. Columns named like the counts are replaced.
    """
    work = WorkTables(documents.sparkSession, "lines")
    rows = documents.select(documents[id_column].cast("long").alias("doc"), documents[text_column].alias("text")).where("doc IS NOT NULL")
    bands = ", ".join(f"{name} long" for name in _BAND_NAMES)
    lines = work.write(rows.mapInArrow(_read, f"doc long, line long, f long, g long, {bands}")).withColumn("place", F.expr(_PLACE))
    # Numbers only, so that the groups are hashed, not sorted.
    distinct = lines.groupBy("f", "g").agg(F.min("place").alias("place"), F.count("*").alias("copies"), *(F.first(name).alias(name) for name in _BAND_NAMES))
    distinct = work.write(distinct.withColumn("node", F.monotonically_increasing_id()))

    banded = distinct.select(F.explode(F.array(*_BAND_NAMES)).alias("key"), F.col("node").alias("id"))
    pairs, crowded = (work.write(found) for found in band_pairs(banded, work, REACH))

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = distinct.join(nodes, "node").selectExpr("node", _DOC, _LINE).groupBy("doc").agg(F.collect_list(F.struct("node", "line")).alias("lines"))
    texts = work.write(rows.join(wanted, "doc").select("text", "lines").where("text IS NOT NULL").mapInArrow(_pick, "node long, text string, sketch binary"))

    def sides(column: str) -> list[DataFrame]:
        return [texts.select(F.col("node").alias(x), F.col(column).alias(f"{column}_{x}")) for x in "ab"]

    def verify(some: DataFrame) -> DataFrame:
        a, b = sides("text")
        return work.write(some.join(a, "a").join(b, "b").mapInArrow(_compare(similarity), "a long, b long"))

    a, b = sides("sketch")
    links = verify(work.write(pairs.join(a, "a").join(b, "b").mapInArrow(_likely(similarity), "a long, b long")))
    if not crowded.isEmpty():
        crowd = distinct.select("node", *_BAND_NAMES).join(crowded.toDF("node"), "node").join(texts.select("node", "sketch"), "node")
        # Lines meet where they share a whole band, which is two words of the key.
        links = join_groups(links, work.write(crowd), _plant, 2, lambda x, y: compare_maps(x, y, 100 * similarity), verify, work, CROWD_REACH)

    # Most lines occur once and resemble no other; only the rest are looked up in their documents.
    grouped = distinct.select("f", "g", "place", "copies", "node").join(components(links, work), "node", "left").where("copies > 1 OR component IS NOT NULL")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    first = grouped.groupBy("component").agg(F.min("place").alias("stays"))
    stays = grouped.join(first, "component").select("f", "g", "stays")
    gone = lines.select("doc", "line", "place", "f", "g").join(stays, ["f", "g"]).where("place <> stays")
    lines_gone, gone_from = (unused_name(name, documents.columns) for name in ("lines_gone", "gone_from"))
    gone = gone.groupBy("doc").agg(F.collect_set("line").alias(lines_gone)).withColumnRenamed("doc", gone_from)
    text = documents[text_column]
    joined = documents.withColumns({"n_lines": F.lit(0), "n_removed": F.lit(0)}).join(gone, documents[id_column].cast("long") == F.col(gone_from), "left")
    cut = F.split(text, "\n")
    left = F.filter(cut, lambda line, at: ~F.array_contains(lines_gone, at.cast("long")))
    kept_text = F.when(F.col(lines_gone).isNull(), text).otherwise(F.array_join(left, "\n"))
    words = F.regexp_count(text, F.lit(r"[^\s\x{85}\x{A0}\p{Z}\x1c-\x1f][^\n]*"))
    counted = joined.withColumns({
        "n_lines": F.when(text.isNull(), 0).otherwise(words), "n_removed": F.coalesce(F.when(text.isNotNull() & F.col(lines_gone).isNotNull(), F.size(lines_gone)), F.lit(0)),
        text_column: kept_text,
    })
    return counted.drop(lines_gone, gone_from)
