"""Remove every passage that already occurs in an earlier document, byte for byte.

Every window of ``length`` bytes has an anchor, the smallest hash among its short byte
runs. Equal windows have equal anchors, so only stretches around anchors that occur in
several documents can repeat. These stretches meet by anchor, and a suffix array finds the
repeated windows among them. It is built in two stages: suffixes smaller than their
successors are sorted directly, and scans over the buckets of first bytes induce the order
of all others. Neighbours in the order with a common prefix of ``length`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.hashing import Spans, text_slices
from ferry.llm.storage import WorkTables

_GRAM = 20
_PLACE_BITS = np.uint64(28)
#: Symbols of 9 bits in one 64-bit word: a byte plus one, or 0 for the end of a stretch.
_PACKED = 7
_STRETCHES = 1_000_000


def _anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the first window's start, the last one's end, and the anchor."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - _GRAM + 1)
    grams = Spans(data).hash(at, at + _GRAM)
    # The place in the low bits settles ties, always for the leftmost.
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    left, width = length - _GRAM + 1, 1
    while 2 * width <= left:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < left:
        least = np.minimum(least[: len(least) - (left - width)], least[left - width :])
    place = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    row = np.searchsorted(offsets, np.arange(len(place)), "right") - 1
    whole = np.arange(len(place)) + length <= offsets[row + 1]
    new = whole.copy()
    new[1:] &= (place[1:] != place[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= new[1:] | ~whole[1:]
    first = np.flatnonzero(new)
    return first, np.flatnonzero(last) + length, grams[place[first]]


def suffix_order(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of at least their first ``length`` symbols, and the packed symbols at each place.

    Symbols are 0 to 256, and the last is 0.
    """
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.uint64), np.zeros(length + 2 * _PACKED, np.uint64)])
    packed = np.zeros(n + length + _PACKED, dtype=np.uint64)
    for i in range(_PACKED):
        packed |= padded[i : i + len(packed)] << np.uint64(9 * (_PACKED - 1 - i))
    # In a run of equal symbols, the first different one after it decides.
    change = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True))
    after = change[np.searchsorted(change, np.arange(n))]
    smaller = symbols < padded[after + 1]
    smaller[symbols == 0] = True

    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(packed[direct], kind="stable")]
    group = np.cumsum(np.append(0, packed[direct[1:]] != packed[direct[:-1]])) if len(direct) else direct
    for depth in range(_PACKED, length + _PACKED, _PACKED):
        same = group[1:] == group[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        suffixes = direct[tied]
        keys = packed[np.minimum(suffixes + depth, len(packed) - 1)]
        order = np.lexsort((keys, group[tied]))
        direct[tied] = suffixes[order]
        split = np.zeros(len(direct), dtype=bool)
        split[tied[1:]] = keys[order][1:] != keys[order][:-1]
        split[1:] |= ~same
        group = np.cumsum(split)

    buckets = np.searchsorted(symbols[direct], np.arange(258))
    coming: list[list[np.ndarray]] = [[] for _ in range(257)]
    done = []
    for symbol in range(257):
        parts = [np.concatenate(coming[symbol])] if coming[symbol] else []
        while parts and len(parts[-1]):
            before = parts[-1] - 1
            before = before[before >= 0]
            parts.append(before[~smaller[before] & (symbols[before] == symbol)])
        bucket = np.concatenate([*parts, direct[buckets[symbol] : buckets[symbol + 1]]]).astype(np.int64)
        done.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (symbols[before] > symbol)]
        first = symbols[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        for piece in np.split(before, np.flatnonzero(first[1:] != first[:-1]) + 1) if len(before) else ():
            coming[int(symbols[piece[0]])].append(piece)
    return np.concatenate(done), packed


def repeated_windows(stretches: list[bytes], documents: np.ndarray, length: int) -> list[np.ndarray]:
    """For each stretch, which windows also start in a stretch of a smaller document."""
    sizes = np.array([len(s) for s in stretches])
    symbols = np.frombuffer(b"\0".join(stretches) + b"\0", dtype=np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes + 1) - 1
    symbols[ends] = 0
    order, packed = suffix_order(symbols, length)
    owner = np.repeat(np.arange(len(stretches)), sizes + 1)
    order = order[order + length <= ends[owner[order]]]
    equal = np.ones(max(0, len(order) - 1), dtype=bool)
    for depth in [*range(0, length - _PACKED, _PACKED), length - _PACKED]:
        equal &= packed[order[1:] + depth] == packed[order[:-1] + depth]
    covered = np.zeros(len(symbols), dtype=bool)
    if len(order):
        first = np.flatnonzero(np.append(True, ~equal))
        own = documents[owner[order]]
        least = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(order))))
        covered[order] = least < own
    return [covered[end - size : end] for end, size in zip(ends, sizes)]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def remove_repeated_passages(documents: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns the id of each row, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes. Texts count as UTF-8, whole; strings are judged on the
    input and do not cross documents.

    A NULL text is empty. Rows with a NULL id are kept whole and hide nothing in others. Rows
    with one id are one document, which doesn't repeat itself. Other columns are ignored, and
    an empty table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "suffixes")
    rows = documents.select(documents[id_column].cast("long").alias("doc"), documents[text_column].alias("text"))
    # The hash tells texts apart that share an id.
    rows = rows.withColumn("mark", F.xxhash64("text"))
    long = rows.where(f"doc IS NOT NULL AND octet_length(text) >= {length}")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                start, _, anchor = _anchored(data, offsets, length)
                row = pa.array(first + np.searchsorted(offsets, start, "right") - 1)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.astype(np.int64)), batch.column("doc").take(row), batch.column("mark").take(row)], ["anchor", "doc", "mark"])

    copies = long.groupBy("mark").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("mark", "first")
    copies = work.write(copies)
    same = Window.partitionBy("anchor")
    found = long.mapInArrow(anchors, "anchor long, doc long, mark long")
    met = found.withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)}).where("low < high")
    # Later copies of a whole text go as a whole; only the first one is searched.
    met = met.join(copies, "mark", "left").where("first IS NULL OR first = doc")
    met = work.write(met.groupBy("doc", "mark").agg(F.collect_set("anchor").alias("anchors")))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ((_, data, offsets),) = text_slices(batch.column("text").slice(row, 1))
                start, end, anchor = _anchored(data, offsets, length)
                anchor = anchor.astype(np.int64)
                shared = np.isin(anchor, batch.column("anchors")[row].values.to_numpy())
                start, end, anchor = start[shared], end[shared], anchor[shared]
                text = data.tobytes()
                cut = [text[a:b] for a, b in zip(start.tolist(), end.tolist())]
                ids = [pa.array(np.full(len(cut), batch.column(c)[row].as_py(), dtype=np.int64)) for c in ("doc", "mark")]
                yield pa.RecordBatch.from_arrays([pa.array(anchor), *ids, pa.array(start), pa.array(cut, pa.binary())], ["anchor", "doc", "mark", "start", "bytes"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Covered runs of windows. Rows come by anchor, then by document."""
        seen: dict[bytes, int] = {}
        own_rows: list[tuple] = []
        open_rows: list[tuple] = []
        out: list[tuple] = []
        size, group = 0, None

        def close() -> None:
            """End an anchor's group. With one stretch only, there is nothing to compare it with."""
            nonlocal own_rows, open_rows, size
            if len(seen) > 1:
                open_rows += own_rows
                size += sum(len(row[3]) for row in own_rows)
            own_rows = []
            if size > _STRETCHES:
                settle()
                open_rows, size = [], 0

        def settle() -> None:
            marks = repeated_windows([r[3] for r in open_rows], np.array([r[0] for r in open_rows]), length)
            for (doc, mark, start, _), covered in zip(open_rows, marks):
                for a, b in zip(*_runs(covered)):
                    out.append((doc, mark, start + int(a), int(b - a) + length - 1))

        def emit() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "mark", "start", "size"])

        for batch in batches:
            for anchor, doc, mark, start, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != group:
                    close()
                    group, seen = anchor, {}
                # A stretch that an earlier document has as a whole needs no search.
                if seen.setdefault(piece, doc) < doc:
                    out.append((doc, mark, start, len(piece)))
                else:
                    own_rows.append((doc, mark, start, piece))
            yield emit()
        close()
        if open_rows:
            settle()
        yield emit()

    cut = long.join(met, ["doc", "mark"]).select("doc", "mark", "text", "anchors").mapInArrow(stretches, "anchor long, doc long, mark long, start long, bytes binary")
    runs = cut.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(search, "doc long, mark long, start long, size long")
    runs = work.write(runs.groupBy("doc", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, sizes, copy in zip(*(batch.column(c) for c in ("text", "starts", "sizes", "copy"))):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                if copy.as_py():
                    edges[0] = 1
                elif starts.is_valid:
                    a = starts.values.to_numpy()
                    np.add.at(edges, a, 1)
                    np.add.at(edges, a + sizes.values.to_numpy(), -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                out.append((len(data), len(data) - len(kept), len(_runs(gone)[0]), kept))
            columns = list(zip(*out)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    later = long.select("doc", "mark").distinct().join(copies, "mark").where("first < doc").select("doc", "mark", F.lit(True).alias("copy"))
    judged = rows.join(runs, ["doc", "mark"], "left").join(later, ["doc", "mark"], "left").select("doc", "text", "starts", "sizes", "copy")
    return judged.mapInArrow(remove, "doc long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("doc", id_column)
