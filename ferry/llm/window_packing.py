"""Pack tokenized documents into windows of equal capacity with next to no padding.

Long documents fill whole windows first. What is left of them and the short ones are
packed in batches by Karmarkar and Karp's differencing: the two partial partitions with
the largest imbalances merge with the fullest windows of one against the emptiest of the
other, until one near-equal partition remains. If the pieces exceed the windows' capacity,
the number of windows rises. A window that is still too full hands its surplus to one with room.

Every task packs the documents it reads, so no document moves between machines.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ferry.llm.memo import per_worker

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
PATTERN = _WORDS + r"|\s+(?!\S)|\s+"
#: The same pieces for texts without white space next to white space, found much faster.
SINGLE_SPACED = _WORDS + r"|\s"
_SPACED = re.compile(r"\s\s")
#: White space too long for the pattern matcher's stack.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
END = np.zeros(1, dtype="<u4").tobytes()
_WINDOWS_IN_BATCH = 128

Piece = tuple[int, int, int]


class ByteBpe:
    """Token ids of whole texts by a byte-level BPE rank file.

    ``added`` has the tokens that stand for themselves wherever a text holds them.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        self._added = tuple(added)
        self._any, self._single = (
            tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=added) for pattern in (PATTERN, SINGLE_SPACED)
        )

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if not text:
            return b""
        if len(text) >= 100_000 and (found := _LONG_SPACE.search(text)):
            # Before a word, the pattern leaves the last space to what follows; the rest is one piece.
            whole = found.end() == len(text) or text.startswith(self._added, found.end())
            end = found.end() if whole else found.end() - 1
            piece = np.array(self._any._encode_single_piece(text[found.start() : end]), dtype="<u4")
            return self.ids(text[: found.start()]) + piece.tobytes() + self.ids(text[end:])
        encoding = self._any if _SPACED.search(text) else self._single
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its id on each line."""
    import base64

    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added_tokens(path: str) -> dict[str, int]:
    """The added tokens of a tokenizer's JSON file and their ids."""
    import json

    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Divide items among windows with nearly equal sums by multiway differencing."""
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = size
        heap.append((-size, item, sums, [(item,)] + [()] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, at, sums, held = heapq.heappop(heap)
        _, _, others, more = heap[0]
        sums = sums + others[::-1]
        order = np.argsort(-sums, kind="stable")
        joined = [(a, b) if a and b else a or b for a, b in zip(held, reversed(more))]
        sums = sums[order]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), at, sums, [joined[i] for i in order]))

    def items(tree: tuple) -> Iterator[int]:
        stack = [tree]
        while stack:
            for part in stack.pop():
                if isinstance(part, tuple):
                    stack.append(part)
                else:
                    yield part

    return [sorted(items(tree)) for tree in heap[0][3]] if heap else []


def fill_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pack pieces ``(document, start, length)`` into the fewest windows, cutting as little as needed."""
    sizes = [length for _, _, length in pieces]
    count = -(-sum(sizes) // capacity)
    windows = [[pieces[i] for i in some] for some in difference(sizes, count)]
    surplus: list[Piece] = []
    for window in windows:
        over = sum(length for _, _, length in window) - capacity
        while over > 0:
            document, start, length = window.pop()
            kept = max(0, length - over)
            if kept:
                window.append((document, start, kept))
            surplus.append((document, start + kept, length - kept))
            over -= length - kept
    for window in windows:
        room = capacity - sum(length for _, _, length in window)
        while room and surplus:
            document, start, length = surplus.pop()
            window.append((document, start, min(length, room)))
            if length > room:
                surplus.append((document, start + room, length - room))
            room -= min(length, room)
    return windows


def pack(
    documents: DataFrame, ranks: dict[bytes, int], capacity: int = 1024, id_column: str = "doc_id", text_column: str = "text",
    added: dict[str, int] | None = None,
) -> DataFrame:
    """One row for each piece of a document: where it starts in it and where it lies in which sequence.

    A document's ids are those of its whole text and a closing 0. ``ids`` holds the piece's
    ids as little-endian 32-bit numbers, ``doc_tokens`` the document's number of ids. Each
    id lies in one piece, and the pieces of a sequence follow each other from offset 0.
    ``added`` has the ids of tokens that are never split, such as an end-of-text mark.

    A NULL or empty text has only the closing id. Repeated rows and NULL ids are packed like
    others, other columns are ignored, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    added = added or {}
    mark = len(ranks), hash(frozenset(ranks.items())), tuple(added.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(("bpe", mark), lambda: ByteBpe(shared.value, added))
        yield from _pack(batches, encoder.ids, capacity, TaskContext.get().partitionId() << 36)

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _pack(batches: Iterator[pa.RecordBatch], encode: Callable[[str | None], bytes], capacity: int, sequence: int) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    open_pieces: list[Piece] = []
    texts: dict[int, tuple] = {}
    waiting = number = 0
    out: list[tuple] = []
    id_type = None

    def place(windows: list[list[Piece]]) -> None:
        nonlocal sequence
        for window in windows:
            offset = 0
            for document, start, length in window:
                doc_id, base, ids, total = texts[document]
                out.append((doc_id, start, length, ids[4 * (start - base) : 4 * (start - base + length)], total, sequence, offset))
                offset += length
            sequence += 1

    def emit() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 7
        kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in batches:
        id_type = batch.column(0).type
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode(text.as_py()) + END
            total, whole = len(ids) // 4, len(ids) // 4 // capacity * capacity
            for start in range(0, whole, capacity):
                out.append((doc_id, start, capacity, ids[4 * start : 4 * (start + capacity)], total, sequence, 0))
                sequence += 1
            if total > whole:
                texts[number] = doc_id, whole, ids[4 * whole :], total
                open_pieces.append((number, whole, total - whole))
                waiting += total - whole
                number += 1
            if waiting >= _WINDOWS_IN_BATCH * capacity:
                # The last piece is cut so that the batch fills its windows; the rest waits.
                document, start, length = open_pieces.pop()
                late = waiting % capacity
                if length > late:
                    open_pieces.append((document, start, length - late))
                place(fill_windows(open_pieces, capacity))
                open_pieces = [(document, start + length - late, late)] if late else []
                texts = {document: texts[document]} if late else {}
                waiting = late
            if len(out) >= 5000:
                yield emit()
    if open_pieces:
        place(fill_windows(open_pieces, capacity))
    if out:
        yield emit()
