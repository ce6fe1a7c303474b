"""Count the pieces a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character.
A left-to-right pass keeps, for every position, the best score and the number of
pieces on the best path. Ties go to the path whose last piece is the longest, as in
the tokenizer; scores are added in the same order, so rounding is the same too.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ferry.llm.memo import WordMemo, per_worker, some_at_a_time

SPACE = "▁"
UNKNOWN_PENALTY = 10.0

Vocabulary = Sequence[tuple[str, float]]


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with log-probabilities by Zipf's law over their order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    total = math.log(sum(1 / rank for rank in range(1, size + 1)))
    return [(model.id_to_piece(i), -math.log(i + 1) - total) for i in range(size)]


class UnigramCounter:
    """Piece counts under a vocabulary of ``(piece, score)``.

    A character that is no piece becomes its UTF-8 bytes, one piece each.
    """

    def __init__(self, vocabulary: Vocabulary):
        held = [(piece, score) for piece, score in vocabulary if piece]
        self._pieces = ahocorasick.Automaton()
        for i, (piece, _) in enumerate(held):
            self._pieces.add_word(piece, i)
        self._pieces.make_automaton()
        self._lengths = np.array([len(piece) for piece, _ in held])
        self._scores = np.array([score for _, score in held])
        self._unknown = float(self._scores.min()) - UNKNOWN_PENALTY
        self._words = WordMemo(self._count)

    def _count(self, words: list[str]) -> list[int]:
        """Pieces of each word, all words position by position."""
        joined = SPACE + SPACE.join(words)
        sizes = np.array([len(word) + 1 for word in words])
        starts = np.cumsum(sizes) - sizes
        word_of = np.repeat(np.arange(len(words)), sizes)
        found = np.fromiter(chain.from_iterable(self._pieces.iter(joined)), dtype=np.int64).reshape(-1, 2)
        last, length, score = found[:, 0], self._lengths[found[:, 1]], self._scores[found[:, 1]]
        inside = last - length + 1 >= starts[word_of[last]]
        last, length, score = last[inside], length[inside], score[inside]
        alone = np.ones(len(joined), dtype=bool)
        alone[last[length == 1]] = False
        alone = np.flatnonzero(alone)
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")[alone]
        n_bytes = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)

        # Matches come by their end, the longest first; a character without a piece comes last.
        last = np.concatenate([last, alone])
        length = np.concatenate([length, np.ones(len(alone), dtype=np.int64)])
        score = np.concatenate([score, np.full(len(alone), self._unknown)])
        number = np.concatenate([np.ones(len(last) - len(alone), dtype=np.int64), n_bytes])
        place = last - starts[word_of[last]]
        order = np.lexsort((-length, last, place))
        last, length, score, number, place = (x[order] for x in (last, length, score, number, place))

        # Entry i + word + 1 is the state after character i; each word has one more before its first.
        best = np.zeros(len(joined) + len(words))
        count = np.zeros(len(best), dtype=np.int64)
        after = last + word_of[last] + 1
        bounds = np.searchsorted(place, np.arange(sizes.max() + 1))
        for a, b in zip(bounds, bounds[1:]):
            end, before = after[a:b], after[a:b] - length[a:b]
            path = score[a:b] + best[before]
            first = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
            top = np.maximum.reduceat(path, first)
            chosen = np.flatnonzero(path == np.repeat(top, np.diff(np.append(first, b - a))))
            chosen = chosen[np.append(True, end[chosen[1:]] != end[chosen[:-1]])]
            best[end[chosen]] = top
            count[end[chosen]] = count[before[chosen]] + number[a:b][chosen]
        return count[starts + sizes + np.arange(len(words))].tolist()

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Pieces of each text; the words between spaces are scored apart, each with its space."""
        counts: list[int] = []
        for some in some_at_a_time(text or "" for text in texts):
            words = [text.replace(SPACE, " ").removeprefix(" ").split(" ") if text else [] for text in some]
            self._words.learn(words)
            counts += [sum(map(self._words.__getitem__, one)) for one in words]
        return counts


def count_tokens(documents: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of each row and ``n_tokens``, the number of pieces of its whole text.

    NULL and empty texts have 0 pieces. Repeated rows are counted one by one, NULL ids
    are kept, other columns are ignored, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(list(vocabulary))
    mark = hash(tuple(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = per_worker(("unigram", mark), lambda: UnigramCounter(shared.value))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counter.count(text.as_py() for text in batch.column(1)), pa.int64())],
                ["id", "n_tokens"],
            )

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_tokens long").withColumnRenamed("id", id_column)
