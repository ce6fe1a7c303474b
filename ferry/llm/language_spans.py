"""Language identification for texts that may mix languages.

Each word gets a score for every language from its letter trigrams. The script of its
letters narrows the candidates first. A Viterbi pass with a fixed cost for every switch
of language then labels spans of words. A text's language is the one that labels most
of its letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.memo import some_at_a_time

#: First code points of the ranges that tell scripts apart.
SCRIPT_RANGES = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"),
]
_SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_FIRST = np.array([first for first, _ in SCRIPT_RANGES])
_SCRIPT = np.array([_SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
UNKNOWN = "und"
SWITCH_COST = 16.0
#: What a letter costs a language that is not written in the letter's script.
WRONG_SCRIPT = 20.0


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: the small letter it counts as (a space if none), its script, whether it is white space."""
    codes = range(0x110000)
    small = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in codes], dtype=np.uint64)
    scripts = _SCRIPT[np.maximum(np.searchsorted(_FIRST, np.arange(len(small)), "right") - 1, 0)].astype(np.int8)
    return small, scripts, np.array([chr(c).isspace() for c in codes])


def _letters(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the letters of a text are, each one's trigram with its neighbours, and its script."""
    small, scripts, _ = _characters()
    framed = np.full(len(codes) + 2, 32, dtype=np.uint64)
    framed[1:-1] = small[codes]
    at = np.flatnonzero(framed[1:-1] != 32)
    grams = (framed[:-2] << np.uint64(42) | framed[1:-1] << np.uint64(21) | framed[2:])[at]
    return at, grams, scripts[codes[at]]


def _codes(texts: list[str]) -> np.ndarray:
    """The code points of texts, one line break after each."""
    return np.frombuffer("".join(text + "\n" for text in texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")


@dataclass
class LanguageModel:
    """Log-probabilities of letter trigrams, and the scripts, of each language."""

    languages: list[str]
    grams: np.ndarray
    chances: np.ndarray
    wrong_script: np.ndarray

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all words of some texts: scores for each language and numbers of letters; and each text's offset among them."""
        codes = _codes(texts)
        space = np.append(True, _characters()[2][codes])
        words = np.flatnonzero(space[:-1] & ~space[1:])
        at, grams, scripts = _letters(codes)
        found = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        found[self.grams[found] != grams] = len(self.grams)
        sums = np.zeros((len(at) + 1, len(self.languages)))
        np.cumsum(self.chances[found] - WRONG_SCRIPT * self.wrong_script[scripts], axis=0, out=sums[1:])
        upto = np.searchsorted(at, np.append(words, len(codes)))
        ends = np.cumsum([len(text) + 1 for text in texts])
        return np.diff(sums[upto], axis=0), np.diff(upto), np.searchsorted(words, np.append(0, ends))


def train(labelled: DataFrame, most_documents: int = 20_000) -> LanguageModel | None:
    """Fit the model on the columns ``id``, ``text`` and ``lang``; None without labelled text.

    With more than ``most_documents`` rows, a repeatable sample of about that size is used.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    rows = labelled.count()
    if rows > most_documents:
        share = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
        labelled = labelled.where(share < most_documents / rows)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in dict.fromkeys(langs):
                texts = batch.column("text").filter(pa.array(langs == lang))
                for some in some_at_a_time(text.as_py() for text in texts):
                    _, grams, scripts = _letters(_codes(some))
                    for kind, found in ((0, grams.astype(np.int64)), (1, scripts.astype(np.int64))):
                        values, n = np.unique(found, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), kind)), pa.array(values), pa.array(n)], ["lang", "kind", "value", "n"]
                        )

    counts = labelled.select("lang", "text").mapInArrow(gather, "lang string, kind long, value long, n long")
    table = counts.groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).toPandas()
    if table.empty:
        return None
    held = table.pivot_table(index=["kind", "value"], columns="lang", values="n", fill_value=0).sort_index()
    grams, scripts = held.loc[0], held.loc[1]
    sums = grams.to_numpy().sum(axis=0) + len(grams) * 0.5
    wrong = np.zeros((len(_SCRIPTS), held.shape[1]), dtype=bool)
    shares = scripts.to_numpy() / scripts.to_numpy().sum(axis=0)
    # A script that no language is written in rules none of them out.
    wrong[scripts.index] = (shares < 0.01) & (shares >= 0.01).any(axis=1)[:, None]
    # The last row is for trigrams that were not seen.
    chances = np.log((np.vstack([grams.to_numpy(), np.zeros(len(sums))]) + 0.5) / sums)
    return LanguageModel(list(held.columns), grams.index.to_numpy().astype(np.uint64), chances, wrong)


def best_path(scores: np.ndarray, cost: float) -> np.ndarray:
    """The language of each word on the best path, where every switch costs ``cost``.

    The language with the best sum labels all words unless some run of words gains another
    language more than half a switch costs; running sums show that at once. A path of m runs
    in other languages has m - 1 switches or more, so smaller gains never pay. Only the
    remaining texts need the full pass.
    """
    top = int(np.argmax(scores.sum(axis=0)))
    gains = np.zeros((len(scores) + 1, scores.shape[1]))
    np.cumsum(scores - scores[:, top : top + 1], axis=0, out=gains[1:])
    if (gains - np.minimum.accumulate(gains)).max() <= cost / 2:
        return np.full(len(scores), top)
    total, came = scores[0].copy(), np.empty(scores.shape, dtype=np.int32)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        best = int(total.argmax())
        switch = total[best] - cost > total
        came[i] = np.where(switch, best, stay)
        total = np.where(switch, total[best] - cost, total) + scores[i]
    path = np.empty(len(scores), dtype=np.int64)
    path[-1] = int(total.argmax())
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def label_texts(model: LanguageModel, texts: Iterable[str | None], cost: float = SWITCH_COST) -> Iterator[tuple[str, float, list[dict]]]:
    """Each text's language, the share of letters it labels, and the spans in word order."""
    for some in some_at_a_time((text or "" for text in texts), 500_000):
        scores, letters, offsets = model.score(some)
        for a, b in zip(offsets, offsets[1:]):
            if not letters[a:b].any():
                yield UNKNOWN, 0.0, []
                continue
            path = best_path(scores[a:b], cost)
            held = np.bincount(path, weights=letters[a:b], minlength=len(model.languages))
            top = int(held.argmax())
            edges = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]]).tolist()
            spans = [{"lang": model.languages[path[x]], "first_word": x, "n_words": y - x} for x, y in zip(edges, edges[1:])]
            yield model.languages[top], float(held[top] / letters[a:b].sum()), spans


def identify(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of each row, ``lang_pred``, ``score`` (0 to 1) and ``spans`` of its whole text.

    A text that is NULL or has no letter is ``und`` with score 0 and no spans; without a
    model all are. Text in a script that no language was learned in still gets the likeliest
    learned language. Ties go to the first language by name. Repeated rows and NULL ids are
    kept, other columns are ignored, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            rows = list(label_texts(model, texts)) if model else [(UNKNOWN, 0.0, [])] * batch.num_rows
            spans = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()), pa.array([r[2] for r in rows], spans)],
                ["id", "lang_pred", "score", "spans"],
            )

    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>"
    return rows.mapInArrow(label, schema).withColumnRenamed("id", id_column)


def keep_identified(documents: DataFrame, model: LanguageModel | None, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows, with all columns, in which one learned language labels the share ``least`` of the letters.

    NULL texts and texts without a letter go; without a model, all rows stay.
    """
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = label_texts(shared.value, (text.as_py() for text in batch.column(at)))
            yield batch.filter(pa.array([lang != UNKNOWN and share >= least for lang, share, _ in labels], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
