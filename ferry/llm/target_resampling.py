"""Draw the documents that look most like a target text collection.

Each run of one to three words falls into one of a fixed number of buckets. A bucket's gain
is the log-ratio of its share in the target texts and in the corpus, and a document's weight
is the sum of its runs' gains, looked up in an array. Gumbel noise from a hash of the id turns
the highest scores into a random draw in proportion to the weights.

The cut-off is found on numbers alone: each job counts exactly how many written scores lie
above some thresholds and narrows their range, first for the score, then for the ids that tie
at it. Only drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import WorkTables
from ferry.operators.ranking import rank_rows

#: A-Z become lower case; all but digits, letters and bytes of other scripts separate words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Thresholds counted by one job.
THRESHOLDS = 32


def _word_buckets(text: bytes, buckets: int, most: int = 500_000) -> Iterator[tuple[int, np.ndarray]]:
    """The words of a text, some at a time: how many, and the buckets of the runs that end there."""
    left, before = text.translate(_WORD_BYTES), []
    while left:
        words = left.split(None, most)
        left = words.pop() if len(words) > most else b""
        old, new = len(before), len(words)
        words = before + words
        # The checksum of a longer run goes on from that of the shorter one.
        ones = list(map(crc32, words))
        spaced = [b" " + word for word in words[1:]]
        twos = list(map(crc32, spaced, ones))
        threes = list(map(crc32, spaced[1:], twos))
        yield new, np.array(ones[old:] + twos[max(old - 1, 0) :] + threes, dtype=np.int64) % buckets
        before = words[-2:]


def _bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                for _, found in _word_buckets(text or b"", buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    # One row for each bucket, however long the texts are.
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed shares, rounded down."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = (float((t + 1) * of_corpus) / float((s + 1) * of_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def _reaching(rows: DataFrame, key: Column, wanted: int) -> int:
    """The least value that ``wanted`` rows do not exceed, by exact counts over ever smaller ranges."""
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        steps = sorted({low + (high - low) * i // THRESHOLDS for i in range(THRESHOLDS)})
        counts = rows.agg(*(F.count_if(key <= step).alias(f"upto_{i}") for i, step in enumerate(steps))).first()
        for step, count in zip(steps, counts):
            if count >= wanted:
                high = step
                break
            low = step + 1
    return low


def first_rows(rows: DataFrame, keys: list[Column], wanted: int) -> Column:
    """A condition that holds for exactly the first ``wanted`` rows in the order of some whole numbers.

    No two rows may agree in all keys, and ``rows`` must give the same rows whenever it is read.
    """
    taken, tied = F.lit(False), F.lit(True)
    if not wanted:
        return taken
    for key in keys:
        here = rows.where(tied)
        cut = _reaching(here, key, wanted)
        below, at = here.agg(F.count_if(key < cut), F.count_if(key == cut)).first()
        taken, tied, wanted = taken | (tied & (key < cut)), tied & (key == cut), wanted - below
        if at == wanted:
            break
    return taken | tied


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, in proportion to their likeness to ``target``.

    Returns one row for each document: its id, ``n_features`` (word runs), ``weight``, ``score``
    (the weight with noise) and ``rank``, from 1 for the highest score, NULL if not drawn. Equal
    scores go to the smaller id.

    Whole texts count; a NULL text has no words and weight 0. A NULL id is the last among equal
    scores. Repeated rows are documents of their own, each with its own rank. Other columns are
    ignored. Without target texts all buckets are judged by the corpus alone, and an empty
    table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "resample")
    rows = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"))
    gains = bucket_gains(_bucket_counts(rows.select("text"), buckets), _bucket_counts(target.select(target[text_column]), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                parts = [(words, len(runs), int(gains[runs].sum())) for words, runs in _word_buckets(text or b"", buckets)]
                found.append([sum(part) for part in zip(*parts)] or [0, 0, 0])
            counts = np.array(found, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(np.ascontiguousarray(c)) for c in counts.T)], ["id", "n_words", "n_features", "weight"])

    weighed = rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = work.write(weighed.withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id()))

    eligible = F.col("n_words") >= least_words
    order = [-F.col("score"), F.coalesce("id", F.lit(2**63 - 1)), F.col("row")]
    wanted = percent * scored.where(eligible).count() // 100
    drawn = eligible & first_rows(scored.where(eligible), order, wanted)
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    keyed = scored.where(drawn).select("*", *(key.alias(f"key_{i}") for i, key in enumerate(order)))
    ranked = rank_rows(keyed, ["key_0", "key_1", "key_2"]).select(*columns, (F.col("rank0") + 1).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
