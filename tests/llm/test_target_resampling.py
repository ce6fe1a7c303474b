"""Target-like resampling against a direct computation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.llm.target_resampling import _word_buckets, first_rows, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score long, row string"


def _features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(rows, target, percent):
    found = [(doc, *_features(text)) for doc, text, *_ in rows]
    s, t = Counter(b for _, _, runs in found for b in runs), Counter(b for text in target for b in _features(text)[1])
    size_s, size_t = s.total() + 10_000, t.total() + 10_000
    scored = []
    for doc, words, runs in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size_s / ((s[b] + 1) * size_t))) for b in runs)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    drawn = sorted((x for x in scored if x[4] >= 20), key=lambda x: (-x[3], x[0]))
    ranks = {x[0]: i for i, x in enumerate(drawn[: percent * len(drawn) // 100], 1)}
    return sorted((*x[:4], ranks.get(x[0])) for x in scored)


def test_equals_the_direct_computation(spark):
    draw = random.Random(4)
    words = "Sol día Über 日本 x1 the THE of-and 2024 naïve a_b river stone wall".split()
    rows = [(i * 3, " ".join(draw.choices(words, k=draw.randint(1, 60))), i, "x") for i in range(400)]
    rows += [(5000, None, 0, None), (5001, "", 0, None), (5002, "one", 0, None), (5003, "one two", 0, None), (5004, "word " * 30_000, 0, None)]
    target = ["the river of stone", None, "über 日本 wall"]
    found = resample(spark.createDataFrame(rows, SCHEMA).repartition(7), spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == _expected(rows, target, 30)


def test_repeated_rows_and_null_ids_are_drawn_one_by_one(spark):
    text = "the same words again and again " * 5
    rows = spark.createDataFrame([(7, text)] * 50 + [(None, text)] * 50, "doc_id long, text string")
    found = resample(rows, spark.createDataFrame([], "text string"), percent=10).collect()
    assert len(found) == 100 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 11))
    assert resample(rows.limit(0), rows).collect() == []


def test_long_texts_count_as_whole(spark):
    text = " ".join(f"w{i % 91} É{i % 7}" for i in range(500))
    whole = sorted(_features(text)[1])
    for most in (1, 2, 3, 10, 10_000):
        parts = list(_word_buckets(text.encode(), 10_000, most))
        assert sorted(b for _, runs in parts for b in runs.tolist()) == whole and sum(n for n, _ in parts) == 1000


@pytest.mark.parametrize("wanted", [0, 1, 2, 49, 50, 333, 1000])
def test_cut_off_takes_exactly_the_first_rows(spark, wanted):
    draw = random.Random(wanted)
    values = [(draw.choice([-5, 0, 0, 0, 10**12, draw.randrange(100)]), draw.randrange(4), i) for i in range(1000)]
    rows = spark.createDataFrame(values, "a long, b long, c long")
    taken = rows.where(first_rows(rows, [F.col("a"), F.col("b"), F.col("c")], wanted)).collect()
    assert sorted(map(tuple, taken)) == sorted(values)[:wanted]
