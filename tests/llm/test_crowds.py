"""Near copies in crowds against comparing all pairs; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from ferry.llm.fuzzy_lines import SHINGLE, remove_repeated_lines
from ferry.llm.hashing import compare_maps, parity_maps
from ferry.llm.lsh_forest import near_duplicates


def _components(sets, percent):
    """The smallest index reachable from each set, by comparing all pairs."""
    known = {x: i for i, x in enumerate(set().union(*sets))}
    matrix = np.zeros((len(sets), len(known)), np.float32)
    for row, values in zip(matrix, sets):
        row[[known[x] for x in values]] = 1
    shared, sizes = matrix @ matrix.T, matrix.sum(axis=1)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
    least = np.arange(len(sets))
    while True:
        closer = np.where(linked, least[None], len(sets)).min(axis=1)
        if (closer == least).all():
            return least.tolist()
        least = closer


def _words(draw, count):
    return ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(3, 8))) for _ in range(count)]


@pytest.mark.parametrize("edits", [4, 7])
def test_documents_of_one_template_equal_all_pairs(spark, edits):
    draw = random.Random(edits)
    template = _words(draw, 120)
    texts = []
    for _ in range(1500):
        text = list(template)
        for place in draw.sample(range(120), draw.randint(1, edits)):
            text[place] = draw.choice(["one", "two", "six"]) + str(draw.randrange(40))
        texts.append(text)
    expected = _components([{tuple(t[i : i + 3]) for i in range(118)} for t in texts], 85)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(rows, 3, 85).collect()}
    assert [found[i] for i in range(1500)] == expected


def test_lines_of_one_template_equal_all_pairs(spark):
    draw = random.Random(8)
    start, end = " ".join(_words(draw, 6)), " ".join(_words(draw, 5))
    lines = sorted({f"{start} {draw.randrange(10**draw.randint(1, 9))} {end}{draw.choice(['', ' ' + ' '.join(_words(draw, 1))])}" for _ in range(1500)})
    draw.shuffle(lines)
    least = _components([{line[i : i + SHINGLE] for i in range(len(line) - SHINGLE + 1)} for line in lines], 80)
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r["n_removed"] for r in remove_repeated_lines(rows).collect()}
    missed = [i for i, x in enumerate(least) if found[i] != int(x != i)]
    # A line that resembles a single other one, barely, shares no band with it once in 1,000 times.
    assert len(missed) <= 3 and not any(found[i] for i in missed)


def test_parity_maps_never_refuse_a_link():
    draw = np.random.default_rng(5)
    for shared, own in ((800, 100), (40, 3), (9, 1), (5000, 600)):
        values = draw.integers(0, 2**63, shared + 2 * own, dtype=np.uint64)
        sets = np.concatenate([values[: shared + own], values[:shared], values[shared + own :]])
        maps = parity_maps(sets, np.array([0, shared + own, 2 * (shared + own)]), 32)
        percent = 100 * shared / (shared + 2 * own)
        assert compare_maps(maps[:1], maps[1:], percent - 1e-9)[0].all()
