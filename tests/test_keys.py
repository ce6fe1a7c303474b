"""Key discovery against trying every set of columns; all rows are made up for the tests."""

import random
from itertools import combinations

import pytest

from ferry.catalog import specs_from_rows
from ferry.operators.keys import discover_keys

KINDS = {"a": "int", "b": "int", "c c": "nvarchar", "d": "int", "e": "int", "body": "nvarchar"}
SCHEMA = "a int, b int, `c c` string, d int, e int, body string"
SPECS = specs_from_rows([
    dict(table_name="t", column_name=c, ordinal_position=i + 1, data_type=kind, char_len={"c c": 40, "body": -1}.get(c), is_nullable="YES", pk_position={"a": 1, "d": 2}.get(c))
    for i, (c, kind) in enumerate(KINDS.items())
])


def _expected(rows):
    rows = set(rows)
    names = list(KINDS)
    usable = [i for i in range(5) if all(r[i] is not None for r in rows)]
    keys = []
    for size in range(1, len(usable) + 1):
        for some in combinations(usable, size):
            if not any(set(k) <= set(some) for k in keys) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                keys.append(some)
    return {(",".join(names[i] for i in k), len(k), k == (0, 3)) for k in keys}


def _found(spark, rows):
    found = discover_keys(spark, SPECS, {"t": spark.createDataFrame(rows, SCHEMA)}).collect()
    assert len(found) == len(set(found))
    return {tuple(r)[1:] for r in found}


@pytest.mark.parametrize("seed", range(5))
def test_equals_trying_every_set(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.randrange(9), draw.randrange(4), draw.choice(["x", "X", "x ", "y"]), draw.randrange(6), draw.randrange(3), "text") for _ in range(14)]
    assert _found(spark, rows + rows[:5]) == _expected(rows)


def test_odd_tables(spark):
    row = (1, 2, "x", 3, 4, "text")
    assert _found(spark, []) == _expected([])
    assert _found(spark, [row, row]) == _expected([row])
    # Only the unlimited text tells these two apart, so there is no key.
    assert _found(spark, [row, row[:5] + ("other",)]) == set()
    assert _found(spark, [row, (2, 3, None, 3, 4, None)]) == {("a", 1, False), ("b", 1, False)}
