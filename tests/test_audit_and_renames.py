"""Sampled audits and renamed columns; all rows are made up for the tests."""

from collections import Counter

from ferry.operators.audit import audit_table, keys_needed
from ferry.plans.renames import column_agreements, matches, reload_renamed_columns
from ferry.sinks.target import Target

SCHEMA = "id long, name string"


def _true_share(a, b):
    a, b = Counter(a), Counter(b)
    ids = {r[0] for r in [*a, *b] if r[0] is not None}
    return len({r[0] for r in (a - b) + (b - a) if r[0] is not None}) / len(ids)


def test_bounds_hold_the_true_share_in_every_trial(spark):
    source = [(i, "x") for i in range(4000)] + [(5, "x"), (None, "x")]
    target = [(i, "y" if i % 9 == 0 else "x") for i in range(100, 4200)]
    true = _true_share(source, target)
    a, b = (spark.createDataFrame(rows, SCHEMA).cache() for rows in (source, target))
    shares = set()
    for seed in range(8):
        checked, share, low, high = audit_table(a, b, ["id", "name"], width=0.2, seed=seed)
        assert keys_needed(0.2, 0.001) <= checked < 1500
        assert low <= true <= high and low <= share <= high and high - low <= 0.2
        shares.add(share)
    assert len(shares) > 1


def test_small_tables_are_compared_whole(spark):
    source = [(1, "a"), (1, "a"), (2, None), (3, ""), (4, "d"), (None, "e")]
    target = [(1, "a"), (2, None), (3, None), (5, "d")]
    a, b, none = (spark.createDataFrame(rows, SCHEMA) for rows in (source, target, []))
    assert audit_table(a, b, ["id", "name"]) == (5, 0.8, 0.8, 0.8)
    assert audit_table(a, a, ["id", "name"]) == (4, 0.0, 0.0, 0.0)
    assert audit_table(none, none, ["id", "name"]) == (0, 0.0, 0.0, 0.0)


def test_agreement_counts_keys_with_one_row_on_each_side(spark):
    old = spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (3, None, "c"), (4, 4, None), (5, 5, "e"), (5, 5, "e"), (None, 1, "a")], "id long, n int, t string")
    new = spark.createDataFrame([(1, "a", 1), (2, "x", 2), (3, None, None), (4, None, None), (5, "e", 5), (6, "f", 6)], "id long, c1 string, c2 int")
    assert column_agreements(old, new) == {("n", "c2"): 2 / 3, ("t", "c1"): 1 / 3}


def test_only_clear_matches_count():
    assert matches({("a", "x"): 0.9, ("a", "y"): 0.8, ("b", "y"): 0.7, ("b", "x"): 0.1}) == {"a": ("x", 0.9)}
    assert matches({("a", "x"): 0.9, ("a", "y"): 0.9, ("b", "z"): 0.49}) == {}


def test_tables_with_all_columns_found_are_refreshed(spark, workdir):
    target = Target(spark, workdir)
    rows = [(i, i * 7 % 50, f"name {i}") for i in range(40)]
    for table in ("whole", "cut"):
        target.replace(table, spark.createDataFrame(rows[:30], "id long, score int, name string"))
    source = spark.createDataFrame([(name, i, score, score % 2) for i, score, name in rows], "c3 string, id long, c2 int, extra int")
    report = reload_renamed_columns(target, {"whole": source, "cut": source.drop("c3"), "unknown": source})
    assert {tuple(r) for r in report.collect()} == {
        ("whole", "score", "c2", 1.0), ("whole", "name", "c3", 1.0), ("cut", "score", "c2", 1.0), ("cut", "name", None, None),
    }
    assert {tuple(r) for r in target.read("whole").collect()} == set(rows)
    assert {tuple(r) for r in target.read("cut").collect()} == set(rows[:30])
