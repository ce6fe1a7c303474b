import re

import pytest

from ferry.plans.merge_site import merge_site
from ferry.plans.refresh import upsert
from ferry.sinks.target import Target


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles_of(df, leaf: str) -> list[int]:
    """For each leaf of the plan that names ``leaf``, how often its rows are shuffled."""
    above, found = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.search(r"\w", line)
        if depth is None:
            continue
        node = re.sub(r"^[\s:+|-]*(\*?\(\d+\) )?", "", line)
        depth = len(re.match(r"[\s:+|-]*", line)[0])
        above = [a for a in above if a[0] < depth]
        if "Scan" in node and leaf in node:
            found.append(sum(n.startswith("Exchange") for _, n in above))
        above.append((depth, node))
    return found


def test_texts_of_an_added_site_are_shuffled_once(spark, workdir, no_broadcasts, monkeypatch):
    tables = {
        "users": spark.createDataFrame([(1, "a")], "id long, name string"),
        "comments": spark.createDataFrame([(7, 3, 1, "x"), (7, 3, 1, "x"), (8, None, None, None), (9, 3, 5, "y")], "id long, post_id long, user_id long, text string"),
        "posts": spark.createDataFrame([(3, 1)], "id long, owner_user_id long"),
    }
    target, written, write = Target(spark, workdir), {}, Target.replace_slot
    for name, rows in tables.items():
        target.replace(name, rows)
    monkeypatch.setattr(Target, "replace_slot", lambda self, table, slot, df: (written.update({table: df}), write(self, table, slot, df))[1])
    merge_site(target, tables, "b")
    assert min(shuffles_of(written["comments"], "text#")) == 1
    assert sorted(map(tuple, written["comments"].collect())) == [(10, 4, 6, "x"), (10, 4, 6, "x"), (11, None, None, None), (12, 4, 7, "y")]


def test_stored_rows_are_shuffled_once_by_a_batch_of_changes(spark, workdir, monkeypatch):
    rows = "id long, body string, at int"
    target, written, write = Target(spark, workdir), [], Target.replace_partitioned_slots
    monkeypatch.setattr(Target, "replace_partitioned_slots", lambda self, table, df, *a, **b: (written.append(df), write(self, table, df, *a, **b))[1])
    upsert(target, "posts", spark.createDataFrame([(i, "old", 1) for i in range(20)], rows), order=("at", "body"))
    # The batch's keys have a smaller type than the stored ones.
    held = upsert(target, "posts", spark.createDataFrame([(3, "new", 2), (3, "newer", 3), (4, "late", 0)], rows.replace("id long", "id int")), order=("at", "body"))
    assert sorted(map(tuple, held.collect())) == [(i, "newer" if i == 3 else "old", 3 if i == 3 else 1) for i in range(20)]
    assert set(shuffles_of(written[1], "FileScan parquet")) <= {0, 1}
