"""Maintained orphan counts, and rows that wait for their parents; all rows are made up for the tests."""

import random
from collections import Counter

import pytest

from ferry.catalog import ForeignKey
from ferry.operators.checks import check_foreign_keys
from ferry.plans.reference_counts import change_references
from ferry.sinks.target import Target
from ferry.streaming.references import Parent, stream_after_parents

EDGES = (ForeignKey("posts", "parent_id", "posts"), ForeignKey("posts", "owner", "users"))


def _tables(spark, posts, users):
    return {"posts": spark.createDataFrame(posts, "id long, parent_id long, owner int"), "users": spark.createDataFrame(users, "id long")}


def test_counts_equal_a_full_check_after_every_change(spark, workdir):
    draw = random.Random(3)

    def some(n):
        return [draw.choice([None, *range(12)]) for _ in range(n)]

    target = Target(spark, workdir)
    posts, users = Counter(), Counter()
    for step in range(5):
        new_posts, new_users = list(zip(some(12), some(12), some(12))), [(i,) for i in some(4)]
        old_posts = draw.sample(sorted(posts.elements(), key=repr), min(7, posts.total()))
        old_users = draw.sample(sorted(users.elements(), key=repr), min(3, users.total()))
        for _ in range(2):
            # The second time is a retry, which changes nothing.
            found = change_references(target, _tables(spark, new_posts, new_users), _tables(spark, old_posts, old_users), f"step {step}", EDGES)
        posts = posts + Counter(new_posts) - Counter(old_posts)
        users = users + Counter(new_users) - Counter(old_users)
        left = _tables(spark, list(posts.elements()), list(users.elements()))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, check_foreign_keys(spark, left, EDGES).collect()))


def test_a_delete_may_come_before_its_insert(spark, workdir):
    target = Target(spark, workdir)
    gone = _tables(spark, [(1, 9, 9)], [(9,)])
    change_references(target, deleted=gone, edges=EDGES)
    found = change_references(target, inserted=gone, edges=EDGES)
    assert {(r["orphan_rows"], r["orphan_values"]) for r in found.collect()} == {(0, 0)}


class _Stopping(Target):
    """A target whose job is stopped in the middle of some batches."""

    left = 0

    def commit_segment(self, *args, **named):
        self.left -= 1
        if not self.left:
            raise InterruptedError("stopped between the loaded and the waiting rows")
        return super().commit_segment(*args, **named)


@pytest.mark.parametrize("seed", range(3))
def test_rows_wait_for_their_parents_in_any_order(spark, workdir, seed):
    draw = random.Random(seed)
    comments = [(i, draw.choice([None, 1, 2, 3, 9]), draw.choice([None, 1, 2, 8])) for i in range(20)]
    comments += comments[:4]
    files = [("comments", comments[i::3], "id long, post_id long, user_id long") for i in range(3)]
    files += [("posts", [(1,), (1,), (None,)], "id long"), ("posts", [(2,), (3,), (1,)], "id long"), ("users", [(1,), (2,)], "id long")]
    draw.shuffle(files)
    schemas = {name: spark.createDataFrame([], kind).schema for name, _, kind in files}
    parents = [Parent("post", "post_id", f"{workdir}/posts", schemas["posts"], required=True), Parent("user", "user_id", f"{workdir}/users", schemas["users"])]
    target = _Stopping(spark, f"{workdir}/target")
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{workdir}/{name}")

    def run():
        return stream_after_parents(spark, f"{workdir}/comments", schemas["comments"], "comments", parents, target, f"{workdir}/progress", max_files_per_trigger=1)

    for i, (name, rows, kind) in enumerate(files):
        spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{workdir}/{name}")
        if i % 2:
            target.left = 1
            with pytest.raises(Exception, match="stopped between"):
                run()
            run()
    found = Counter((r["id"], r["post_id"], r["user_id"], tuple(r["missing"])) for r in run().collect())
    expected = Counter((i, p, u, ("post",) * (p not in (1, 2, 3)) + ("user",) * (u == 8)) for i, p, u in comments)
    assert found == expected
    assert target.read("comments").count() == sum(n for row, n in expected.items() if not row[3])
