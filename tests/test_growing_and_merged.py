"""Copies of a source that grows, and merges of two sites; all rows are made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.catalog import specs_from_rows
from ferry.plans import keyset, ranged
from ferry.plans.merge_site import added_rows, merge_site
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource

SPEC = specs_from_rows([
    dict(table_name="votes", column_name=c, ordinal_position=i + 1, data_type="bigint", is_nullable="YES", is_identity=int(not i), pk_position=None if i else 1)
    for i, c in enumerate(("id", "post_id"))
])["votes"]


def _source(spark, folder, rows):
    spark.createDataFrame(rows, "id long, post_id long").write.mode("append").parquet(f"{folder}/votes.parquet")
    return ParquetSource(spark, folder)


def _held(df):
    return Counter(map(tuple, df.select("id", "post_id").collect()))


def test_a_retried_range_keeps_its_bounds_and_growth_follows(spark, workdir):
    old = [(i * 2, i) for i in range(50)]
    new = [(i * 2 + 1, i) for i in range(40, 60)] + [(1000 + i, i) for i in range(12)]
    target = Target(spark, f"{workdir}/target")
    ranged.replicate_by_ranges(_source(spark, f"{workdir}/in", old), target, SPEC, 4, validate=False, only=[1, 2, 4])
    grown = _source(spark, f"{workdir}/in", new)
    ranged.replicate_by_ranges(grown, target, SPEC, 4, validate=False, only=[3])
    assert set(_held(target.read("votes"))) >= set(old)
    ranged.copy_new_keys(grown.scan(SPEC), target, "votes", 3)
    assert _held(target.read("votes")) == Counter(old + new)


class _Failing(Target):
    """A target in which the second written range of every run fails."""

    left = 2

    def add_segment(self, table, seg):
        self.left -= 1
        if not self.left:
            raise InterruptedError
        return super().add_segment(table, seg)


def test_failed_ranges_are_dealt_again(spark, workdir):
    rows = [(i % 70, i % 70) for i in range(100)] + [(None, 1), (None, 1), (None, 2)]
    votes = spark.createDataFrame(rows, "id long, post_id long")
    target = _Failing(spark, workdir)
    target.create("votes", spark.createDataFrame([], "id long, post_id long, run int, partition_num int").schema)
    first = ranged.copy_new_keys(votes.where("id < 40"), target, "votes", 4, run=1).collect()
    assert sorted(r["status"] for r in first) == ["copied"] * 3 + ["failed"]
    before = Counter(map(tuple, target.read("votes").collect()))
    second = ranged.copy_new_keys(votes, target, "votes", 4, run=2).collect()
    assert {r["status"] for r in second} == {"copied"} and _held(target.read("votes")) == Counter(rows)
    assert not before - Counter(map(tuple, target.read("votes").collect()))
    assert ranged.copy_new_keys(votes, target, "votes", 4, run=3).count() == 0
    assert target.read("votes").where("id IS NOT NULL").groupBy("id").agg(F.count_distinct("run", "partition_num").alias("n")).where("n > 1").count() == 0


def test_a_keyset_copy_takes_rows_of_which_none_has_a_key(spark, workdir):
    rows = [(None, i) for i in range(9)]
    source, target = _source(spark, f"{workdir}/in", rows), Target(spark, f"{workdir}/target")
    report = [keyset.copy_keyset(source, target, SPEC, 4).collect() for _ in range(2)]
    assert [(r["rows"], r["pct_done"]) for r in report[0]] == [(9, 100.0)] and not report[1]
    assert _held(target.read("votes")) == Counter(rows)


TABLES = {
    "users": ("id long, name string", [(-1, "site"), (1, "a"), (5, "b")]),
    "posts": ("id long, owner_user_id int, parent_id long, accepted_answer_id long, post_type_id long", [(1, 1, None, 3, 1), (3, 9, 1, None, 2), (3, 9, 1, None, 2)]),
    "votes": ("id long, post_id long, user_id long", [(2, 1, None), (4, 77, 5), (4, 77, 5), (6, None, 9)]),
}


@pytest.fixture()
def two_sites(spark, workdir):
    target = Target(spark, workdir)
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}
    for name, rows in tables.items():
        target.replace(name, rows, identity_next=10)
    return target, tables


def _merged(target):
    return {name: sorted(map(tuple, added_rows(target, name, "b").collect()), key=repr) for name in TABLES}


def _expected(tables=TABLES):
    users, posts = {v: 9 + i for i, v in enumerate([-1, 1, 5, 9], 1)}, {v: 77 + i for i, v in enumerate([1, 3, 77], 1)}
    votes = {v: 9 + i for i, v in enumerate([2, 4, 6], 1)}
    users[None] = posts[None] = None
    found = {
        "users": [(users[i], name) for i, name in TABLES["users"][1]],
        "posts": [(posts[i], users[u], posts[p], posts[a], t) for i, u, p, a, t in TABLES["posts"][1]],
        "votes": [(votes[i], posts[p], users[u]) for i, p, u in TABLES["votes"][1]],
    }
    return {name: sorted(rows, key=repr) for name, rows in found.items()}


def test_a_second_site_gets_keys_and_references_of_its_own(two_sites):
    target, tables = two_sites
    merge_site(target, tables, "b")
    assert _merged(target) == _expected()
    assert [target.identity_next(name) for name in TABLES] == [14, 81, 13]
    # Again with its token, the merge adds nothing and numbers nothing anew.
    merge_site(target, tables, "b")
    assert _merged(target) == _expected()
    assert {name: target.read(name).count() for name in TABLES} == {name: 2 * len(rows) for name, (_, rows) in TABLES.items()}


def test_a_stopped_merge_is_finished_by_its_retry(two_sites, monkeypatch):
    target, tables = two_sites
    write = Target.replace_slot

    def stop_at_votes(self, table, slot, df):
        if table == "votes":
            raise InterruptedError
        return write(self, table, slot, df)

    with monkeypatch.context() as patched:
        patched.setattr(Target, "replace_slot", stop_at_votes)
        with pytest.raises(InterruptedError):
            merge_site(target, tables, "b")
    merge_site(target, tables, "b")
    assert _merged(target) == _expected()
