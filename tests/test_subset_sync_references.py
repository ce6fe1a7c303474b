"""Reference discovery, test subsets and syncs against brute force over the given and small made-up rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from ferry import jobs
from ferry.plans.subset import extract_subset
from ferry.plans.sync import sync_with_source
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource

TABLES = ["vote_types", "post_types", "link_types", "users", "posts", "comments", "votes", "badges", "post_links"]


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def rows(folder, sql):
    return duckdb.connect().sql(sql.replace("{", f"read_parquet('{folder}/").replace("}", ".parquet')")).fetchall()


def test_references_equal_trying_every_pair(spark, folder):
    children = rows(folder, "SELECT DISTINCT table_name, column_name FROM {source_columns} WHERE data_type IN ('bigint', 'int', 'smallint', 'tinyint') AND pk_position IS NULL")
    expected = set()
    for child, column in children:
        for parent in TABLES:
            n, hit = rows(folder, f"SELECT count({column}), count({column}) FILTER ({column} IN (SELECT id FROM {{{parent}}} WHERE id IS NOT NULL)) FROM {{{child}}}")[0]
            if n and hit / n >= 0.95:
                expected.add((child, column, parent, n, hit))
    assert {tuple(r)[:5] for r in jobs.discover_references(spark, folder).collect()} == expected


def test_subset_holds_all_it_refers_to(spark, folder, workdir):
    posts = rows(folder, "SELECT id, parent_id, accepted_answer_id FROM {posts} WHERE id IS NOT NULL")
    known, kept = {p[0] for p in posts}, {p[0] for p in posts if p[0] % 10 == 0}
    while more := {r for p in posts if p[0] in kept for r in p[1:] if r in known} - kept:
        kept |= more
    report = {r.table_name: (r.source_rows, r.subset_rows) for r in jobs.extract_test_subset(spark, folder, workdir).collect()}
    assert report["posts"] == (rows(folder, "SELECT count(*) FROM {posts}")[0][0], sum(p[0] in kept for p in posts))
    votes, links = rows(folder, "SELECT post_id FROM {votes}"), rows(folder, "SELECT post_id, related_post_id FROM {post_links}")
    assert report["votes"] == (len(votes), sum(v[0] in kept for v in votes))
    assert report["post_links"] == (len(links), sum(a in kept and b in kept for a, b in links))
    target = Target(spark, workdir)
    named = {r[0] for t, c in (("posts", "owner_user_id"), ("posts", "last_editor_user_id"), ("comments", "user_id"), ("votes", "user_id")) for r in target.read(t).select(c).collect()}
    users = [u[0] for u in rows(folder, "SELECT id FROM {users}")]
    assert report["users"] == (len(users), sum(u in named for u in users if u is not None))


def test_subset_follows_a_long_chain_and_a_cycle(spark, workdir):
    user = "owner_user_id long, last_editor_user_id long"
    posts = [(i, i + 1, None, None, None) for i in range(10, 16)] + [(16, 14, 99, 1, None), (17, 10, None, 2, None)]
    none = {
        "users": spark.createDataFrame([(1,), (2,)], "id long"), "posts": spark.createDataFrame(posts, f"id long, parent_id long, accepted_answer_id long, {user}"),
        **{t: spark.createDataFrame([], "id long, post_id long, user_id long, related_post_id long") for t in ("comments", "votes", "badges", "post_links")},
    }
    extract_subset(spark, none, Target(spark, workdir), F.col("id") == 10)
    target = Target(spark, workdir)
    assert sorted(r.id for r in target.read("posts").collect()) == list(range(10, 17))
    assert [r.id for r in target.read("users").collect()] == [1]


def test_sync_repairs_an_older_copy_once(spark, folder, workdir):
    source, target = ParquetSource(spark, folder), Target(spark, workdir)
    specs = {t: source.specs()[t] for t in ("votes", "badges")}
    first = {r.table_name: r for r in sync_with_source(source, target, specs).collect()}
    ids = len({v[0] for v in rows(folder, "SELECT id FROM {votes} WHERE id IS NOT NULL")})
    assert (first["votes"].inserted_ids, first["votes"].unchanged_ids) == (ids, 0)
    votes = target.read("votes")
    gone, changed = sorted(r.id for r in votes.select("id").distinct().collect())[:2]
    older = votes.where(F.col("id") != gone).withColumn("vote_type_id", F.when(F.col("id") == changed, -1).otherwise(F.col("vote_type_id")))
    target.replace("votes", older.union(votes.where(F.col("id") == changed).withColumn("id", F.lit(-5).cast("long"))), schema=target.schema("votes"))
    second = {r.table_name: tuple(r)[1:5] for r in sync_with_source(source, target, specs).collect()}
    assert second["votes"] == (1, 1, 1, ids - 2)
    third = {r.table_name: tuple(r)[1:] for r in sync_with_source(source, target, specs).collect()}
    assert third["votes"] == (0, 0, 0, ids, source.read("votes").count())


def test_two_windows_report_like_one_copy(spark, small_dir, workdir):
    ids = rows(small_dir, "SELECT count(DISTINCT id) FROM {votes}")[0][0]
    whole = jobs.replicate_keyset(spark, small_dir, f"{workdir}/whole", chunk_size=-(-ids // 10))
    parts = jobs.replicate_keyset_small_chunks(spark, small_dir, f"{workdir}/parts")
    assert [tuple(r) for r in parts.collect()] == [tuple(r) for r in whole.collect()]
    assert Target(spark, f"{workdir}/parts").read("votes").count() == rows(small_dir, "SELECT count(*) FROM {votes}")[0][0]
