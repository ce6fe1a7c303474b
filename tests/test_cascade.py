from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferry.catalog import ForeignKey
from ferry.operators.checks import parent_keys, resolved
from ferry.plans.refresh import cascade_orphans
from ferry.sinks.target import Target

EDGES = (ForeignKey("posts", "parent_id", "posts"), ForeignKey("votes", "post_id", "posts"))


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as on large tables: no broadcasts, and no small partitions put together."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("kind", ["tinyint", "int", "bigint"])
def test_rows_without_a_reference_are_spread_over_tasks(spark, shuffled_joins, kind):
    rows = spark.range(4000).select("id", F.when(F.col("id") < 40, F.col("id")).cast(kind).alias("parent_id"))
    out = resolved(rows, [EDGES[0]], {"posts": parent_keys(spark.range(20))})
    assert out.count() == 3980 and out.where("parent_id IS NOT NULL").count() == 20
    largest = max(r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect())
    assert kind == "tinyint" or largest < 1500


def test_full_rows_are_kept_or_removed_with_their_copies(spark, workdir):
    posts = [(1, None, "a"), (2, 1, "b"), (2, 1, "b"), (3, 9, "c"), (3, 9, "c"), (3, None, "d"), (4, 9, "e"), (5, 4, "f"), (None, None, "g")]
    votes = [(1, 5), (1, 5), (2, 3), (3, None), (None, 4)]
    tables = {"posts": spark.createDataFrame(posts, "id long, parent_id long, body string"), "votes": spark.createDataFrame(votes, "id long, post_id long")}
    target = Target(spark, workdir)
    report = {r["table_name"]: tuple(r)[1:] for r in cascade_orphans(spark, tables, EDGES, target=target).collect()}
    assert report == {"posts": (5, 4, 2), "votes": (2, 3, 3)}
    held = {name: Counter(map(tuple, target.read(name).collect())) for name in tables}
    assert held["posts"] == Counter([posts[0], posts[1], posts[2], posts[5], posts[8]]) and held["votes"] == Counter([(2, 3), (3, None)])
    removed = Counter(map(tuple, target.read("removed_rows").collect()))
    assert sum(removed.values()) == 7 and removed["posts", '{"id":3,"parent_id":9,"body":"c"}'] == 2 and removed["votes", '{"id":1,"post_id":5}'] == 2
