"""Change logs against a plain replay; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ferry.plans.refresh import apply_changes, upsert
from ferry.sinks.target import Target
from ferry.streaming import copy as streams

SCHEMA = "id long, last_activity_date timestamp_ntz, last_edit_date timestamp_ntz, score int, body string, is_delete boolean"


def _log(seed, events=400, ids=60):
    draw = random.Random(seed)
    moment = lambda: dt.datetime(2013, 1, 1) + dt.timedelta(days=draw.randrange(30))
    rows = []
    for _ in range(events):
        deleted = draw.random() < 0.3
        # A delete's other columns don't count.
        rows.append((draw.randrange(ids), moment(), None if draw.random() < 0.5 else moment(), draw.randrange(5), draw.choice(["", "a", "b"]), deleted))
    return rows


def _replayed(rows):
    """The row of each id whose latest event is no delete."""
    low = dt.datetime.min
    latest = {}
    for row in rows:
        rank = (row[1], row[5], row[2] or low, row[3], row[4])
        if row[0] not in latest or rank > latest[row[0]][0]:
            latest[row[0]] = rank, row
    return sorted(row[:5] for _, row in latest.values() if not row[5])


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_repeats_give_the_latest_events(spark, workdir, seed):
    rows = _log(seed)
    target = Target(spark, workdir)
    draw = random.Random(seed)
    batches = [rows[i : i + 100] for i in range(0, 400, 100)]
    batches.append(draw.sample(rows, 50))
    draw.shuffle(batches)
    for batch in batches:
        held = apply_changes(target, "posts", spark.createDataFrame(batch, SCHEMA))
    assert sorted(map(tuple, held.collect())) == _replayed(rows)


def test_a_delete_outlives_its_batch(spark, workdir):
    day = [dt.datetime(2013, 1, d) for d in range(1, 6)]
    target = Target(spark, workdir)

    def apply(*rows):
        return sorted(r["id"] for r in apply_changes(target, "posts", spark.createDataFrame(rows, SCHEMA)).collect())

    assert apply((1, day[1], None, 0, "a", False), (2, day[1], None, 0, "b", None)) == [1, 2]
    assert apply((1, day[2], None, None, None, True)) == [2]
    assert apply((1, day[2], None, 9, "same moment", False)) == [2]
    old = spark.createDataFrame([(1, day[1], None, 5, "late")], SCHEMA.replace(", is_delete boolean", ""))
    assert [r["id"] for r in upsert(target, "posts", old).collect()] == [2]
    target.compact("posts")
    assert apply((1, day[1], None, 5, "later still", False), (2, day[4], None, None, None, True)) == []
    assert apply((1, day[3], None, 0, "back", False)) == [1]
    # Dealt into more buckets, the marks come along.
    assert [r["id"] for r in upsert(target, "posts", old.withColumn("id", F.lit(2)), buckets=40).collect()] == [1]


class _Stopped(Target):
    """A target that stops its job at a given commit, before or after it counts."""

    def __init__(self, spark, root, at, after):
        super().__init__(spark, root)
        self.left, self.after = at, after

    def replace_partitioned_slots(self, *args, **kwargs):
        self.left -= 1
        if self.left == 0 and not self.after:
            raise InterruptedError
        done = super().replace_partitioned_slots(*args, **kwargs)
        if self.left == 0:
            raise InterruptedError
        return done


@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_stream_goes_on_where_it_was(spark, workdir, after):
    rows = _log(3, events=120, ids=20)
    schema = spark.createDataFrame([], SCHEMA).schema
    for i in range(4):
        spark.createDataFrame(rows[i * 30 : (i + 1) * 30], SCHEMA).coalesce(1).write.parquet(f"{workdir}/log/{i}")

    def run(target):
        return streams.stream_changes(spark, f"{workdir}/log/*", schema, "posts", target, f"{workdir}/progress", max_files_per_trigger=1)

    with pytest.raises(Exception, match="InterruptedError"):
        run(_Stopped(spark, f"{workdir}/target", 2, after))
    assert sorted(map(tuple, run(Target(spark, f"{workdir}/target")).collect())) == _replayed(rows)


def test_compacting_keeps_feeds_apart(spark, workdir):
    target = Target(spark, workdir)
    rows = spark.range(10)
    target.create("t", rows.schema)
    target.start_feed("t", "feed=a", "first")
    for batch in range(4):
        target.replace_slot("t", f"feed=a/batch={batch}", rows)
    target.append("t", rows)
    target.append("t", rows)
    target.compact("t")
    assert len(target.segments("t")) == 3 and target.read("t").count() == 60
    target.replace_slot("t", "feed=a/batch=3", rows)  # sent again after a stop
    assert target.read("t").count() == 60
    target.start_feed("t", "feed=a", "second")
    assert target.read("t").count() == 20
