import datetime as dt

from pyspark.sql import functions as F

from ferry.operators.dedupe import latest_per_key, merge_latest
from ferry.plans import copy, keyset, ranged, refresh, staged
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource
from ferry.streaming import copy as streams


def _source(spark, small_dir):
    src = ParquetSource(spark, small_dir)
    return src, src.specs()


def test_direct_refresh_is_repeatable_and_rejects_whole_tables(spark, small_dir, workdir):
    src, specs = _source(spark, small_dir)
    tgt = Target(spark, f"{workdir}/direct")
    first = {r["table_name"]: tuple(r) for r in copy.replicate_direct(src, tgt, specs).collect()}
    second = {r["table_name"]: tuple(r) for r in copy.replicate_direct(src, tgt, specs).collect()}
    assert first == second
    for name, row in first.items():
        if row[4] == "loaded":
            assert row[1] == row[2] == tgt.read(name).count()
            assert tgt.identity_next(name) == row[3]
        else:
            assert row[2] == 0 and tgt.read(name).count() == 0


def test_direct_and_staged_targets_are_identical(spark, small_dir, workdir):
    src, specs = _source(spark, small_dir)
    a, b = Target(spark, f"{workdir}/a"), Target(spark, f"{workdir}/b")
    direct = {r["table_name"]: r["status"] for r in copy.replicate_direct(src, a, specs).collect()}
    report = staged.replicate_via_files(src, b, specs, staging=f"{workdir}/stage", chunk_size=50)
    files = {r["table_name"]: r for r in report.collect()}
    assert all(r["chunk_files"] == -(-max(r["source_rows"], 1) // 50) for r in files.values())
    cmp = {r["table_name"]: r for r in refresh.compare_targets(spark, a, b).collect()}
    # Repeated keys reject a direct load but only warn in the staged one.
    both = [t for t in specs if direct[t] == "loaded" and files[t]["status"] == "loaded"]
    assert both and all(cmp[t]["identical"] for t in both)
    for t in specs:
        if direct[t] == "rejected" and files[t]["status"] == "loaded":
            assert files[t]["duplicate_keys"] > 0
    again = staged.replicate_via_files(src, b, specs, staging=f"{workdir}/stage2", chunk_size=50)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in report.collect())


def test_keyset_resume_gives_an_uninterrupted_copy(spark, small_dir, workdir):
    src, specs = _source(spark, small_dir)
    spec = specs["votes"]
    tgt = Target(spark, f"{workdir}/k")
    keyset.copy_keyset(src, tgt, spec, chunk_size=100, max_chunks=2)
    assert tgt.read("votes").count() < src.read("votes").count()
    report = keyset.copy_keyset(src, tgt, spec, chunk_size=100).collect()
    assert report[-1]["pct_done"] == 100.0
    keyset.copy_keyset(src, tgt, spec, chunk_size=100)
    from ferry.functions.normalize import normalize

    expected = normalize(src.scan(spec), spec)
    assert tgt.read("votes").exceptAll(expected).count() == 0 and expected.exceptAll(tgt.read("votes")).count() == 0


def test_failed_range_retry_leaves_other_ranges(spark, small_dir, workdir):
    src, specs = _source(spark, small_dir)
    spec = specs["posts"]
    tgt = Target(spark, f"{workdir}/r")
    ranged.replicate_by_ranges(src, tgt, spec, 4, validate=False, only=[1, 2, 4])
    before = {s.slot: s.path for s in tgt.segments("posts")}
    third = [b for b in ranged.table_ranges(src, spec, 4) if b[0] == 3][0]
    ranged.retry_range(src, tgt, spec, third)
    ranged.retry_range(src, tgt, spec, third)
    after = {s.slot: s.path for s in tgt.segments("posts")}
    assert {k: v for k, v in after.items() if k != "range=3"} == before
    assert tgt.read("posts").count() == src.read("posts").count()


def test_validated_refresh_publishes_only_passing_tables(spark, small_dir, workdir):
    src, specs = _source(spark, small_dir)
    tgt = Target(spark, f"{workdir}/v")
    for name, spec in specs.items():
        tgt.replace(name, src.scan(spec).limit(0))
    report = refresh.validated_refresh(src, tgt, specs).collect()
    published = {r["table_name"]: r["published"] for r in report}
    for name, ok in published.items():
        assert (tgt.read(name).count() > 0) == (ok and src.read(name).count() > 0)


def test_merge_keeps_latest_and_is_idempotent(spark):
    t0, t1 = dt.datetime(2012, 1, 1), dt.datetime(2013, 1, 1)
    schema = "id long, last_activity_date timestamp_ntz, last_edit_date timestamp_ntz, score int, body string"
    current = spark.createDataFrame([(1, t1, None, 1, "new"), (2, t0, None, 1, "keep")], schema)
    stale = spark.createDataFrame([(1, t0, t0, 9, "stale"), (3, t0, None, 0, "added"), (3, t0, t0, 0, "edited")], schema)
    merged = merge_latest(current, stale)
    got = sorted((r["id"], r["body"]) for r in merged.collect())
    assert got == [(1, "new"), (2, "keep"), (3, "edited")]
    assert sorted(merge_latest(merged, stale).collect()) == sorted(merged.collect())
    assert sorted(latest_per_key(merged).collect()) == sorted(merged.collect())


def test_streams_survive_restarts_without_doubles(spark, workdir):
    schema = "id long, post_id long, user_id long, bounty_amount int, vote_type_id long, creation_date timestamp_ntz"
    landing = f"{workdir}/landing"
    rows = [(i, i % 3, None, None, 2, dt.datetime(2010, 1, 1, 0, 0, 0, 500)) for i in range(40)]
    batches = [rows[:15], rows[15:30] + rows[:3], rows[30:]]
    from ferry.catalog import specs_from_rows

    spec = specs_from_rows(
        [
            dict(table_name="votes", column_name=c, ordinal_position=i + 1, data_type=t, is_nullable="YES", is_identity=int(c == "id"), pk_position=1 if c == "id" else None)
            for i, (c, t) in enumerate([("id", "bigint"), ("post_id", "bigint"), ("user_id", "bigint"), ("bounty_amount", "int"), ("vote_type_id", "bigint"), ("creation_date", "datetime")])
        ]
    )["votes"]
    tgt = Target(spark, f"{workdir}/t")
    ck = f"{workdir}/ck"
    spark.createDataFrame(batches[0], schema).write.parquet(f"{landing}/b0")
    out = streams.stream_append(spark, f"{landing}/*", spark.createDataFrame([], schema).schema, spec, tgt, ck)
    assert out.count() == 15
    spark.createDataFrame(batches[1], schema).write.parquet(f"{landing}/b1")
    spark.createDataFrame(batches[2], schema).write.parquet(f"{landing}/b2")
    out = streams.stream_append(spark, f"{landing}/*", spark.createDataFrame([], schema).schema, spec, tgt, ck, max_files_per_trigger=1)
    assert out.count() == 43
    out = streams.stream_append(spark, f"{landing}/*", spark.createDataFrame([], schema).schema, spec, tgt, ck)
    assert out.count() == 43
    assert out.where(F.col("creation_date") != F.lit(dt.datetime(2010, 1, 1))).count() == 0

    dd = Target(spark, f"{workdir}/d")
    got = streams.stream_dedupe(spark, f"{landing}/*", spark.createDataFrame([], schema).schema, "votes", dd, f"{workdir}/ck2")
    assert got.count() == 40 and got.select("id").distinct().count() == 40


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, workdir):
    t0, t1, t2 = dt.datetime(2011, 1, 1), dt.datetime(2012, 1, 1), dt.datetime(2013, 1, 1)
    schema = "id long, last_activity_date timestamp_ntz, last_edit_date timestamp_ntz, score int, body string"
    base = spark.createDataFrame([(i, t0, None, 0, f"v0-{i}") for i in range(200)], schema)
    tgt = Target(spark, f"{workdir}/u")
    refresh.upsert(tgt, "posts", base, buckets=8)
    before = {s.slot: s.path for s in tgt.segments("posts")}
    assert len(before) == 8
    batch = spark.createDataFrame([(3, t2, None, 1, "new"), (3, t1, None, 5, "older"), (500, t1, None, 0, "added"), (7, dt.datetime(2000, 1, 1), None, 9, "stale")], schema)
    out = refresh.upsert(tgt, "posts", batch)
    got = {r["id"]: r["body"] for r in out.collect()}
    assert len(got) == 201 and got[3] == "new" and got[500] == "added" and got[7] == "v0-7"
    after = {s.slot: s.path for s in tgt.segments("posts")}
    changed = {k for k in after if after[k] != before.get(k)}
    assert 1 <= len(changed) <= 3
    again = refresh.upsert(tgt, "posts", batch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_stream_state_survives_restarts(spark, workdir):
    schema_str = "id long, last_activity_date timestamp_ntz, last_edit_date timestamp_ntz, score int, body string"
    schema = spark.createDataFrame([], schema_str).schema
    t0, t1 = dt.datetime(2012, 1, 1), dt.datetime(2013, 1, 1)
    landing = f"{workdir}/posts"
    spark.createDataFrame([(1, t0, None, 0, "a"), (2, t1, None, 0, "b")], schema).write.parquet(f"{landing}/f0")
    tgt = Target(spark, f"{workdir}/t")
    streams.stream_dedupe(spark, f"{landing}/*", schema, "dedup", tgt, f"{workdir}/ck-d")
    streams.stream_upsert(spark, f"{landing}/*", schema, "latest", tgt, f"{workdir}/ck-u")
    streams.stream_row_counts(spark, {"posts": (f"{landing}/*", schema)}, tgt, f"{workdir}/ck-c")
    # After a restart: a late copy of id 1, a newer version of id 1, an older version of id 2, and a new id.
    spark.createDataFrame([(1, t0, None, 0, "a"), (1, t1, None, 0, "a2"), (2, t0, None, 9, "old"), (3, t0, None, 0, "c")], schema).write.parquet(
        f"{landing}/f1"
    )
    dedup = streams.stream_dedupe(spark, f"{landing}/*", schema, "dedup", tgt, f"{workdir}/ck-d")
    assert sorted(r["id"] for r in dedup.collect()) == [1, 2, 3]
    latest = streams.stream_upsert(spark, f"{landing}/*", schema, "latest", tgt, f"{workdir}/ck-u")
    assert sorted((r["id"], r["body"]) for r in latest.collect()) == [(1, "a2"), (2, "b"), (3, "c")]
    counts = streams.stream_row_counts(spark, {"posts": (f"{landing}/*", schema)}, tgt, f"{workdir}/ck-c").collect()
    assert [(r["rows_seen"], r["max_id"]) for r in counts] == [(6, 3)]
    again = streams.stream_row_counts(spark, {"posts": (f"{landing}/*", schema)}, tgt, f"{workdir}/ck-c").collect()
    assert [(r["rows_seen"], r["max_id"]) for r in again] == [(6, 3)]


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from ferry.__main__ import available, main

    assert {"replicate_direct", "check_foreign_keys", "table_row_counts"} <= set(available())
    assert main(["--list"]) == 0
    assert main(["table_row_counts", small_dir]) == 0
    assert "vote_types" in capsys.readouterr().out
