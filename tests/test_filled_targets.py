"""Copies into targets that already hold data, and rows that are hard to place."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import jobs
from ferry.operators.ranges import approx_key_ranges
from ferry.plans import copy, keyset, ranged, staged
from ferry.sinks.target import Target
from ferry.sources.csv import scan_csv
from ferry.sources.files import ParquetSource


def test_direct_staged_and_ranged_copies_share_one_target(spark, small_dir, workdir):
    source, target = ParquetSource(spark, small_dir), Target(spark, f"{workdir}/target")
    specs = {t: source.specs()[t] for t in ("badges", "posts")}
    rows = {t: source.read(t).count() for t in specs}

    def held():
        return {t: target.read(t).count() for t in specs}

    copy.copy_table(source, target, specs["badges"])
    copy.reload_truncate(source, target, specs["posts"])
    assert held() == rows
    staged.replicate_via_files(source, target, specs)
    assert held() == rows
    assert "content_license" in target.schema("posts").fieldNames()
    for n in (4, 2):
        ranged.replicate_by_ranges(source, target, specs["badges"], n)
        assert held() == rows
    copy.replicate_direct(source, target, {"badges": specs["badges"]})
    copy.reload_truncate(source, target, specs["posts"])
    assert held() == rows
    assert target.read("posts").where("content_license IS NOT NULL").count() == source.read("posts").where("content_license IS NOT NULL").count()


def _with_keyless_badges(spark, small_dir, workdir):
    """The badges and descriptors in a folder of their own, three badges without an id."""
    source = ParquetSource(spark, small_dir)
    spark.read.parquet(source.path("source_columns")).write.parquet(f"{workdir}/in/source_columns.parquet")
    badges = source.read("badges")
    low = [r[0] for r in badges.select("id").orderBy("id").limit(3).collect()]
    badges.withColumn("id", F.when(~F.col("id").isin(low), F.col("id"))).write.parquet(f"{workdir}/in/badges.parquet")
    return ParquetSource(spark, f"{workdir}/in"), badges.count()


def test_rows_without_a_key_are_copied(spark, small_dir, workdir):
    source, rows = _with_keyless_badges(spark, small_dir, workdir)
    spec = source.specs()["badges"]
    target = Target(spark, f"{workdir}/target")
    report = staged.replicate_via_files(source, target, {"badges": spec}).first()
    assert (report["status"], report["target_rows"]) == ("loaded", rows)
    other = Target(spark, f"{workdir}/keyset")
    keyset.copy_keyset(source, other, spec, chunk_size=20, max_chunks=2)
    last = keyset.copy_keyset(source, other, spec, chunk_size=20).orderBy(F.desc("chunk_num")).first()
    assert other.read("badges").count() == rows and last["pct_done"] == 100.0


def test_streams_neither_lose_nor_double_rows(spark, small_dir, workdir):
    rows = ParquetSource(spark, small_dir).read("votes").count()
    for _ in range(2):
        assert jobs.stream_append_votes(spark, small_dir, target_dir=f"{workdir}/a").count() == rows
    # A lost checkpoint starts the feed over.
    assert jobs.stream_append_votes(spark, small_dir, target_dir=f"{workdir}/a", checkpoint=f"{workdir}/new").count() == rows
    # A second feed adds its rows.
    ParquetSource(spark, small_dir).read("votes").limit(5).write.parquet(f"{workdir}/b/votes.parquet")
    spark.read.parquet(f"{small_dir}/source_columns.parquet").write.parquet(f"{workdir}/b/source_columns.parquet")
    assert jobs.stream_append_votes(spark, f"{workdir}/b", target_dir=f"{workdir}/a", checkpoint=f"{workdir}/second").count() == rows + 5


def test_ranges_around_a_heavy_key_keep_keys_of_their_own(spark):
    heavy = spark.range(1, 1001).union(spark.range(5000).select(F.lit(500).cast("long")))
    ranges = [tuple(r) for r in approx_key_ranges(heavy, 4).select("min_id", "max_id", "row_count").collect()]
    assert len(ranges) == 4 and all(low <= high for low, high, _ in ranges)
    assert all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:])) and sum(r[2] for r in ranges) == 6000


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_csv_values_fail(spark, workdir, ansi):
    spark.createDataFrame([("7",), ("seven",)], "v string").coalesce(1).write.text(f"{workdir}/csv")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="not a int"):
            scan_csv(spark, f"{workdir}/csv", T.StructType([T.StructField("v", T.IntegerType())])).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
