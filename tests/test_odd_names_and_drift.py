import datetime as dt

import pytest

from ferry.plans import copy, staged
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource

# Column names that need quoting everywhere: mixed case, a space, a dot and a reserved word.
COLUMNS = [("Id", "bigint", None, "NO", 1, 1), ("Display Name", "nvarchar", 10, "NO", 0, None), ("a.b", "int", None, "YES", 0, None), ("select", "datetime", None, "NO", 0, None)]


def _make_source(spark, root, extra_column=False, drop_column=None):
    rows = [(i, f"n{i}" if i % 3 else "", i * 10, dt.datetime(2012, 1, 1, 0, 0, i, 123000)) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "`Id` long, `Display Name` string, `a.b` int, `select` timestamp_ntz")
    if extra_column:
        df = df.withColumn("added later", df["`a.b`"] * 2)
    if drop_column:
        df = df.drop(drop_column)
    df.write.mode("overwrite").parquet(f"{root}/Things.parquet")
    desc = [("Things", c, i + 1, t, n, nl, ident, pk, None, None) for i, (c, t, n, nl, ident, pk) in enumerate(COLUMNS)]
    spark.createDataFrame(
        desc,
        "table_name string, column_name string, ordinal_position int, data_type string, char_len int, is_nullable string, "
        "is_identity int, pk_position int, num_prec int, num_scale int",
    ).write.mode("overwrite").parquet(f"{root}/source_columns.parquet")
    return ParquetSource(spark, root)


def test_odd_names_survive_direct_and_staged_copies(spark, workdir):
    src = _make_source(spark, f"{workdir}/src")
    specs = src.specs()
    direct, files = Target(spark, f"{workdir}/d"), Target(spark, f"{workdir}/f")
    report = copy.replicate_direct(src, direct, specs).collect()[0]
    assert report["status"] == "loaded" and report["next_id"] == 8
    staged.replicate_via_files(src, files, specs, staging=f"{workdir}/stage", chunk_size=3)
    a = sorted(map(tuple, direct.read("Things").collect()))
    b = sorted(map(tuple, files.read("Things").collect()))
    assert a == b
    assert direct.read("Things").columns == ["Id", "Display Name", "a.b", "select"]
    assert a[2][1] is None and a[0][3] == dt.datetime(2012, 1, 1, 0, 0, 1)


def test_truncate_ignores_new_columns_and_fails_on_lost_ones(spark, workdir):
    src = _make_source(spark, f"{workdir}/src", extra_column=True)
    spec = src.specs()["Things"]
    tgt = Target(spark, f"{workdir}/t")
    out = copy.reload_truncate(src, tgt, spec)
    assert out.columns == ["Id", "Display Name", "a.b", "select"] and out.count() == 7
    lost = _make_source(spark, f"{workdir}/src2", drop_column="a.b")
    before = tgt.manifest("Things")["version"]
    with pytest.raises(ValueError):
        copy.reload_truncate(lost, tgt, lost.specs()["Things"])
    assert tgt.manifest("Things")["version"] == before


def test_recreate_follows_the_source(spark, workdir):
    src = _make_source(spark, f"{workdir}/src", extra_column=True)
    spec = src.specs()["Things"]
    tgt = Target(spark, f"{workdir}/t")
    out = copy.reload_recreate(src, tgt, spec)
    assert out.columns == ["Id", "Display Name", "a.b", "select", "added later"]
    assert tgt.identity_next("Things") == 8
