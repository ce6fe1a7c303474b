import pytest

from ferry.catalog import ForeignKey, specs_from_rows
from ferry.operators import checks


def _spec(pk=("id",)):
    cols = [("id", 1, "bigint", None, "NO"), ("part", 2, "int", None, "NO"), ("name", 3, "nvarchar", 4, "NO"), ("n", 4, "tinyint", None, "YES")]
    rows = [
        dict(table_name="t", column_name=c, ordinal_position=o, data_type=d, char_len=l, is_nullable=nl, is_identity=int(c == "id"),
             pk_position=(pk.index(c) + 1 if c in pk else None))
        for c, o, d, l, nl in cols
    ]
    return specs_from_rows(rows)


DATA = [(1, 1, "abcd", 0), (1, 1, "abcd  ", 255), (2, None, " abcd", 256), (None, 2, None, -1), (3, 3, "ab", None)]


def test_primary_key_modes(spark):
    df = spark.createDataFrame(DATA, "id long, part int, name string, n int")
    report = checks.check_primary_key(spark, _spec(), {"t": df}).collect()[0]
    assert (report["null_keys"], report["duplicate_keys"], report["duplicate_rows"], report["status"]) == (1, 1, 2, "violated")
    with pytest.raises(checks.KeyViolation):
        checks.check_primary_key(spark, _spec(), {"t": df}, mode="fail")
    composite = checks.check_primary_key(spark, _spec(("id", "part")), {"t": df}).collect()[0]
    assert composite["key_columns"] == "id,part" and composite["null_keys"] == 2 and composite["duplicate_keys"] == 1
    none = checks.check_primary_key(spark, _spec(()), {"t": df}).collect()[0]
    assert none["status"] == "no_key"


def test_not_null_and_value_fit(spark):
    df = spark.createDataFrame(DATA, "id long, part int, name string, n int")
    nn = {r["column_name"]: r["null_count"] for r in checks.check_not_null(spark, _spec(), {"t": df}).collect()}
    assert nn == {"id": 1, "part": 1}
    fit = {r["column_name"]: (r["violations"], r["max_length"], r["declared"]) for r in checks.check_value_fit(spark, _spec(), {"t": df}).collect()}
    # Trailing spaces are allowed, leading ones count; tinyint holds 0..255.
    assert fit["name"] == (1, 6, "nvarchar(4)")
    assert fit["n"] == (2, None, "tinyint")


def test_foreign_keys_null_passes_and_hot_keys(spark):
    parent = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, None), (12, 3), (13, 3), (14, 1), (15, 1)], "id long, pid long")
    edge = (ForeignKey("c", "pid", "p"),)
    fk = checks.check_foreign_keys(spark, {"c": child, "p": parent}, edge).collect()[0]
    assert (fk["orphan_rows"], fk["orphan_values"]) == (2, 1)
    orphans = sorted((r["child_id"], r["missing_value"], r["occurrences"]) for r in checks.orphan_rows(spark, {"c": child, "p": parent}, edge).collect())
    assert orphans == [(12, 3, 1), (13, 3, 1)]
    hot = [(r["rank"], r["parent_value"], r["child_rows"]) for r in checks.fk_hot_keys(spark, {"c": child, "p": parent}, 1, edge).collect()]
    assert hot == [(1, 1, 3)]


def test_offending_rows_and_compaction(spark, workdir):
    from ferry.sinks.target import Target

    df = spark.createDataFrame(DATA, "id long, part int, name string, n int")
    spec = _spec()["t"]
    assert sorted(r["id"] for r in checks.null_required_rows(df, spec).collect() if r["id"] is not None) == [2]
    assert checks.null_required_rows(df, spec).count() == 2
    assert [r["name"] for r in checks.misfit_rows(df, spec).collect()] == [" abcd"]
    t = Target(spark, f"{workdir}/c")
    t.replace("t", df)
    t.append("t", df)
    assert len(t.segments("t")) == 2
    t.compact("t")
    assert len(t.segments("t")) == 1 and t.read("t").count() == 2 * len(DATA)
