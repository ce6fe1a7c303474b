import datetime as dt

from pyspark.sql import types as T

from ferry.catalog import specs_from_rows
from ferry.functions.encode import encode_text_rows
from ferry.functions.normalize import conform_types, empty_to_null, normalize, project_to_target, truncate_timestamps

import pytest


def test_empty_text_only_becomes_null(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "NULL"), (5, " x ")], "id bigint, s string")
    out = dict(empty_to_null(df).collect())
    assert out == {1: None, 2: None, 3: " ", 4: "NULL", 5: " x "}
    assert sorted(empty_to_null(empty_to_null(df)).collect()) == sorted(empty_to_null(df).collect())


def test_timestamps_are_cut_not_rounded(spark):
    df = spark.createDataFrame([(dt.datetime(2013, 12, 31, 23, 59, 59, 997000),), (None,)], "ts timestamp_ntz")
    out = [r[0] for r in truncate_timestamps(df).collect()]
    assert dt.datetime(2013, 12, 31, 23, 59, 59) in out and None in out


def test_truncation_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 997000),)], "ts timestamp_ntz")
        assert truncate_timestamps(df).collect()[0][0] == dt.datetime(2024, 3, 10, 2, 30, 0)
        text = encode_text_rows(df).collect()[0][0]
        assert text == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_encode_booleans_binary_integers(spark):
    df = spark.createDataFrame(
        [(True, bytearray(b"\x01\xff"), -5, "a"), (False, None, 7, ""), (None, None, None, None)],
        "b boolean, bin binary, n int, s string",
    )
    out = encode_text_rows(df).collect()
    assert tuple(out[0]) == ("t", "\\x01ff", "-5", "a")
    assert tuple(out[1]) == ("f", None, "7", None)
    assert tuple(out[2]) == (None, None, None, None)


def _spec():
    rows = [
        ("t", "id", 1, "bigint", None, "NO", 1, 1),
        ("t", "name", 2, "nvarchar", 5, "NO", 0, None),
        ("t", "tiny", 3, "tinyint", None, "NO", 0, None),
        ("t", "flag", 4, "bit", None, "YES", 0, None),
        ("t", "at", 5, "datetime", None, "NO", 0, None),
    ]
    return specs_from_rows(
        [dict(table_name=a, column_name=b, ordinal_position=c, data_type=d, char_len=e, is_nullable=f, is_identity=g, pk_position=h) for a, b, c, d, e, f, g, h in rows]
    )["t"]


def test_conform_and_normalize(spark):
    spec = _spec()
    df = spark.createDataFrame(
        [(255, "", 1, True, dt.datetime(2020, 1, 1, 0, 0, 1, 500000), "extra")],
        "tiny int, name string, id long, flag boolean, at timestamp_ntz, more string",
    )
    conformed = conform_types(df, spec)
    assert conformed.columns == ["id", "name", "tiny", "flag", "at"]
    assert conformed.schema["tiny"].dataType == T.ShortType()
    row = conformed.collect()[0]
    assert row["tiny"] == 255 and row["name"] == "" and row["at"].microsecond == 500000
    normal = normalize(df, spec).collect()[0]
    assert normal["name"] is None and normal["at"] == dt.datetime(2020, 1, 1, 0, 0, 1)
    again = normalize(normalize(df, spec), spec).collect()
    assert again == normalize(df, spec).collect()


def test_project_to_target_fails_on_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "`a.b` long, `Mixed Case` string")
    assert project_to_target(df, ["Mixed Case", "a.b"]).columns == ["Mixed Case", "a.b"]
    with pytest.raises(ValueError):
        project_to_target(df, ["a.b", "missing"])
