from pyspark.sql import types as T

from ferry.catalog import ColumnSpec, specs_from_rows
from ferry.functions import types as ft

EXPECTED = {
    "varchar": T.StringType(), "nvarchar": T.StringType(), "char": T.StringType(), "nchar": T.StringType(),
    "text": T.StringType(), "ntext": T.StringType(), "int": T.IntegerType(), "integer": T.IntegerType(),
    "bigint": T.LongType(), "smallint": T.ShortType(), "tinyint": T.ShortType(), "bit": T.BooleanType(),
    "float": T.DoubleType(), "real": T.FloatType(), "datetime": T.TimestampNTZType(), "datetime2": T.TimestampNTZType(),
    "smalldatetime": T.TimestampNTZType(), "date": T.DateType(), "time": T.StringType(), "varbinary": T.BinaryType(),
    "binary": T.BinaryType(), "xml": T.StringType(), "uniqueidentifier": T.StringType(),
}


def test_every_source_type_maps():
    for name, expected in EXPECTED.items():
        assert ft.spark_type(name) == expected, name
        assert ft.spark_type(name.upper()) == expected, name


def test_decimal_precision_and_missing_scale():
    assert ft.spark_type("decimal", 10, 2) == T.DecimalType(10, 2)
    assert ft.spark_type("numeric", 7, None) == T.DecimalType(7, 0)


def test_unknown_types_fall_back_to_text():
    assert ft.spark_type("money") == T.StringType()
    assert ft.spark_type("datetimeoffset") == T.StringType()


def test_text_columns_are_always_nullable():
    def col(t, nullable=False, n=None):
        return ColumnSpec("c", 1, t, char_len=n, declared_nullable=nullable)

    assert col("nvarchar", n=40).nullable
    assert col("nvarchar", n=-1).nullable
    assert col("money").nullable
    assert not col("int").nullable
    assert not col("xml").nullable
    assert not col("uniqueidentifier").nullable


def test_declared_text_length():
    assert ColumnSpec("c", 1, "nvarchar", char_len=40).max_chars == 40
    assert ColumnSpec("c", 1, "nvarchar", char_len=-1).max_chars is None
    assert ColumnSpec("c", 1, "nvarchar", char_len=40).declared == "nvarchar(40)"


def test_specs_keep_ordinal_order_key_and_metadata():
    rows = [
        {"table_name": "t", "column_name": "b", "ordinal_position": 2, "data_type": "tinyint", "char_len": None,
         "num_prec": 3, "num_scale": 0, "is_nullable": "NO", "is_identity": 0, "pk_position": 2},
        {"table_name": "t", "column_name": "a", "ordinal_position": 1, "data_type": "bigint", "char_len": None,
         "num_prec": 19, "num_scale": 0, "is_nullable": "NO", "is_identity": 1, "pk_position": 1},
        {"table_name": "t", "column_name": "a", "ordinal_position": 1, "data_type": "bigint", "char_len": None,
         "num_prec": 19, "num_scale": 0, "is_nullable": "NO", "is_identity": 1, "pk_position": 1},
    ]
    spec = specs_from_rows(rows)["t"]
    assert spec.column_names == ["a", "b"]
    assert spec.key_columns == ["a", "b"]
    assert spec.identity == "a"
    field = spec.schema()["b"]
    assert field.dataType == T.ShortType()
    assert field.metadata["source_type"] == "tinyint"
