"""Load-ready text for every column, and the CSV record built from it.

The load format is headerless UTF-8 CSV: fields separated by commas, a field
quoted with double quotes (inner quotes doubled) only when it holds a comma, a
quote, CR or LF, and NULL or '' written as an empty unquoted field. Records are
built as one string per row with built-in expressions, so the bytes written are
known exactly and can be measured during the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import col
from ferry.functions.normalize import TIMESTAMP_TYPES, empty_to_null_col, truncate_timestamp_col

RECORD = "record"


def text_col(c: Column, dtype: T.DataType) -> Column:
    """Render one value as load-ready text; NULL stays NULL."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("t")).when(~c, F.lit("f"))
    if isinstance(dtype, TIMESTAMP_TYPES):
        # 'YYYY-MM-DD HH:MM:SS': the cast of a whole-second zone-less value has no fraction.
        return truncate_timestamp_col(c).cast(T.TimestampNTZType()).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    if isinstance(dtype, T.StringType):
        return empty_to_null_col(c)
    return c.cast("string")


def encode_text_rows(df: DataFrame) -> DataFrame:
    """Every column as a string of the same name, in load-ready form."""
    return df.select(*[text_col(col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def csv_field(text: Column) -> Column:
    """Quote a text field only when it must be; NULL becomes an empty field."""
    needs_quotes = text.contains(",") | text.contains('"') | text.contains("\r") | text.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_record_col(df: DataFrame) -> Column:
    """One CSV record (without its line ending) for each row of ``df``."""
    fields = [csv_field(text_col(col(f.name), f.dataType)) for f in df.schema.fields]
    return F.concat_ws(",", *fields)


def with_record(df: DataFrame, line_end: str = "\n") -> DataFrame:
    """Add the ``record`` text and its encoded size in bytes, line ending included."""
    rec = csv_record_col(df)
    return df.select(
        "*",
        rec.alias(RECORD),
        (F.octet_length(rec) + F.lit(len(line_end.encode("utf-8")))).cast("bigint").alias("record_bytes"),
    )
