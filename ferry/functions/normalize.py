"""Column expressions that bring source rows to their target form.

Every transform is a single ``select`` of built-in expressions, so it stays in
whole-stage code generation and fuses with the scan and the write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import TableSpec, col

TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)


def empty_to_null_col(c: Column) -> Column:
    """NULL for a zero-length string; spaces, 'NULL' and padded text are kept."""
    return F.nullif(c, F.lit(""))


def truncate_timestamp_col(c: Column) -> Column:
    """Cut a timestamp to the whole second at or before it.

    The fraction is subtracted as a day-time interval, which moves the wall-clock
    value directly and never passes through the session time zone, unlike
    ``date_trunc`` on a zone-less timestamp.
    """
    seconds = F.extract(F.lit("SECOND"), c)
    fraction = seconds - F.floor(seconds)
    return c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn '' into NULL in every string column; other columns pass through."""
    return df.select(
        *[
            empty_to_null_col(col(f.name)).alias(f.name, metadata=f.metadata)
            if isinstance(f.dataType, T.StringType)
            else col(f.name)
            for f in df.schema.fields
        ]
    )


def truncate_timestamps(df: DataFrame) -> DataFrame:
    """Drop fractional seconds from every timestamp column."""
    return df.select(
        *[
            truncate_timestamp_col(col(f.name)).alias(f.name, metadata=f.metadata)
            if isinstance(f.dataType, TIMESTAMP_TYPES)
            else col(f.name)
            for f in df.schema.fields
        ]
    )


def project_to_target(df: DataFrame, target_columns: list[str]) -> DataFrame:
    """Select the target's columns by exact name, in target order.

    Extra source columns are dropped; a target column the source lacks is an
    error raised before any data is read.
    """
    present = set(df.columns)
    missing = [c for c in target_columns if c not in present]
    if missing:
        raise ValueError(f"source lacks target columns: {', '.join(missing)}")
    return df.select(*[col(c) for c in target_columns])


def conform_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the described columns to their mapped types, in ordinal order.

    Values are only cast: no trimming, no '' to NULL and no truncation of time.
    Each output field carries its source type and length as metadata.
    """
    project_to_target(df, spec.column_names)
    return df.select(
        *[col(c.name).cast(c.spark_type).alias(c.name, metadata=c.metadata) for c in spec.columns]
    )


def normalize_columns(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Expressions for the parity copy: conform, '' to NULL, whole seconds."""
    out = []
    for c in spec.columns:
        e = col(c.name).cast(c.spark_type)
        if isinstance(c.spark_type, T.StringType):
            e = empty_to_null_col(e)
        elif isinstance(c.spark_type, TIMESTAMP_TYPES):
            e = truncate_timestamp_col(e)
        out.append(e.alias(c.name, metadata=c.metadata))
    return out


def normalize(df: DataFrame, spec: TableSpec, extra: str = "drop") -> DataFrame:
    """Apply the full parity normalisation to one table.

    ``extra='drop'`` keeps only described columns (direct copy). ``extra='keep'``
    appends undescribed source columns after them, '' to NULL for text and whole
    seconds for time, as a recreated target picks them up.
    """
    project_to_target(df, spec.column_names)
    cols = normalize_columns(df, spec)
    if extra == "keep":
        described = set(spec.column_names)
        for f in df.schema.fields:
            if f.name in described:
                continue
            e = col(f.name)
            if isinstance(f.dataType, T.StringType):
                e = empty_to_null_col(e)
            elif isinstance(f.dataType, TIMESTAMP_TYPES):
                e = truncate_timestamp_col(e)
            cols.append(e.alias(f.name))
    return df.select(*cols)


def target_schema(spec: TableSpec, df: DataFrame | None = None, extra: str = "drop") -> T.StructType:
    """Schema a normalised table is published with."""
    fields = list(spec.schema().fields)
    if extra == "keep" and df is not None:
        described = set(spec.column_names)
        fields += [T.StructField(f.name, f.dataType, True) for f in df.schema.fields if f.name not in described]
    return T.StructType(fields)
