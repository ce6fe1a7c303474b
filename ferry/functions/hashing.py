"""Order-insensitive row fingerprints for comparing tables.

Each row is hashed column by column, with a NULL flag before every value, so a
NULL differs from every value and moving a value to another column changes the
hash. Two independent 64-bit hashes give a 128-bit row key for multiset
comparison; the checksum of a table is the exact decimal sum of the first hash
over all rows, which ignores order and adds again for a repeated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.catalog import col

H1 = "_h1"
H2 = "_h2"


def _hash_inputs(columns: list[str]) -> list[Column]:
    parts: list[Column] = []
    for name in columns:
        parts.append(col(name).isNull())
        parts.append(col(name))
    return parts


def row_hash_cols(columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes over ``columns`` in the given order."""
    parts = _hash_inputs(columns)
    return F.xxhash64(*parts), F.xxhash64(F.lit("ferry-row-key"), *parts)


def with_row_key(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``_h1`` and ``_h2`` hashing the named columns (default: all)."""
    h1, h2 = row_hash_cols(columns or df.columns)
    return df.select("*", h1.alias(H1), h2.alias(H2))


def checksum_col(h1: Column) -> Column:
    """Exact, order-insensitive sum of 64-bit row hashes as decimal(38,0)."""
    return F.coalesce(F.sum(h1.cast("decimal(20,0)")), F.lit(0).cast("decimal(20,0)")).cast("decimal(38,0)")
