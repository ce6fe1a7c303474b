"""Target tables behind a JDBC connection.

Spark's JDBC writer commits per partition, so a whole-table refresh here is
only as atomic as the database makes it; the Parquet target in
``ferry.sinks.target`` is the store that publishes atomically. These helpers
cover bulk appends and truncate-and-reload into an existing definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append(df: DataFrame, url: str, table: str, batchsize: int = 10_000, **options) -> None:
    """Bulk-append rows to an existing table, matching columns by name."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def reload_truncate(df: DataFrame, url: str, table: str, batchsize: int = 10_000, **options) -> None:
    """Replace the rows of an existing table, keeping its definition (TRUNCATE, then insert)."""
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("truncate", "true")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batchsize)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def reload_recreate(df: DataFrame, url: str, table: str, column_types: str | None = None, batchsize: int = 10_000, **options) -> None:
    """Drop and recreate the table from ``df``'s schema (optionally with explicit column types)."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table).option("batchsize", batchsize)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
