"""Source tables behind a JDBC connection.

Reads name their columns explicitly (the descriptor column list) and read
key ranges with one predicate each, so Spark opens one connection and one task
per range. Credentials and driver options are supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.catalog import TableSpec


def _quote_sql(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_table(spark: SparkSession, url: str, table: str, spec: TableSpec | None = None, fetchsize: int = 10_000, **options) -> DataFrame:
    """Read a table (all rows, unordered) with an explicit column list when a spec is given."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetchsize)
    for k, v in options.items():
        reader = reader.option(k, v)
    if spec is not None:
        cols = ", ".join(_quote_sql(c) for c in spec.column_names)
        reader = reader.option("query", f"SELECT {cols} FROM {table}")
    else:
        reader = reader.option("dbtable", table)
    return reader.load()


def range_predicates(key: str, bounds) -> list[str]:
    """One inclusive ``BETWEEN`` predicate per range, and ``IS NULL`` for range 0."""
    k = _quote_sql(key)
    out = []
    for num, lo, hi in bounds:
        if lo is None and hi is None:
            out.append(f"{k} IS NULL")
        else:
            out.append(f"{k} BETWEEN {int(lo)} AND {int(hi)}")
    return out


def read_key_ranges(
    spark: SparkSession, url: str, table: str, key: str, bounds, properties: dict | None = None
) -> DataFrame:
    """Read a table as disjoint key ranges, one JDBC reader (task) per range."""
    props = {"fetchsize": "10000", **(properties or {})}
    return spark.read.jdbc(url, table, predicates=range_predicates(key, bounds), properties=props)


def read_query(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """Run a query in the source database (for catalog lookups or pushed-down aggregates)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()



