"""Finds the keys of tables from their rows alone.

Trying every set of columns takes too many passes. Instead, each set that turns out not to be a
key yields two rows that share it. Whatever else these rows share can't be part of a key by
itself either, so one example rules out many sets at once. The smallest sets that no example
rules out are tried next, until all of them hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fsutil
from ferry.catalog import TableSpec, col
from ferry.functions.hashing import H1, H2, row_hash_cols
from ferry.parallel import run_parallel

KEYS_SCHEMA = "table_name string, key_columns string, column_count int, declared boolean"
#: Sets of columns tried in one pass over a table.
SETS_IN_PASS = 32

Columns = frozenset[str]


def _shared_columns(rows: DataFrame, columns: list[str], tried: list[Columns]) -> list[Columns]:
    """For each set of columns that is no key, all columns that some rows with equal values there share."""
    hashes = [F.struct(F.lit(i).alias("tried"), *(h.alias(name) for h, name in zip(row_hash_cols(sorted(s)), (H1, H2)))) for i, s in enumerate(tried)]
    each = rows.select(F.struct(*map(col, columns)).alias("row"), F.explode(F.array(*hashes)).alias("hashed")).select("row", "hashed.*")
    counted = each.groupBy("tried", H1, H2).agg(F.count("*").alias("n")).where("n > 1")
    # The smallest group tends to share the most columns. There is one example for each set tried.
    example = counted.groupBy("tried").agg(F.min(F.struct("n", H1, H2)).alias("e")).select("tried", f"e.{H1}", f"e.{H2}")
    group = each.join(F.broadcast(example), ["tried", H1, H2]).groupBy("tried")
    shared = group.agg(*[(F.min(F.col("row")[c]) == F.max(F.col("row")[c])).alias(f"same_{i}") for i, c in enumerate(columns)])
    return [frozenset(c for i, c in enumerate(columns) if found[f"same_{i}"]) for found in shared.collect()]


def _without(keys: set[Columns], shared: Columns, columns: list[str]) -> set[Columns]:
    """The smallest sets that contain one of ``keys`` and don't lie within ``shared``."""
    kept = {key for key in keys if not key <= shared}
    longer = {key | {c} for key in keys - kept for c in columns if c not in shared}
    return kept | {key for key in longer if not any(other < key for other in kept | longer)}


def minimal_keys(rows: DataFrame, columns: list[str]) -> set[Columns]:
    """Every smallest set of ``columns`` in which no two rows agree; the columns hold no NULL."""
    keys: set[Columns] = {frozenset([c]) for c in columns}
    held: set[Columns] = set()
    while left := sorted(keys - held, key=sorted)[:SETS_IN_PASS]:
        examples = _shared_columns(rows, columns, left)
        for shared in examples:
            keys = _without(keys, shared, columns)
        held |= {key for key in left if not any(key <= shared for shared in examples)}
    return keys


def discover_keys(spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame]) -> DataFrame:
    """Every minimal key of each table, and whether it is the declared one.

    Rows that are equal in all described columns count once. Columns with a NULL and text of
    unlimited length can't be part of a key. In a table with at most one row, each other column
    is a key by itself.
    """
    folder = fsutil.fresh_dir(spark, "keys")

    def search(name: str) -> list[tuple]:
        spec = specs[name]
        usable = [c.name for c in spec.columns if c.char_len != -1]
        if not usable:
            return []
        hashed = (h.alias(alias) for h, alias in zip(row_hash_cols(spec.column_names), (H1, H2)))
        # The long texts stay behind; every later pass reads only the columns that it tries.
        tables[name].select(*map(col, usable), *hashed).dropDuplicates([H1, H2]).drop(H1, H2).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        nulls = rows.agg(*[F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(usable)]).first()
        columns = [c for c, n in zip(usable, nulls) if not n]
        declared = frozenset(spec.key_columns)
        return [(name, ",".join(c for c in columns if c in key), len(key), key == declared) for key in minimal_keys(rows, columns)] if columns else []

    found = run_parallel(search, [name for name in specs if name in tables])
    return spark.createDataFrame([row for some in found for row in sorted(some)], KEYS_SCHEMA)
