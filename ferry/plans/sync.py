"""Brings an older copy of the tables in line with their source.

Both sides are compared by key through row hashes, so only keys, hashes and counts are
shuffled. A table that differs is written anew and published in one commit; one that
doesn't is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.catalog import TableSpec, col
from ferry.functions.hashing import H1, H2, row_hash_cols
from ferry.functions.normalize import normalize, target_schema
from ferry.parallel import run_parallel
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource

SYNC_SCHEMA = "table_name string, inserted_ids bigint, updated_ids bigint, deleted_ids bigint, unchanged_ids bigint, target_rows bigint"


def key_changes(source: DataFrame, target: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Per key: whether each side has it, and whether its rows differ as multisets."""
    h1, h2 = row_hash_cols(columns)

    def side(rows: DataFrame, s: int, t: int) -> DataFrame:
        return rows.select(col(key).alias("key"), h1.alias(H1), h2.alias(H2), F.lit(s).alias("s"), F.lit(t).alias("t"))

    rows = side(source, 1, 0).union(side(target, 0, 1)).groupBy("key", H1, H2).agg(F.sum("s").alias("s"), F.sum("t").alias("t"))
    return rows.groupBy("key").agg(F.max(F.col("s") > 0).alias("at_source"), F.max(F.col("t") > 0).alias("at_target"), F.max(F.col("s") != F.col("t")).alias("differs"))


def sync_table(source: ParquetSource, target: Target, spec: TableSpec) -> tuple:
    """Insert, replace and delete rows so that the target table equals the normalised source."""
    rows, schema = normalize(source.scan(spec), spec), target_schema(spec)
    if not target.exists(spec.name):
        target.create(spec.name, schema)
    current = target.read(spec.name)
    same_columns = set(current.columns) == set(spec.column_names)
    old = target.aligned(spec.name, current.select([c for c in current.columns if c in spec.column_names]), schema)
    keyed = F.col("key").isNotNull()
    counts = key_changes(rows, old, spec.column_names, spec.key).agg(
        F.count_if(keyed & ~F.col("at_target")), F.count_if(keyed & F.col("at_source") & F.col("at_target") & F.col("differs")),
        F.count_if(keyed & ~F.col("at_source")), F.count_if(keyed & ~F.col("differs")), F.count_if("differs"),
    ).collect()[0]
    if counts[4] or not same_columns:
        target.replace(spec.name, rows, schema=schema)
    return (spec.name, *counts[:4], target.read(spec.name).count())


def sync_with_source(source: ParquetSource, target: Target, specs: dict[str, TableSpec]) -> DataFrame:
    """Sync every described table; a second run finds only unchanged keys.

    Rows without a key are compared and copied too, but are not counted as keys.
    """
    done = run_parallel(lambda spec: sync_table(source, target, spec), list(specs.values()))
    return source.spark.createDataFrame(done, SYNC_SCHEMA)
