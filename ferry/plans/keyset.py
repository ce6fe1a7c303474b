"""Keyset copies: ascending key chunks, each appended in its own commit.

The chunk bounds come from one distributed rank over the distinct keys above
the target's current high-water mark (one small row per chunk reaches the
driver). Each chunk is then read with an inclusive key predicate, which the
Parquet reader pushes down, normalised and appended in one commit, so an
interrupted copy resumes after the target's highest key without gaps or
doubles. Progress is reported per chunk.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import TableSpec, col
from ferry.functions.normalize import normalize, target_schema
from ferry.operators.ranges import key_counts
from ferry.operators.ranking import RANK, rank_rows
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource

log = logging.getLogger("ferry.keyset")

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("chunk_num", T.IntegerType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("cumulative_rows", T.LongType()),
        T.StructField("pct_done", T.DoubleType()),
    ]
)


def high_water(target: Target, table: str, key: str = "id"):
    """The target's largest key, or None when the table is missing or empty."""
    if not target.exists(table):
        return None
    return target.read(table).agg(F.max(col(key))).collect()[0][0]


def key_chunks(df: DataFrame, chunk_size: int, key: str = "id", after=None) -> list[tuple[int, int, int, int]]:
    """``(chunk_num, first_id, last_id, rows)`` for chunks of ``chunk_size`` distinct keys above ``after``."""
    keys = df.where(col(key).isNotNull() if after is None else col(key) > F.lit(after))
    ranked = rank_rows(key_counts(keys, key), [key])
    chunks = ranked.groupBy(F.floor(F.col(RANK) / chunk_size).cast("int").alias("c")).agg(
        F.min(col(key)).alias("lo"), F.max(col(key)).alias("hi"), F.sum("rows").alias("n")
    )
    return [(int(r["c"]) + 1, int(r["lo"]), int(r["hi"]), int(r["n"])) for r in chunks.orderBy("c").collect()]


def copy_keyset(
    source: ParquetSource, target: Target, spec: TableSpec, chunk_size: int = 100_000, max_chunks: int | None = None
) -> DataFrame:
    """Copy rows with keys above the target's high-water mark, one commit per chunk.

    Chunks are numbered from 1 in this run. ``pct_done`` is measured against
    every source row (already copied rows included), so a resumed copy ends at
    100. ``max_chunks`` stops after that many commits, as a scheduled window would.
    """
    key = spec.key
    if not target.exists(spec.name):
        target.create(spec.name, target_schema(spec))
    after = high_water(target, spec.name, key)
    src = source.scan(spec)
    total = src.count()
    # Rows without a key come along with the first chunk of a first run.
    keyless = src.where(col(key).isNull()).count()
    done_before = 0 if after is None else keyless + src.where(col(key) <= F.lit(after)).count()
    chunks = key_chunks(src, chunk_size, key, after)
    if max_chunks is not None:
        chunks = chunks[: max(int(max_chunks), 0)]
    if after is None and keyless and not chunks and (max_chunks is None or max_chunks > 0) and not target.read(spec.name).where(col(key).isNull()).limit(1).count():
        # No row has a key, so one chunk without bounds takes them all.
        chunks = [(1, None, None, 0)]
    report = []
    cumulative = done_before
    for num, lo, hi, n in chunks:
        inside = col(key).between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
        if after is None and num == 1:
            inside, n = inside | col(key).isNull(), n + keyless
        rows = normalize(src.where(inside), spec)
        target.append(spec.name, rows)
        cumulative += n
        pct = 100.0 * cumulative / total if total else 100.0
        report.append((num, lo, hi, n, cumulative, pct))
        log.info("%s chunk %d: ids %s-%s, %d rows, %.1f%% done", spec.name, num, lo, hi, n, pct)
    return source.spark.createDataFrame(report, PROGRESS_SCHEMA)


def incremental_append(source: ParquetSource, target: Target, spec: TableSpec) -> DataFrame:
    """Append the normalised source rows whose key is above the target's highest key.

    Returns the appended rows; the bound is fixed before the append, so the
    returned frame always shows exactly what was added.
    """
    after = high_water(target, spec.name, spec.key)
    src = source.scan(spec)
    new = src if after is None else src.where(col(spec.key) > F.lit(after))
    rows = normalize(new, spec)
    if not target.exists(spec.name):
        target.create(spec.name, target_schema(spec))
    target.append(spec.name, rows)
    return rows
