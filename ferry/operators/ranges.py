"""Key ranges, chunks, pages and new identity keys, all from exact global ranks.

Repeated keys are first collapsed map-side into one row with a count, so the
range-partitioned ranking never holds more than one row per key, however many
copies a key has. Only bounded lists reach the Spark driver: one row per range,
one key per chunk, or the keys of one page.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import col
from ferry.operators.ranking import RANK, START, TOTAL_KEYS, TOTAL_WEIGHT, WEIGHT, ntile_col, rank_rows

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("partition_num", T.IntegerType()),
        T.StructField("min_id", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("ids", T.LongType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def key_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """Distinct non-NULL keys with the number of rows carrying each one."""
    return df.where(col(key).isNotNull()).groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def balanced_key_ranges(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """Equal-count ranges of distinct keys, dealt as ``NTILE(n)`` deals them.

    One row per non-empty range (``partition_num`` from 1, inclusive bounds,
    distinct keys, rows), plus a range 0 with NULL bounds when any key is NULL.
    """
    ranked = rank_rows(key_counts(df, key), [key])
    tiles = ranked.select(col(key), "rows", ntile_col(F.col(RANK), F.col(TOTAL_KEYS), n).alias("partition_num"))
    ranges = tiles.groupBy("partition_num").agg(
        F.min(col(key)).cast("bigint").alias("min_id"),
        F.max(col(key)).cast("bigint").alias("max_id"),
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        F.sum("rows").cast("bigint").alias("row_count"),
    )
    nulls = (
        df.where(col(key).isNull())
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .where(F.col("row_count") > 0)
        .select(
            F.lit(0).cast("int").alias("partition_num"),
            F.lit(None).cast("bigint").alias("min_id"),
            F.lit(None).cast("bigint").alias("max_id"),
            F.lit(0).cast("bigint").alias("ids"),
            "row_count",
        )
    )
    return ranges.select(*RANGE_SCHEMA.fieldNames()).unionByName(nulls).orderBy("partition_num")


def range_bounds(ranges: DataFrame) -> list[tuple[int, int | None, int | None]]:
    """Collect ``(partition_num, min_id, max_id)``: one small row per range."""
    return [(int(r[0]), r[1], r[2]) for r in ranges.select("partition_num", "min_id", "max_id").orderBy("partition_num").collect()]


def range_predicate(key: str, lo, hi):
    """Inclusive range filter, or the NULL-key filter for range 0."""
    if lo is None and hi is None:
        return col(key).isNull()
    return col(key).between(F.lit(lo), F.lit(hi))


def assign_range(key: str, bounds) -> F.Column:
    """``partition_num`` of the range holding each key (0 for NULL keys and keys outside every range)."""
    expr = F.when(col(key).isNull(), F.lit(0))
    for num, lo, hi in bounds:
        if lo is None:
            continue
        expr = expr.when(col(key).between(F.lit(lo), F.lit(hi)), F.lit(num))
    return expr.otherwise(F.lit(0)).cast("int")


def scan_key_ranges(df: DataFrame, bounds, key: str = "id") -> DataFrame:
    """One filtered reader per range, tagged with its ``partition_num``.

    Each branch is a separate scan whose range predicate is pushed to the
    Parquet reader, where row-group statistics skip the rest of the file.
    """
    parts = [df.where(range_predicate(key, lo, hi)).select(F.lit(num).cast("int").alias("partition_num"), "*") for num, lo, hi in bounds]
    if not parts:
        return df.limit(0).select(F.lit(0).cast("int").alias("partition_num"), "*")
    return reduce(DataFrame.unionByName, parts)


def approx_key_ranges(df: DataFrame, n: int, rel_error: float = 0.01, key: str = "id") -> DataFrame:
    """``n`` covering, disjoint ranges from sampled split points, with exact row counts.

    The split points come from one ``approxQuantile`` pass; the counts from one
    more aggregate. Balance is within the quantile error plus the heaviest key.
    """
    keys = df.where(col(key).isNotNull())
    probs = [i / n for i in range(1, n)]
    ext = keys.agg(F.min(col(key)).alias("lo"), F.max(col(key)).alias("hi")).collect()[0]
    spark = df.sparkSession
    schema = T.StructType(RANGE_SCHEMA.fields[:3] + [RANGE_SCHEMA.fields[4]])
    if ext["lo"] is None:
        return spark.createDataFrame([], schema)
    splits = [int(v) for v in keys.approxQuantile(key, probs, rel_error)] if probs else []
    edges = [int(ext["lo"]) - 1]
    # A heavy key can be several quantiles at once; every range still gets keys of its own.
    n = min(n, int(ext["hi"]) - int(ext["lo"]) + 1)
    for i, s in enumerate(splits[: n - 1], 1):
        edges.append(min(max(s, edges[-1] + 1), int(ext["hi"]) - (n - i)))
    edges.append(int(ext["hi"]))
    bounds = [(i + 1, edges[i] + 1, edges[i + 1]) for i in range(n)]
    bounds[0] = (1, int(ext["lo"]), edges[1])
    counts = keys.select(assign_range(key, bounds).alias("partition_num")).groupBy("partition_num").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    table = spark.createDataFrame(bounds, schema=T.StructType(schema.fields[:3]))
    return (
        table.join(counts, "partition_num", "left")
        .select("partition_num", "min_id", "max_id", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        .orderBy("partition_num")
    )


def assign_chunks(df: DataFrame, size: int, key: str = "id") -> DataFrame:
    """Row ``i`` in key order goes to chunk ``i div size``; one report row per chunk.

    Each key stands for its ``rows`` copies at positions ``start`` to
    ``start + rows - 1``; a key whose copies straddle a boundary contributes to
    every chunk it touches.
    """
    ranked = rank_rows(key_counts(df, key), [key], weight="rows")
    first = F.floor(F.col(START) / size).cast("bigint")
    last = F.floor((F.col(START) + F.col(WEIGHT) - 1) / size).cast("bigint")
    spans = ranked.select(col(key), START, WEIGHT, F.explode(F.sequence(first, last)).alias("chunk"))
    lo = F.greatest(F.col(START), F.col("chunk") * size)
    hi = F.least(F.col(START) + F.col(WEIGHT), (F.col("chunk") + 1) * size)
    per = spans.select(col(key), "chunk", (hi - lo).alias("n"))
    return (
        per.groupBy("chunk")
        .agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.min(col(key)).cast("bigint").alias("first_id"),
            F.max(col(key)).cast("bigint").alias("last_id"),
        )
        .select(
            F.col("chunk").cast("int").alias("chunk_id"),
            (F.col("chunk") * size).cast("bigint").alias("offset"),
            "row_count",
            "first_id",
            "last_id",
        )
        .orderBy("chunk_id")
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once with ``_copies``, its number of occurrences (collapsed map-side)."""
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).cast("bigint").alias("_copies"))


def positioned_rows(df: DataFrame, order: list[str], offset: int = 0, limit: int | None = None) -> DataFrame:
    """Rows with their 0-based ``position`` in ``order``; optionally one page only.

    Rows that are equal in every column are ranked once and expanded back into
    their copies, so heavy repetition never lands in a single task. With a
    limit, only the rows at positions ``offset`` to ``offset + limit - 1`` are
    expanded.
    """
    cols = df.columns
    ranked = rank_rows(distinct_rows(df), order + [c for c in cols if c not in order], weight="_copies")
    if limit is not None:
        lo_pos, hi_pos = int(offset), int(offset) + int(limit)
        ranked = ranked.where((F.col(START) < hi_pos) & (F.col(START) + F.col(WEIGHT) > lo_pos))
        first = F.greatest(F.col(START), F.lit(lo_pos))
        last = F.least(F.col(START) + F.col(WEIGHT), F.lit(hi_pos)) - 1
    else:
        first = F.col(START)
        last = F.col(START) + F.col(WEIGHT) - 1
    return ranked.select(F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))).alias("position"), *[col(c) for c in cols])


def scan_page(df: DataFrame, offset: int, limit: int | None, key: str = "id") -> DataFrame:
    """One page in key order: ``limit`` rows after skipping ``offset``; all rows without a limit.

    With a limit, only ``(key, count)`` pairs are ranked over the whole table.
    The keys whose rows overlap the page are at most ``limit`` (one small
    collect); only their rows are read again, ranked among themselves and
    shifted to their global positions.
    """
    if limit is None:
        return positioned_rows(df, [key])
    lo_pos, hi_pos = int(offset), int(offset) + int(limit)
    cols = df.columns
    counts = df.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    ranked = rank_rows(counts, [key], weight="rows")
    hits = ranked.where((F.col(START) < hi_pos) & (F.col(START) + F.col(WEIGHT) > lo_pos)).select(
        col(key).alias("_k"), F.col(START).alias("_s"), F.col(WEIGHT).alias("_w")
    ).collect()
    if not hits:
        return df.limit(0).select(F.lit(0).cast("bigint").alias("position"), *[col(c) for c in cols])
    keys = [r["_k"] for r in hits if r["_k"] is not None]
    cond = col(key).isin(keys) if keys else F.lit(False)
    if any(r["_k"] is None for r in hits):
        cond = cond | col(key).isNull()
    local = positioned_rows(df.where(cond), [key])
    offsets, acc = [], 0
    for r in sorted(hits, key=lambda r: (r["_k"] is not None, r["_k"] if r["_k"] is not None else 0)):
        offsets.append((r["_k"], int(r["_s"]) - acc))
        acc += int(r["_w"])
    schema = T.StructType([T.StructField("_k", df.schema[key].dataType), T.StructField("_shift", T.LongType())])
    shift = df.sparkSession.createDataFrame(offsets, schema)
    placed = local.join(F.broadcast(shift), col(key).eqNullSafe(F.col("_k"))).select(
        (F.col("position") + F.col("_shift")).alias("position"), *[col(c) for c in cols]
    )
    return placed.where((F.col("position") >= lo_pos) & (F.col("position") < hi_pos))


def assign_identity(new_rows: DataFrame, high_water: int, order: list[str], key: str = "id") -> DataFrame:
    """Consecutive keys ``h+1 .. h+m`` for ``m`` new rows, in ``order`` then the other columns.

    ``h`` is the target's high-water mark, floored at 0. Identical rows take
    consecutive keys. The result has the key first, then the new rows' columns.
    """
    h = max(int(high_water or 0), 0)
    cols = new_rows.columns
    ranked = rank_rows(distinct_rows(new_rows), order + [c for c in cols if c not in order], weight="_copies")
    ids = F.explode(F.sequence((F.col(START) + h + 1).cast("bigint"), (F.col(START) + F.col(WEIGHT) + h).cast("bigint")))
    return ranked.select(ids.alias(key), *[col(c) for c in cols])


def _chunk_lookup(spark, first_keys: list[int], special: list[int]):
    """Vectorised key -> chunk lookup over the key found at each chunk's first position.

    ``first_keys[c]`` is the key holding position ``c * size``, so the chunk of a
    key that does not straddle a boundary is the last ``c`` whose first key is
    not above it. Returns -1 for keys in ``special`` (keys whose rows straddle
    a boundary) and for NULL keys; those rows are placed exactly by rank.
    """
    firsts = spark.sparkContext.broadcast(np.asarray(first_keys, dtype="int64"))
    specials = spark.sparkContext.broadcast(np.asarray(sorted(special), dtype="int64"))

    @F.pandas_udf("int")
    def lookup(keys: pd.Series) -> pd.Series:
        valid = keys.notna().to_numpy()
        kv = keys.fillna(0).astype("int64").to_numpy()
        chunk = np.searchsorted(firsts.value, kv, side="right") - 1
        sp = specials.value
        if len(sp):
            pos = np.clip(np.searchsorted(sp, kv), 0, len(sp) - 1)
            chunk = np.where(sp[pos] == kv, -1, chunk)
        chunk = np.where(valid, chunk, -1)
        return pd.Series(chunk.astype("int32"))

    return lookup


def chunk_rows(df: DataFrame, size: int, key: str = "id"):
    """Every row with ``chunk_id`` = (its position in key order) div ``size``; plus chunk sizes.

    A table of at most ``size`` rows is one chunk and needs no ranking. Else
    only ``(key, count)`` pairs are ranked, and one small collect returns the
    key at each chunk's first position (one entry per chunk, so its size is
    bounded by rows / size). Rows of a key inside one chunk take their chunk
    from a vectorised binary search over those keys. Rows of the few keys that
    straddle a boundary, and rows with a NULL key, are ranked exactly among
    themselves; identical copies collapse first, so a heavy key never lands in
    one task. Returns the rows and ``[(chunk_id, row_count), ...]``.
    """
    spark = df.sparkSession
    cols = df.columns
    n = df.count()
    if n <= size:
        return df.withColumn("chunk_id", F.lit(0)), ([(0, n)] if n else [])
    counts = df.groupBy(col(key).alias(key)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    ranked = rank_rows(counts, [key], weight="rows")
    s, w = F.col(START), F.col(WEIGHT)
    holds_boundary = F.ceil(s / size) * size <= s + w - 1
    marks = (
        ranked.where(holds_boundary | col(key).isNull())
        .select(col(key).alias("k"), s.alias("s"), w.alias("w"), F.col(TOTAL_WEIGHT).alias("n"))
        .collect()
    )
    total = int(marks[0]["n"])
    chunks = -(-total // size)
    sizes = [(c, min(size, total - c * size)) for c in range(chunks)]
    low = np.iinfo("int64").min
    first_keys = [low] * chunks
    special_rows = []
    for r in marks:
        c0, c1 = int(r["s"]) // size, (int(r["s"]) + int(r["w"]) - 1) // size
        for c in range(-(-int(r["s"]) // size), c1 + 1):
            first_keys[c] = low if r["k"] is None else int(r["k"])
        if r["k"] is None or c0 != c1:
            special_rows.append(r)
    special = [int(r["k"]) for r in special_rows if r["k"] is not None]
    lookup = _chunk_lookup(spark, first_keys, special)
    mapped = df.withColumn("chunk_id", lookup(col(key)))
    normal = mapped.where(F.col("chunk_id") >= 0)
    if not special_rows:
        return normal, sizes
    cond = col(key).isin(special) if special else F.lit(False)
    if any(r["k"] is None for r in special_rows):
        cond = cond | col(key).isNull()
    # Exact positions among the straddling rows, shifted to each key's global start.
    local = positioned_rows(df.where(cond), [key])
    offsets, acc = [], 0
    for r in sorted(special_rows, key=lambda r: (r["k"] is not None, r["k"] if r["k"] is not None else 0)):
        offsets.append((r["k"], int(r["s"]) - acc))
        acc += int(r["w"])
    shift = spark.createDataFrame(offsets, T.StructType([T.StructField("_k", T.LongType()), T.StructField("_shift", T.LongType())]))
    placed = local.join(F.broadcast(shift), col(key).eqNullSafe(F.col("_k"))).select(
        *[col(c) for c in cols], F.floor((F.col("position") + F.col("_shift")) / size).cast("int").alias("chunk_id")
    )
    return normal.unionByName(placed), sizes
