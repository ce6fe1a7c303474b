"""Exact global positions in key order without a single-partition window.

``Window.orderBy(key)`` with no partition moves every row into one task. Here
rows are range-partitioned on the ordering columns (Spark samples split points
for that), sorted inside each partition, and numbered locally: by the row
number inside the partition that ``monotonically_increasing_id`` carries in its
low 33 bits, or, for weighted rows, with a running sum in an Arrow-batched
pass. The per-partition totals, one row per
partition, are turned into prefix sums and broadcast back. Split points only
affect balance; the positions are exact. The locally numbered rows are
checkpointed to the shared checkpoint folder so that both uses of them see the
same partitioning, and so a lost executor does not force the sort to rerun.

Inputs must be unique on the ordering columns; callers pre-aggregate repeated
keys into one row with a ``weight`` (their row count), so a key repeated on a
third of all rows is still a single row here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ferry.catalog import col
from ferry import fsutil

PID = "_pid"
WEIGHT = "_weight"
RANK = "rank0"
START = "start"
TOTAL_KEYS = "total_keys"
TOTAL_WEIGHT = "total_weight"


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return int(requested)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _local_numbering(weight: str):
    def number(batches):
        rank = 0
        start = 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            w = pdf[weight].astype("int64")
            cum = w.cumsum()
            pdf["_local_rank"] = range(rank, rank + n)
            pdf["_local_start"] = (cum - w + start).astype("int64")
            rank += n
            start += int(cum.iloc[-1])
            yield pdf

    return number


def rank_rows(df: DataFrame, order: list[str], weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add 0-based ``rank0``, weighted ``start`` and table totals to unique ordered rows.

    ``rank0`` is the row's position among all rows in ``order`` (ascending,
    NULLs first); ``start`` is the sum of ``weight`` over all earlier rows, so a
    row standing for ``w`` repeated source rows covers positions ``start`` to
    ``start + w - 1``. ``total_keys`` and ``total_weight`` are the table totals.
    """
    spark = df.sparkSession
    fsutil.checkpoint_root(spark)
    work = df.withColumn(WEIGHT, (col(weight) if weight else F.lit(1)).cast("bigint"))
    n = _partitions(df, partitions)
    ordered = (
        work.repartitionByRange(n, *[col(c) for c in order])
        .sortWithinPartitions(*[col(c) for c in order])
        .withColumn(PID, F.spark_partition_id())
    )
    if weight is None:
        # Unweighted: the row number inside the sorted partition is the low 33
        # bits of monotonically_increasing_id, so no Python pass is needed.
        local = F.monotonically_increasing_id() - F.shiftleft(F.col(PID).cast("bigint"), 33)
        numbered = ordered.select("*", local.alias("_local_rank"), local.alias("_local_start")).checkpoint(eager=True)
    else:
        out_schema = T.StructType(
            ordered.schema.fields
            + [T.StructField("_local_rank", T.LongType()), T.StructField("_local_start", T.LongType())]
        )
        numbered = ordered.mapInPandas(_local_numbering(WEIGHT), out_schema).checkpoint(eager=True)

    totals = numbered.groupBy(PID).agg(
        F.count(F.lit(1)).cast("bigint").alias("_n"), F.sum(WEIGHT).cast("bigint").alias("_wsum")
    )
    # One row per partition: a bounded table, so the single-partition window is tiny.
    w_all = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        PID,
        F.coalesce(F.sum("_n").over(w_before), F.lit(0)).cast("bigint").alias("_rank_base"),
        F.coalesce(F.sum("_wsum").over(w_before), F.lit(0)).cast("bigint").alias("_start_base"),
        F.sum("_n").over(w_all).cast("bigint").alias(TOTAL_KEYS),
        F.sum("_wsum").over(w_all).cast("bigint").alias(TOTAL_WEIGHT),
    )
    joined = numbered.join(F.broadcast(prefix), PID)
    return joined.select(
        *[col(f.name) for f in df.schema.fields],
        F.col(WEIGHT),
        (F.col("_rank_base") + F.col("_local_rank")).alias(RANK),
        (F.col("_start_base") + F.col("_local_start")).alias(START),
        F.col(TOTAL_KEYS),
        F.col(TOTAL_WEIGHT),
    )


def ntile_col(rank0, total, n: int):
    """Tile number (from 1) that ``NTILE(n)`` gives the row at 0-based ``rank0`` of ``total``.

    With q = total div n and r = total mod n the first r tiles hold q+1 rows.
    """
    q = F.floor(total / F.lit(n)).cast("bigint")
    r = (total % F.lit(n)).cast("bigint")
    big = r * (q + 1)
    return (
        F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1)
        .otherwise(r + F.floor((rank0 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )
