"""Estimates how far a copy differs from its source by comparing a random part of the keys.

Both sides keep the keys whose hash lies below one bound, so what is compared is the same on both
and every key is equally likely to be in it. Only these rows are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.catalog import col
from ferry.functions.hashing import row_hash_cols
from ferry.parallel import run_parallel

AUDIT_SCHEMA = "table_name string, checked_ids bigint, share double, low double, high double"
_HASHES = 1 << 62


def keys_needed(width: float, doubt: float) -> int:
    """How many keys must be compared for bounds of this width that fail with probability ``doubt`` at most."""
    return math.ceil(2 * math.log(2 / doubt) / width**2)


def audit_table(source: DataFrame, target: DataFrame, columns: list[str], key: str = "id", width: float = 0.05, doubt: float = 0.001, seed: int = 0) -> tuple:
    """``(checked_ids, share, low, high)``: the share of keys whose rows differ, and bounds for it.

    A key differs if its rows aren't the same on both sides, repeats counted. The bounds follow
    from Hoeffding's inequality, which holds for any share. Tables with few keys are compared whole,
    and the bounds are then the share itself. Rows with a NULL key are left out.
    """
    place = F.xxhash64(F.lit(f"audit {seed}"), col(key)).bitwiseAND(F.lit(_HASHES - 1))
    sides = [df.where(col(key).isNotNull()).select(col(key).alias("key"), place.alias("place"), F.struct(*row_hash_cols(columns)).alias("row"), F.lit(sign).alias("sign")) for df, sign in ((source, 1), (target, -1))]
    both = sides[0].union(sides[1])
    needed = keys_needed(width, doubt)
    keys = both.agg(F.approx_count_distinct("key")).first()[0]
    # Twice the keys needed, so that chance hardly ever leaves too few.
    part = 2 * needed / keys if keys else 1.0
    while True:
        rows = both if part >= 1 else both.where(F.col("place") < int(part * _HASHES))
        differs = rows.groupBy("key", "row").agg(F.sum("sign").alias("more")).groupBy("key").agg(F.max((F.col("more") != 0).cast("int")).alias("differs"))
        checked, different = differs.agg(F.count("*"), F.coalesce(F.sum("differs"), F.lit(0))).first()
        if part >= 1 or checked >= needed:
            break
        part *= 2
    share = different / checked if checked else 0.0
    error = 0.0 if part >= 1 else math.sqrt(math.log(2 / doubt) / (2 * checked))
    return checked, share, max(0.0, share - error), min(1.0, share + error)


def audit_copy(spark: SparkSession, source: dict[str, DataFrame], target: dict[str, DataFrame], columns: dict[str, list[str]], key: str = "id") -> DataFrame:
    """The estimate of ``audit_table`` for every table that both sides have."""
    names = [name for name in source if name in target]
    found = run_parallel(lambda name: (name, *audit_table(source[name], target[name], columns[name], key)), names)
    return spark.createDataFrame(found, AUDIT_SCHEMA)
