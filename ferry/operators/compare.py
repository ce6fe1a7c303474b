"""Value-level comparison of two copies of a table.

Rows are compared as multisets through a 128-bit row key (two independent
64-bit hashes with NULL flags). Counting differences shuffles only
``(key, side count)`` pairs, pre-aggregated map-side; listing differing rows
carries one representative row per key, expanded back to its surplus copies.
A checksum is the exact decimal sum of one row hash, so it ignores order,
changes when a value moves to another column, and adds again for a repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import col
from ferry.functions.hashing import H1, H2, checksum_col, row_hash_cols
from ferry.operators.ranges import assign_range


def _keyed(df: DataFrame, columns: list[str]) -> DataFrame:
    h1, h2 = row_hash_cols(columns)
    return df.select(h1.alias(H1), h2.alias(H2), *[col(c) for c in columns])


def side_counts(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """Per distinct row key: occurrences in source (``s``) and target (``t``)."""
    s = _keyed(source, columns).select(H1, H2, F.lit(1).alias("_s"), F.lit(0).alias("_t"))
    t = _keyed(target, columns).select(H1, H2, F.lit(0).alias("_s"), F.lit(1).alias("_t"))
    return s.unionByName(t).groupBy(H1, H2).agg(F.sum("_s").cast("bigint").alias("s"), F.sum("_t").cast("bigint").alias("t"))


def mismatched_rows(source: DataFrame, target: DataFrame, columns: list[str]) -> DataFrame:
    """One row: rows present more often on one side, summed over both sides."""
    c = side_counts(source, target, columns)
    return c.agg(F.coalesce(F.sum(F.abs(F.col("s") - F.col("t"))), F.lit(0)).cast("bigint").alias("mismatched_rows"))


def row_level_diff(source: DataFrame, target: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows on one side only, with multiplicity: ``side`` plus the compared columns.

    A row occurring ``s`` times in the source and ``t`` times in the target is
    listed ``max(s-t, 0)`` times as 'source_only' and ``max(t-s, 0)`` times as
    'target_only'.
    """
    columns = columns or source.columns
    s = _keyed(source, columns).withColumn("_d", F.lit(1))
    t = _keyed(target, columns).withColumn("_d", F.lit(-1))
    both = s.unionByName(t)
    per_key = both.groupBy(H1, H2).agg(
        F.sum("_d").cast("bigint").alias("_net"),
        F.first(F.struct(*[col(c) for c in columns])).alias("_row"),
    ).where(F.col("_net") != 0)
    expanded = per_key.select(
        F.when(F.col("_net") > 0, F.lit("source_only")).otherwise(F.lit("target_only")).alias("side"),
        F.explode(F.array_repeat(F.lit(0), F.abs(F.col("_net")).cast("int"))).alias("_copy"),
        "_row",
    )
    return expanded.select("side", *[F.col("_row").getField(c).alias(c) for c in columns])


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(only_left, only_right)`` over the columns both sides share, by name, value and type."""
    common = [c for c in left.columns if c in right.columns]
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    # Columns typed differently never compare equal: each side carries its type names.
    differing = [c for c in common if ltypes[c] != rtypes[c]]
    lk = left.select(*[col(c) for c in common], F.lit(";".join(ltypes[c].simpleString() for c in differing)).alias("_types"))
    rk = right.select(*[col(c) for c in common], F.lit(";".join(rtypes[c].simpleString() for c in differing)).alias("_types"))
    c = side_counts(lk, rk, common + ["_types"])
    return c.agg(
        F.coalesce(F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_left"),
        F.coalesce(F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_right"),
    )


def table_checksum(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``rows`` and ``checksum`` (decimal(38,0)) of the row multiset."""
    h1, _ = row_hash_cols(columns)
    return df.select(h1.alias(H1)).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), checksum_col(F.col(H1)).alias("checksum"))


CHECKSUM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("source_checksum", T.DecimalType(38, 0)),
        T.StructField("target_checksum", T.DecimalType(38, 0)),
        T.StructField("match", T.BooleanType()),
    ]
)


def table_checksums(spark: SparkSession, source: dict[str, DataFrame], target: dict[str, DataFrame]) -> DataFrame:
    """Per table: counts, checksums, and whether the row multisets are equal.

    ``match`` compares the multiset of 128-bit row keys exactly, so it is true
    only when every row occurs equally often on both sides (up to collisions).
    """
    frames = []
    for name in sorted(set(source) | set(target)):
        s, t = source.get(name), target.get(name)
        if s is None or t is None:
            one = s if s is not None else t
            cs = table_checksum(one, one.columns)
            frames.append(
                cs.select(
                    F.lit(name).alias("table_name"),
                    (F.col("rows") if s is not None else F.lit(None)).cast("bigint").alias("source_rows"),
                    (F.col("rows") if t is not None else F.lit(None)).cast("bigint").alias("target_rows"),
                    (F.col("checksum") if s is not None else F.lit(None)).cast("decimal(38,0)").alias("source_checksum"),
                    (F.col("checksum") if t is not None else F.lit(None)).cast("decimal(38,0)").alias("target_checksum"),
                    F.lit(False).alias("match"),
                )
            )
            continue
        # One shuffle of (row key, side counts) gives counts, both checksums and the match.
        c = side_counts(s, t, list(s.columns))
        h = F.col(H1).cast("decimal(20,0)")
        frames.append(
            c.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
                F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows"),
                F.coalesce(F.sum(h * F.col("s")), F.lit(0)).cast("decimal(38,0)").alias("source_checksum"),
                F.coalesce(F.sum(h * F.col("t")), F.lit(0)).cast("decimal(38,0)").alias("target_checksum"),
                (F.coalesce(F.sum(F.abs(F.col("s") - F.col("t"))), F.lit(0)) == 0).alias("match"),
            )
        )
    if not frames:
        return spark.createDataFrame([], CHECKSUM_SCHEMA)
    return reduce(DataFrame.unionByName, frames)


DUP_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("distinct_rows", T.LongType()),
        T.StructField("extra_copies", T.LongType()),
        T.StructField("repeated_ids", T.LongType()),
        T.StructField("conflicting_ids", T.LongType()),
    ]
)


def duplicate_rows_report(spark: SparkSession, tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Exact repeated rows and keys carrying several different rows, per table.

    Rows collapse to distinct row keys, then to keys: two shuffles of small
    tuples, each pre-aggregated map-side.
    """
    frames = []
    for name, df in tables.items():
        keyed = _keyed(df, df.columns)
        per_row = keyed.groupBy(H1, H2).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.first(col(key)).alias("_key"))
        per_key = per_row.groupBy("_key").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        frames.append(
            per_key.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("_key").isNotNull() & (F.col("rows") > 1)).cast("bigint").alias("repeated_ids"),
                F.count_if(F.col("_key").isNotNull() & (F.col("versions") > 1)).cast("bigint").alias("conflicting_ids"),
            ).select(
                "table_name",
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
                "repeated_ids",
                "conflicting_ids",
            )
        )
    if not frames:
        return spark.createDataFrame([], DUP_SCHEMA)
    return reduce(DataFrame.unionByName, frames)


RANGE_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("partition_num", T.IntegerType()),
        T.StructField("min_id", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("match", T.BooleanType()),
    ]
)


def range_checksums(source: DataFrame, target: DataFrame, bounds, key: str = "id", columns: list[str] | None = None) -> DataFrame:
    """Counts and multiset equality per key range, to localise differences.

    Rows of both sides are tagged with their range by key (0 for NULL keys and
    target keys outside every range) and compared through their row keys, all
    in one shuffle of ``(range, row key, side counts)``. Range 0 is listed only
    when it holds rows.
    """
    columns = columns or source.columns
    spark = source.sparkSession

    def tagged(df, s, t):
        h1, h2 = row_hash_cols(columns)
        return df.select(assign_range(key, bounds).alias("partition_num"), h1.alias(H1), h2.alias(H2), F.lit(s).alias("_s"), F.lit(t).alias("_t"))

    per_key = (
        tagged(source, 1, 0)
        .unionByName(tagged(target, 0, 1))
        .groupBy("partition_num", H1, H2)
        .agg(F.sum("_s").alias("s"), F.sum("_t").alias("t"))
    )
    per_range = per_key.groupBy("partition_num").agg(
        F.sum("s").cast("bigint").alias("source_rows"),
        F.sum("t").cast("bigint").alias("target_rows"),
        (F.sum(F.abs(F.col("s") - F.col("t"))) == 0).alias("match"),
    )
    listed = spark.createDataFrame(
        [(n, lo, hi) for n, lo, hi in bounds if n != 0] + [(0, None, None)], T.StructType(RANGE_CHECK_SCHEMA.fields[:3])
    )
    out = listed.join(per_range, "partition_num", "left").select(
        "partition_num",
        "min_id",
        "max_id",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce("match", F.lit(True)).alias("match"),
    )
    return out.where((F.col("partition_num") != 0) | (F.col("source_rows") + F.col("target_rows") > 0)).orderBy("partition_num")


def keys_missed_below_high_water(source: DataFrame, target: DataFrame, key: str = "id") -> DataFrame:
    """Distinct source keys at or below the target's highest key that the target lacks.

    These rows would never be picked up by an incremental copy that only takes
    keys above the high-water mark.
    """
    top = target.agg(F.max(col(key)).alias("_h")).collect()[0]["_h"]
    spark = source.sparkSession
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("source_rows", T.LongType())])
    if top is None:
        return spark.createDataFrame([], schema)
    below = source.where(col(key).isNotNull() & (col(key) <= F.lit(top)))
    present = target.where(col(key).isNotNull()).select(col(key).alias("_t")).distinct()
    missing = below.join(present, col(key) == F.col("_t"), "left_anti")
    return missing.groupBy(col(key).cast("bigint").alias(key)).agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
