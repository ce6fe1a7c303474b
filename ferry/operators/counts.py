"""Row counts, key high-water marks and their reconciliation.

Every report is a union of one small aggregate per table, so all tables are
counted in a single Spark job; each aggregate is computed map-side first, and
only one row per table reaches the final stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import col

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the exact number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """``(table_name, row_count)`` per table; a listed name with no table counts 0."""
    names = list(tables) if names is None else names
    frames = []
    for name in names:
        if name in tables:
            frames.append(tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count")))
        else:
            frames.append(spark.createDataFrame([(name, 0)], COUNT_SCHEMA))
    if not frames:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return union_all(frames)


def table_row_counts(spark: SparkSession, tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """The verification report: one count per table, sorted by name."""
    return row_counts(spark, tables, names).orderBy("table_name")


def total_row_count(spark: SparkSession, tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """Sum of row counts over the named tables; unknown names add nothing."""
    present = [n for n in names if n in tables]
    counts = row_counts(spark, tables, present)
    return counts.agg(
        F.lit("Total Rows").alias("info"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def key_high_water(spark: SparkSession, tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table: the largest key (0 when none) and the next key a new row takes."""
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("max_id", T.LongType()), T.StructField("next_id", T.LongType())]
    )
    if not tables:
        return spark.createDataFrame([], schema)
    frames = []
    for name, df in tables.items():
        top = F.coalesce(F.max(col(key)).cast("bigint"), F.lit(0).cast("bigint"))
        frames.append(
            df.agg(
                F.lit(name).alias("table_name"),
                top.alias("max_id"),
                (F.greatest(top, F.lit(0).cast("bigint")) + 1).alias("next_id"),
            )
        )
    return union_all(frames)


def reconcile_row_counts(source_counts: DataFrame, target_counts: DataFrame) -> DataFrame:
    """Full outer join of two count reports with a difference and a status."""
    s = source_counts.select("table_name", F.col("row_count").alias("source_rows"))
    t = target_counts.select("table_name", F.col("row_count").alias("target_rows"))
    j = s.join(t, "table_name", "full_outer")
    status = (
        F.when(F.col("target_rows").isNull(), "missing_in_target")
        .when(F.col("source_rows").isNull(), "missing_in_source")
        .when(F.col("source_rows") == F.col("target_rows"), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "table_name",
        "source_rows",
        "target_rows",
        (F.col("target_rows") - F.col("source_rows")).alias("difference"),
        status.alias("status"),
    )


def check_identity_alignment(high_water: DataFrame, counters: DataFrame) -> DataFrame:
    """Compare recorded counters ``(table_name, counter_next)`` with the loaded keys."""
    hw = high_water.select("table_name", F.col("next_id").alias("expected_next"))
    j = counters.select("table_name", F.col("counter_next").cast("bigint").alias("counter_next")).join(hw, "table_name", "left")
    expected = F.coalesce(F.col("expected_next"), F.lit(1).cast("bigint"))
    return j.select(
        "table_name",
        "counter_next",
        expected.alias("expected_next"),
        F.coalesce(F.col("counter_next") == expected, F.lit(False)).alias("aligned"),
    )
