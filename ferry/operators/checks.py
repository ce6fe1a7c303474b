"""Constraint checks that run before a table is published.

Parquet targets enforce no keys or NOT NULL, so these checks are jobs. Each one
aggregates all columns of a table in one pass (``count_if`` per column, then an
unpivot to rows). Key checks pre-aggregate per key map-side, so a key repeated
on a third of all rows still ends as one partial row per task. Foreign-key
checks first reduce the child to its distinct reference values with counts,
then anti-join those against the parent's distinct keys; the planner
broadcasts the parent only when its measured size is under the broadcast
threshold, and otherwise shuffles both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ferry.catalog import FOREIGN_KEYS, ForeignKey, TableSpec, col
from ferry.functions import types as ft


def _union(frames: list[DataFrame], spark: SparkSession, schema: T.StructType) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def _unpivot_counts(df: DataFrame, table: str, counts: dict[str, F.Column], value_name: str) -> DataFrame:
    """One aggregate row over ``df`` turned into ``(table_name, column_name, value)`` rows."""
    agg = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    pairs = [F.struct(F.lit(name).alias("column_name"), F.col(f"c{i}").cast("bigint").alias(value_name)) for i, name in enumerate(counts)]
    return agg.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs)))


# ---------------------------------------------------------------- NOT NULL
NOT_NULL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def required_columns(spec: TableSpec) -> list[str]:
    """Columns declared NOT NULL whose type is not text."""
    return [c.name for c in spec.columns if not c.declared_nullable and c.data_type.lower() not in ft.TEXT_TYPES]


def check_not_null(spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required non-text column, one row per column."""
    frames = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        req = [c for c in required_columns(spec) if c in tables[name].columns]
        if not req:
            continue
        counts = {c: F.count_if(col(c).isNull()) for c in req}
        frames.append(_unpivot_counts(tables[name], name, counts, "null_count"))
    out = _union(frames, spark, T.StructType(NOT_NULL_SCHEMA.fields[:3]))
    return out.select("table_name", "column_name", "null_count", (F.col("null_count") == 0).alias("passed"))


def null_required_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows with a NULL in some required non-text column."""
    req = [c for c in required_columns(spec) if c in df.columns]
    if not req:
        return df.limit(0)
    return df.where(reduce(lambda a, b: a | b, [col(c).isNull() for c in req]))


# ---------------------------------------------------------------- value fit
FIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("declared", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def too_long(c: F.Column, limit: int) -> F.Column:
    """Text longer than ``limit`` characters once trailing spaces are dropped."""
    return F.char_length(F.rtrim(c)) > F.lit(limit)


def out_of_range(c: F.Column, data_type: str) -> F.Column:
    lo, hi = ft.INTEGER_RANGES[data_type.lower()]
    v = c.cast("decimal(38,0)")
    return (v < F.lit(lo).cast("decimal(38,0)")) | (v > F.lit(hi).cast("decimal(38,0)"))


def fit_violation(spec_col, c: F.Column) -> F.Column | None:
    """Condition for a non-NULL value that does not fit its declared type, or None if unbounded."""
    if spec_col.max_chars is not None:
        return c.isNotNull() & too_long(c, spec_col.max_chars)
    if spec_col.data_type.lower() in ft.INTEGER_RANGES:
        return c.isNotNull() & out_of_range(c, spec_col.data_type)
    return None


def check_value_fit(spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of declared text lengths and integer widths, one row per bounded column."""
    frames = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        df = tables[name]
        cols = [c for c in spec.columns if c.name in df.columns and fit_violation(c, col(c.name)) is not None]
        if not cols:
            continue
        aggs = []
        for c in cols:
            aggs.append(F.count_if(fit_violation(c, col(c.name))).cast("bigint"))
            aggs.append(F.max(F.char_length(col(c.name))).cast("int") if c.max_chars is not None else F.lit(None).cast("int"))
        row = df.agg(*[a.alias(f"a{i}") for i, a in enumerate(aggs)])
        pairs = [
            F.struct(
                F.lit(c.name).alias("column_name"),
                F.lit(c.declared).alias("declared"),
                F.col(f"a{2 * i}").alias("violations"),
                F.col(f"a{2 * i + 1}").alias("max_length"),
            )
            for i, c in enumerate(cols)
        ]
        frames.append(row.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs))))
    out = _union(frames, spark, T.StructType(FIT_SCHEMA.fields[:5]))
    return out.select(*FIT_SCHEMA.fieldNames()[:5], (F.col("violations") == 0).alias("passed"))


def misfit_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows holding some text longer than its declared length."""
    conds = [too_long(col(c.name), c.max_chars) for c in spec.columns if c.max_chars is not None and c.name in df.columns]
    if not conds:
        return df.limit(0)
    return df.where(reduce(lambda a, b: a | b, conds))


# ---------------------------------------------------------------- primary key
PK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key_columns", T.StringType()),
        T.StructField("null_keys", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


class KeyViolation(RuntimeError):
    """Raised by ``check_primary_key(mode='fail')``."""


def key_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """``(null_keys, duplicate_keys, duplicate_rows)`` for a single or composite key."""
    any_null = reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])
    per_key = df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("n"), F.max(any_null.cast("int")).alias("has_null"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if((F.col("has_null") == 0) & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when((F.col("has_null") == 0) & (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def check_primary_key(
    spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame], mode: str = "warn"
) -> DataFrame:
    """Uniqueness and non-NULL keys per table; ``mode='fail'`` raises on any violation."""
    frames = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        keys = spec.key_columns
        if not keys:
            frames.append(
                spark.createDataFrame([(name, "", 0, 0, 0, "no_key")], PK_SCHEMA)
            )
            continue
        st = key_stats(tables[name], keys)
        status = F.when((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0), "ok").otherwise("violated")
        frames.append(
            st.select(F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "*").withColumn("status", status)
        )
    report = _union(frames, spark, PK_SCHEMA).select(*PK_SCHEMA.fieldNames())
    if mode == "fail":
        bad = [r["table_name"] for r in report.where(F.col("status") == "violated").select("table_name").collect()]
        if bad:
            raise KeyViolation("primary key violated in: " + ", ".join(sorted(bad)))
    return report


# ---------------------------------------------------------------- foreign keys
def parent_keys(parent: DataFrame, column: str = "id") -> DataFrame:
    """Distinct non-NULL parent keys."""
    return parent.where(col(column).isNotNull()).select(col(column).alias("_parent_key")).distinct()


def reference_counts(child: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL reference values with the number of child rows holding each."""
    return (
        child.where(col(column).isNotNull())
        .groupBy(col(column).alias("_ref"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("_rows"))
    )


def orphan_values(child: DataFrame, column: str, parent: DataFrame | None, parent_column: str = "id") -> DataFrame:
    """``(_ref, _rows)`` for reference values that match no parent key (all, when the parent is absent)."""
    refs = reference_counts(child, column)
    if parent is None:
        return refs
    return refs.join(parent_keys(parent, parent_column), F.col("_ref") == F.col("_parent_key"), "left_anti")


FK_SCHEMA = T.StructType(
    [
        T.StructField("child_table", T.StringType()),
        T.StructField("child_column", T.StringType()),
        T.StructField("parent_table", T.StringType()),
        T.StructField("orphan_rows", T.LongType()),
        T.StructField("orphan_values", T.LongType()),
    ]
)


def check_foreign_keys(spark: SparkSession, tables: dict[str, DataFrame], edges=FOREIGN_KEYS) -> DataFrame:
    """Orphan rows and distinct orphan values per relationship; NULL references pass."""
    frames = []
    for fk in edges:
        if fk.child not in tables or fk.column not in tables[fk.child].columns:
            continue
        orphans = orphan_values(tables[fk.child], fk.column, tables.get(fk.parent), fk.parent_column)
        frames.append(
            orphans.agg(
                F.lit(fk.child).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                F.lit(fk.parent).alias("parent_table"),
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
            )
        )
    return _union(frames, spark, FK_SCHEMA)


ORPHAN_SCHEMA = T.StructType(
    [
        T.StructField("child_table", T.StringType()),
        T.StructField("child_column", T.StringType()),
        T.StructField("child_id", T.LongType()),
        T.StructField("missing_value", T.LongType()),
        T.StructField("occurrences", T.LongType()),
    ]
)


def orphan_rows(spark: SparkSession, tables: dict[str, DataFrame], edges=FOREIGN_KEYS, key: str = "id") -> DataFrame:
    """Each orphaned ``(child id, missing value)`` per relationship with its number of rows."""
    frames = []
    for fk in edges:
        if fk.child not in tables or fk.column not in tables[fk.child].columns:
            continue
        child = tables[fk.child].where(col(fk.column).isNotNull())
        parent = tables.get(fk.parent)
        if parent is not None:
            child = child.join(parent_keys(parent, fk.parent_column), col(fk.column) == F.col("_parent_key"), "left_anti")
        frames.append(
            child.groupBy(col(key).cast("bigint").alias("child_id"), col(fk.column).cast("bigint").alias("missing_value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
            .select(F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column"), "child_id", "missing_value", "occurrences")
        )
    return _union(frames, spark, ORPHAN_SCHEMA)


HOT_SCHEMA = T.StructType(
    [
        T.StructField("child_table", T.StringType()),
        T.StructField("child_column", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("parent_value", T.LongType()),
        T.StructField("child_rows", T.LongType()),
        T.StructField("share", T.DoubleType()),
    ]
)


def fk_hot_keys(spark: SparkSession, tables: dict[str, DataFrame], k: int = 10, edges=FOREIGN_KEYS) -> DataFrame:
    """The ``k`` most referenced values per relationship and their share of references."""
    frames = []
    for fk in edges:
        if fk.child not in tables or fk.column not in tables[fk.child].columns:
            continue
        refs = reference_counts(tables[fk.child], fk.column)
        # Top k per edge without a global sort: TakeOrderedAndProject keeps k rows per task,
        # so the numbering window below sees at most k rows.
        top = refs.orderBy(F.desc("_rows"), F.asc("_ref")).limit(k)
        ranked = top.select(
            "_ref",
            "_rows",
            F.lit(1).alias("_edge"),
            F.row_number().over(Window.orderBy(F.desc("_rows"), F.asc("_ref"))).alias("rank"),
        )
        total = refs.agg(F.lit(1).alias("_edge"), F.sum("_rows").alias("_total"))
        frames.append(
            ranked.join(F.broadcast(total), "_edge").select(
                F.lit(fk.child).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                F.col("rank").cast("int").alias("rank"),
                F.col("_ref").cast("bigint").alias("parent_value"),
                F.col("_rows").cast("bigint").alias("child_rows"),
                (F.col("_rows") / F.col("_total")).cast("double").alias("share"),
            )
        )
    return _union(frames, spark, HOT_SCHEMA)


def resolved(df: DataFrame, edges: list[ForeignKey], kept_keys: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``df`` whose every non-NULL reference on ``edges`` is among the kept parent keys."""
    out = df
    for fk in edges:
        keys = kept_keys.get(fk.parent)
        if keys is None:
            out = out.where(col(fk.column).isNull())
            continue
        # Parent keys are distinct, so the outer join adds no rows; one pass keeps NULL references too.
        # The second condition says the same again, but spreads the NULL references over all tasks.
        spread = F.pmod(F.hash(*[col(c) for c in df.columns]), F.lit(10_000)).try_cast(df.schema[fk.column].dataType)
        same = (col(fk.column) == F.col("_parent_key")) & (F.coalesce(col(fk.column), spread) == F.col("_parent_key"))
        out = (
            out.join(keys, same, "left")
            .where(col(fk.column).isNull() | F.col("_parent_key").isNotNull())
            .drop("_parent_key")
        )
    return out
