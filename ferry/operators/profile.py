"""Reports that describe tables before or after a copy.

Each per-table report computes all of its columns in one aggregate pass and
unpivots the single result row; the union over tables runs as one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ferry import fsutil
from ferry.catalog import TableSpec, col
from ferry.functions.encode import with_record
from ferry.functions.normalize import TIMESTAMP_TYPES
from ferry.operators.ranking import RANK, rank_rows
from ferry.parallel import run_parallel


def _union(frames, spark, schema):
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, frames)


def _descriptor_rows(spec: TableSpec):
    return [
        (spec.name, c.name, c.ordinal, c.data_type, c.type_name, c.char_len, "YES" if c.nullable else "NO", int(c.is_identity))
        for c in spec.columns
    ]


COLUMN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("char_len", T.IntegerType()),
        T.StructField("nullable", T.StringType()),
        T.StructField("is_identity", T.IntegerType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("max_length", T.IntegerType()),
    ]
)


def column_report(spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame]) -> DataFrame:
    """Declared description of every column beside its observed NULL count and longest text."""
    declared = spark.createDataFrame(
        [r for s in specs.values() for r in _descriptor_rows(s)], T.StructType(COLUMN_REPORT_SCHEMA.fields[:8])
    )
    frames = []
    obs_schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("null_count", T.LongType()),
            T.StructField("max_length", T.IntegerType()),
        ]
    )
    for name, spec in specs.items():
        if name not in tables:
            continue
        df = tables[name]
        cols = [c for c in spec.columns if c.name in df.columns]
        if not cols:
            continue
        aggs = []
        for c in cols:
            aggs.append(F.count_if(col(c.name).isNull()).cast("bigint"))
            aggs.append(F.max(F.char_length(col(c.name))).cast("int") if c.is_text else F.lit(None).cast("int"))
        row = df.agg(*[a.alias(f"a{i}") for i, a in enumerate(aggs)])
        pairs = [
            F.struct(F.lit(c.name).alias("column_name"), F.col(f"a{2 * i}").alias("null_count"), F.col(f"a{2 * i + 1}").alias("max_length"))
            for i, c in enumerate(cols)
        ]
        frames.append(row.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs))))
    observed = _union(frames, spark, obs_schema)
    return declared.join(observed, ["table_name", "column_name"], "left").select(*COLUMN_REPORT_SCHEMA.fieldNames())


CARD_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("approx_distinct", T.DoubleType()),
    ]
)


def distinct_sketch(c, dtype: T.DataType, lg_k: int = 14):
    """Estimated distinct non-NULL values of one column from a DataSketches HLL sketch.

    The sketch takes integers, strings and binaries; other types are compared
    through an exact cast (small integers and booleans to int, the rest to text).
    """
    if isinstance(dtype, (T.StringType, T.LongType, T.IntegerType, T.BinaryType)):
        value = c
    elif isinstance(dtype, (T.ShortType, T.ByteType, T.BooleanType)):
        value = c.cast("int")
    else:
        value = c.cast("string")
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))


def approx_column_cardinality(
    spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame], lg_k: int = 14, exact_below: int = 1000
) -> DataFrame:
    """Distinct-value estimates for every described column, exact when small.

    One pass per table computes a DataSketches HLL sketch (2^14 registers,
    under 1% relative standard error) for every column, each a compact binary
    aggregation buffer that partial aggregation merges map-side. The
    few columns whose estimate is near or under ``exact_below`` are counted
    exactly in a second pass, as the size of their set of values: the sketch
    bounds that set, so no task holds more than about ``exact_below`` values
    per column. Tables run concurrently.
    """
    declared = spark.createDataFrame([(s.name, c.name) for s in specs.values() for c in s.columns], T.StructType(CARD_SCHEMA.fields[:2]))

    def one(item):
        name, spec = item
        df = tables[name]
        cols = [c.name for c in spec.columns if c.name in df.columns]
        if not cols:
            return []
        types = {f.name: f.dataType for f in df.schema.fields}
        est = df.agg(*[distinct_sketch(col(c), types[c], lg_k).alias(f"a{i}") for i, c in enumerate(cols)]).collect()[0]
        estimates = {c: float(est[f"a{i}"]) for i, c in enumerate(cols)}
        # With 2^14 registers the relative standard error is under 1%, so 10% headroom is ample.
        small = [c for c in cols if estimates[c] <= exact_below * 1.1]
        if small:
            # These columns hold about exact_below values or fewer, so each set is bounded;
            # one pass with map-side partial sets, no row expansion per column.
            exact = df.agg(*[F.size(F.collect_set(col(c))).alias(f"e{i}") for i, c in enumerate(small)]).collect()[0]
            for i, c in enumerate(small):
                estimates[c] = float(exact[f"e{i}"])
        return [(name, c, v) for c, v in estimates.items()]

    rows = [r for rs in run_parallel(one, [(n, s) for n, s in specs.items() if n in tables]) for r in rs]
    est_df = spark.createDataFrame(rows, CARD_SCHEMA)
    return declared.join(est_df, ["table_name", "column_name"], "left").select(*CARD_SCHEMA.fieldNames())


SIZE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("p50", T.LongType()),
        T.StructField("p90", T.LongType()),
        T.StructField("p99", T.LongType()),
        T.StructField("max_bytes", T.LongType()),
    ]
)


def row_size_quantiles(spark: SparkSession, tables: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 and exact maximum of the encoded record size per table.

    ``tables`` hold rows in load-ready column order; the size of a row is its
    CSV record in UTF-8 with the line ending. ``percentile_approx`` with
    ``accuracy`` 10000 keeps the rank error under 1/10000 of the rows.
    """
    frames = []
    for name, df in tables.items():
        sized = with_record(df).select("record_bytes")
        pct = F.percentile_approx("record_bytes", [0.5, 0.9, 0.99], accuracy)
        frames.append(
            sized.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                pct.alias("_p"),
                F.max("record_bytes").cast("bigint").alias("max_bytes"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.col("_p")[0].cast("bigint").alias("p50"),
                F.col("_p")[1].cast("bigint").alias("p90"),
                F.col("_p")[2].cast("bigint").alias("p99"),
                "max_bytes",
            )
        )
    return _union(frames, spark, SIZE_SCHEMA)


LOSSY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("changed", T.LongType()),
    ]
)


def lossy_copy_audit(spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame]) -> DataFrame:
    """Per text column, values '' that become NULL; per datetime column, values losing a fraction."""
    frames = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        df = tables[name]
        checks = []
        for c in spec.columns:
            if c.name not in df.columns:
                continue
            if isinstance(c.spark_type, T.StringType):
                checks.append((c.name, "empty_text", F.count_if(col(c.name) == F.lit(""))))
            elif isinstance(c.spark_type, TIMESTAMP_TYPES):
                sec = F.extract(F.lit("SECOND"), col(c.name).cast(T.TimestampNTZType()))
                checks.append((c.name, "sub_second", F.count_if(col(c.name).isNotNull() & (sec != F.floor(sec)))))
        if not checks:
            continue
        row = df.agg(*[e.alias(f"a{i}") for i, (_, _, e) in enumerate(checks)])
        pairs = [
            F.struct(F.lit(n).alias("column_name"), F.lit(k).alias("kind"), F.col(f"a{i}").cast("bigint").alias("changed"))
            for i, (n, k, _) in enumerate(checks)
        ]
        frames.append(row.select(F.lit(name).alias("table_name"), F.inline(F.array(*pairs))))
    return _union(frames, spark, LOSSY_SCHEMA)


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("file_type", T.StringType()),
    ]
)


def schema_drift_report(spark: SparkSession, specs: dict[str, TableSpec], file_schemas: dict[str, T.StructType | None]) -> DataFrame:
    """Columns added at the source without a descriptor, and described columns the source lost.

    Works on schemas only (catalog metadata), so no table data is read.
    """
    rows = []
    for name in sorted(set(specs) | set(file_schemas)):
        spec = specs.get(name)
        schema = file_schemas.get(name)
        described = spec.column_names if spec else []
        present = {f.name: f.dataType.simpleString() for f in schema.fields} if schema is not None else {}
        for f_name, f_type in present.items():
            if f_name not in described and spec is not None:
                rows.append((name, f_name, "added", f_type))
        for c in described:
            if c not in present:
                rows.append((name, c, "removed", None))
    return spark.createDataFrame(rows, DRIFT_SCHEMA)


TYPES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("expected_nullable", T.BooleanType()),
        T.StructField("actual_nullable", T.BooleanType()),
        T.StructField("match", T.BooleanType()),
    ]
)


def check_target_types(spark: SparkSession, specs: dict[str, TableSpec], target_schemas: dict[str, T.StructType | None]) -> DataFrame:
    """Target column types and nullability against what the descriptors map to."""
    rows = []
    for name, spec in specs.items():
        schema = target_schemas.get(name)
        actual = {f.name: f for f in schema.fields} if schema is not None else {}
        for c in spec.columns:
            f = actual.get(c.name)
            a_type = f.dataType.simpleString() if f is not None else None
            a_null = f.nullable if f is not None else None
            match = f is not None and a_type == c.type_name and a_null == c.nullable
            rows.append((name, c.name, c.type_name, a_type, c.nullable, a_null, match))
    return spark.createDataFrame(rows, TYPES_SCHEMA)


GAP_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("gap_start", T.LongType()),
        T.StructField("gap_end", T.LongType()),
        T.StructField("missing", T.LongType()),
    ]
)


def identity_gaps(spark: SparkSession, tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Runs of missing keys between consecutive present keys, per table.

    Distinct keys get exact ranks (range-partitioned, no whole-table window);
    each key is then equi-joined with the key ranked right after it, and a
    difference above one is a gap.
    """
    def gaps_of(item):
        name, df = item
        keys = df.where(col(key).isNotNull()).select(col(key).cast("bigint").alias("k")).distinct()
        ranked = rank_rows(keys, ["k"]).select("k", RANK)
        following = ranked.select((F.col(RANK) - 1).alias(RANK), F.col("k").alias("k_next"))
        gaps = ranked.join(following, RANK).where(F.col("k_next") - F.col("k") > 1)
        return gaps.select(
            F.lit(name).alias("table_name"),
            (F.col("k") + 1).alias("gap_start"),
            (F.col("k_next") - 1).alias("gap_end"),
            (F.col("k_next") - F.col("k") - 1).alias("missing"),
        )

    # Each table's rank is materialised while its frame is built; build them concurrently.
    frames = run_parallel(gaps_of, list(tables.items()))
    return _union(frames, spark, GAP_SCHEMA)


# Time column of each table, used to find rows dated before rows with smaller keys.
TIME_COLUMNS = {
    "users": "creation_date",
    "posts": "creation_date",
    "comments": "creation_date",
    "votes": "creation_date",
    "badges": "date",
    "post_links": "creation_date",
}

LATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("max_lag_seconds", T.LongType()),
    ]
)


def _prefix_max_pass(key: str):
    def run(batches):
        import pandas as pd

        carry = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            # Max time of each key in this batch, then the max over all strictly smaller keys.
            per_key = pdf.groupby(key, sort=True)["_t"].max()
            before = per_key.cummax().shift(1)
            if carry is not None:
                before = before.fillna(carry).clip(lower=carry)
            pdf["_local_before"] = pdf[key].map(before).astype("float64")
            top = per_key.max()
            carry = top if carry is None else max(carry, top)
            yield pdf

    return run


def late_rows(df: DataFrame, key: str, time_col: str, partitions: int | None = None) -> DataFrame:
    """Rows dated before some row with a smaller key, with the size of the lag.

    A copy that resumes from a time high-water mark would miss exactly these
    rows. Rows are first reduced to distinct ``(key, time)`` pairs with counts,
    range-partitioned by key and sorted; one Arrow-batched pass keeps a running
    maximum per partition, and the maximum of all earlier partitions (one row
    per partition) is broadcast back. Returns ``(key, time, copies, lag_seconds)``.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pairs = (
        df.where(col(key).isNotNull() & col(time_col).isNotNull())
        .groupBy(col(key).alias(key), col(time_col).cast("timestamp_ntz").alias("_ts"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("_copies"))
        # Microseconds since the epoch of the wall-clock value; no time zone is involved.
        .withColumn("_t", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `_ts`)").cast("double"))
    )
    ordered = pairs.repartitionByRange(n, col(key)).sortWithinPartitions(col(key), "_t").withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(ordered.schema.fields + [T.StructField("_local_before", T.DoubleType())])
    fsutil.checkpoint_root(df.sparkSession)
    passed = ordered.mapInPandas(_prefix_max_pass(key), schema).checkpoint(eager=True)
    tops = passed.groupBy("_pid").agg(F.max("_t").alias("_top"))
    earlier = tops.select("_pid", F.max("_top").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    joined = passed.join(F.broadcast(earlier), "_pid")
    before = F.greatest(F.col("_local_before"), F.col("_earlier"))
    return joined.where(before.isNotNull() & (F.col("_t") < before)).select(
        col(key),
        F.col("_ts").alias(time_col),
        F.col("_copies").alias("copies"),
        F.floor((before - F.col("_t")) / 1_000_000).cast("bigint").alias("lag_seconds"),
    )


def late_rows_report(spark: SparkSession, tables: dict[str, DataFrame], time_columns: dict[str, str] = TIME_COLUMNS, key: str = "id") -> DataFrame:
    """Per table: rows, rows dated before a row with a smaller key, and the largest lag."""

    def one(item):
        name, df = item
        late = late_rows(df, key, time_columns[name])
        total = df.agg(F.lit(1).alias("_j"), F.count(F.lit(1)).cast("bigint").alias("rows"))
        stats = late.agg(
            F.lit(1).alias("_j"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("late_rows"),
            F.max("lag_seconds").cast("bigint").alias("max_lag_seconds"),
        )
        return total.join(stats, "_j").select(F.lit(name).alias("table_name"), "rows", "late_rows", "max_lag_seconds")

    present = [(n, df) for n, df in tables.items() if n in time_columns and time_columns[n] in df.columns]
    return _union(run_parallel(one, present), spark, LATE_SCHEMA)


LINK_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("related_post_id", T.LongType()),
        T.StructField("link_type_id", T.LongType()),
        T.StructField("links", T.LongType()),
        T.StructField("ids", T.LongType()),
    ]
)


def duplicate_link_pairs(post_links: DataFrame) -> DataFrame:
    """Links between the same two posts, of the same type, recorded under more than one id."""
    return (
        post_links.groupBy("post_id", "related_post_id", "link_type_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("links"), F.count_distinct("id").cast("bigint").alias("ids"))
        .where(F.col("ids") > 1)
        .select(
            F.col("post_id").cast("bigint"), F.col("related_post_id").cast("bigint"), F.col("link_type_id").cast("bigint"), "links", "ids"
        )
    )
