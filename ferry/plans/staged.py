"""Staged full refresh through CSV chunk files, and the CSV round-trip check.

Each table is exported in key order as numbered, headerless CSV chunks of at
most ``chunk_size`` rows; every chunk file is loaded back; keys are checked
(duplicates and NULLs only warn); then the table is recreated from the live
source columns with its rows and identity counter in one commit. The staging folder is
new for every run, so a retry reloads exactly one export and never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import TableSpec
from ferry.functions.normalize import normalize, target_schema
from ferry.operators.compare import side_counts
from ferry.plans.copy import next_id_of, run_parallel, write_checked
from ferry.sinks.csv_export import export_csv_chunks, timed_write
from ferry.sinks.target import Target
from ferry.sources.csv import scan_csv
from ferry.sources.files import ParquetSource

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("chunk_files", T.IntegerType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("duplicate_keys", T.LongType()),
        T.StructField("next_id", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def export_and_load(source: ParquetSource, target: Target, spec: TableSpec, staging: str, chunk_size: int) -> tuple:
    src = source.scan(spec, extra="keep")
    rows = normalize(src, spec, extra="keep")
    schema = target_schema(spec, src, extra="keep")
    manifest = export_csv_chunks(rows, f"{staging}/{spec.name}", chunk_size, spec.key).collect()
    source_rows = sum(int(m["row_count"]) for m in manifest)
    files = [m["path"] for m in manifest]
    loaded = scan_csv(source.spark, files, schema)
    seg, stats = write_checked(target, spec, loaded, key_required=False)
    if stats["null_required"] or stats["misfit"]:
        target.discard_segment(spec.name, seg)
        target.create(spec.name, schema)
        target.set_identity(spec.name, 1)
        return (spec.name, source_rows, len(files), 0, stats["duplicate_keys"], 1, "rejected")
    nxt = next_id_of(stats["max_id"])
    target.commit_segment(spec.name, seg, schema, identity_next=nxt)
    return (spec.name, source_rows, len(files), stats["rows"], stats["duplicate_keys"], nxt, "loaded")


def replicate_via_files(
    source: ParquetSource, target: Target, specs: dict[str, TableSpec], staging: str | None = None, chunk_size: int = 500_000
) -> DataFrame:
    """Export, recreate, load and check every described table; one report row per table."""
    missing = [t for t in specs if not source.exists(t)]
    if missing:
        raise ValueError(f"source tables not found: {', '.join(missing)}")
    staging = staging or fsutil.fresh_dir(source.spark, "staging")
    results = run_parallel(lambda s: export_and_load(source, target, s, staging, chunk_size), specs.values())
    return source.spark.createDataFrame(results, STAGED_SCHEMA)


ROUND_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("mismatched_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def round_trip(spark: SparkSession, source: ParquetSource, spec: TableSpec, staging: str) -> tuple:
    """Write one table as CSV, read it back, and compare the row multisets in one shuffle."""
    rows = normalize(source.scan(spec), spec)
    path = f"{staging}/{spec.name}"
    written, _, _ = timed_write(rows, path)
    back = scan_csv(spark, path, spec.schema())
    c = side_counts(rows, back, spec.column_names).agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("read"),
        F.coalesce(F.sum(F.abs(F.col("s") - F.col("t"))), F.lit(0)).cast("bigint").alias("mismatched"),
    ).collect()[0]
    read, mism = int(c["read"]), int(c["mismatched"])
    return (spec.name, written, read, mism, mism == 0 and written == read)


def csv_round_trip_check(source: ParquetSource, specs: dict[str, TableSpec], staging: str | None = None) -> DataFrame:
    """Export each table as CSV, read it back typed, and compare with the normalised source."""
    spark = source.spark
    staging = staging or fsutil.fresh_dir(spark, "roundtrip")
    present = [s for s in specs.values() if source.exists(s.name)]
    results = run_parallel(lambda s: round_trip(spark, source, s, staging), present)
    return spark.createDataFrame(results, ROUND_TRIP_SCHEMA)
