"""Copy one table from a source into a target: normalise, stage, check, publish.

Rows are written once, to a segment that no reader can see yet. The checks
then run on the staged Parquet (columnar, so they read only the columns they
need), and the segment is either published in one atomic commit or discarded,
leaving the previous content of the table readable throughout. Row counts and
encoded bytes are observed during the staged write itself.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import TableSpec, col
from ferry.functions.encode import csv_record_col
from ferry.functions.normalize import normalize, target_schema
from ferry.operators.checks import required_columns, too_long
from ferry.parallel import run_parallel
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource

log = logging.getLogger("ferry.copy")


@dataclass
class CopyResult:
    table_name: str
    source_rows: int = 0
    target_rows: int = 0
    next_id: int = 1
    status: str = "loaded"
    bytes: int = 0
    duration_s: float = 0.0
    checks: dict = field(default_factory=dict)


def _row_checks(df: DataFrame, spec: TableSpec, key: str, key_required: bool = True) -> list:
    """Aggregates over rows that decide publishing: rows, required-column NULLs, over-long text, highest key."""
    req = [c for c in required_columns(spec) if c in df.columns and (key_required or c != key)]
    bounded = [c for c in spec.columns if c.max_chars is not None and c.name in df.columns]
    null_req = F.lit(False)
    for c in req:
        null_req = null_req | col(c).isNull()
    misfit = F.lit(False)
    for c in bounded:
        misfit = misfit | F.coalesce(too_long(col(c.name), c.max_chars), F.lit(False))
    return [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(null_req).cast("bigint").alias("null_required"),
        F.count_if(misfit).cast("bigint").alias("misfit"),
        F.max(col(key)).cast("bigint").alias("max_id"),
    ]


def key_check(df: DataFrame, key: str) -> dict:
    """``key_rows`` (rows whose key is NULL or shared), ``duplicate_keys`` and ``null_keys``.

    Reads only the key column; keys are counted map-side before the shuffle.
    """
    per_key = df.select(col(key).alias("_k")).groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    r = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("bigint").alias("key_rows"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).collect()[0]
    return r.asDict()


def write_checked(
    target: Target, spec: TableSpec, rows: DataFrame, slot: str | None = None, key: str | None = None, measure_bytes: bool = False,
    key_required: bool = True,
):
    """Write a staged segment and return it with the publishing stats.

    Row counts, required-column NULLs, over-long text and the largest key are
    observed during the write itself; only the key-uniqueness check reads the
    staged segment again, and only its key column. ``measure_bytes`` adds the
    size of the rows as load-ready CSV records, which costs a text rendering of
    every value, so it is off unless a report needs it. Without ``key_required``, a
    NULL key counts among the key's faults only, not among the required columns'.
    """
    key = key or spec.key
    obs = Observation(f"stage-{spec.name}-{uuid.uuid4().hex[:8]}")
    metrics = _row_checks(rows, spec, key, key_required)
    if measure_bytes:
        rec = csv_record_col(rows)
        metrics.append(F.coalesce(F.sum(F.octet_length(rec) + 1), F.lit(0)).cast("bigint").alias("bytes"))
    observed_rows = rows.observe(obs, *metrics)
    schema = rows.schema
    seg = target.write_segment(spec.name, observed_rows, slot)
    stats = {k: (int(v) if v is not None else None) for k, v in obs.get.items()}
    stats.setdefault("bytes", None)
    stats.update(key_check(target.read_segment(spec.name, seg, schema), key))
    return seg, stats


def next_id_of(max_id) -> int:
    """The next identity value after ``max_id`` (1 when there is no positive key)."""
    return max(int(max_id or 0), 0) + 1


def rows_for(source: ParquetSource, target: Target, spec: TableSpec, schema: T.StructType) -> DataFrame:
    """Normalised source rows in the columns of a target definition, described or not."""
    return target.aligned(spec.name, normalize(source.scan(spec, extra="keep"), spec, extra="keep"), schema)


def prepared_rows(source: ParquetSource, target: Target, spec: TableSpec, keep_definition: bool = True):
    """Normalised source rows and the schema they are published with.

    When the target table exists and its definition is kept, its columns drive
    the read: new source columns are ignored, and a target column the source
    lacks fails here, before anything is written.
    """
    current = target.schema(spec.name) if keep_definition else None
    if current is not None:
        stored = set(source.file_schema(spec.name).fieldNames())
        missing = [f.name for f in current.fields if f.name not in stored]
        if missing:
            raise ValueError(f"source {spec.name} lacks target columns: {', '.join(missing)}")
        return rows_for(source, target, spec, current), current
    return normalize(source.scan(spec), spec), target_schema(spec)


def copy_table(
    source: ParquetSource,
    target: Target,
    spec: TableSpec,
    validate: bool = True,
    keep_definition: bool = True,
) -> CopyResult:
    """Full refresh of one table: publish whole, or reject and keep the old content."""
    t0 = time.perf_counter()
    name = spec.name
    rows, schema = prepared_rows(source, target, spec, keep_definition)
    seg, stats = write_checked(target, spec, target.aligned(name, rows, schema))
    result = CopyResult(name, source_rows=stats["rows"], bytes=stats["bytes"] or 0, checks=stats)
    ok = not validate or (stats["key_rows"] == 0 and stats["null_required"] == 0 and stats["misfit"] == 0)
    if ok:
        result.next_id = next_id_of(stats["max_id"])
        target.commit_segment(name, seg, schema, identity_next=result.next_id)
        result.target_rows = stats["rows"]
    else:
        target.discard_segment(name, seg)
        result.status = "rejected"
        if not target.exists(name):
            # A first load that is rejected still leaves an empty table with its definition.
            target.create(name, schema)
            target.set_identity(name, 1)
        agg = target.read(name).agg(F.count(F.lit(1)).cast("bigint"), F.max(col(spec.key)).cast("bigint")).collect()[0]
        result.target_rows = int(agg[0])
        result.next_id = next_id_of(agg[1])
    result.duration_s = time.perf_counter() - t0
    log.info("%s: source rows %d, target rows %d, %s", name, result.source_rows, result.target_rows, result.status)
    return result


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("next_id", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def replicate_direct(source: ParquetSource, target: Target, specs: dict[str, TableSpec], workers: int = 8) -> DataFrame:
    """Refresh every described table into ``target``; one report row per table.

    Every source table must exist before anything is written. Each table is
    normalised, staged, checked (keys, required columns, declared lengths) and
    published whole, or rejected with its previous content kept. Identity
    counters are set to the next key after the loaded maximum.
    """
    missing = [t for t in specs if not source.exists(t)]
    if missing:
        raise ValueError(f"source tables not found: {', '.join(missing)}")
    results = run_parallel(lambda s: copy_table(source, target, s), specs.values(), workers)
    rows = [(r.table_name, r.source_rows, r.target_rows, r.next_id, r.status) for r in results]
    return source.spark.createDataFrame(rows, REPORT_SCHEMA)


def reload_truncate(source: ParquetSource, target: Target, spec: TableSpec) -> DataFrame:
    """Replace a table's rows keeping its definition (created from the descriptors if missing)."""
    if not target.exists(spec.name):
        target.create(spec.name, target_schema(spec))
    copy_table(source, target, spec, validate=False, keep_definition=True)
    return target.read(spec.name)


def reload_recreate(source: ParquetSource, target: Target, spec: TableSpec) -> DataFrame:
    """Drop and recreate one table from the live source columns, then load and check keys.

    Described columns take their mapped types; undescribed source columns keep
    their source type and follow in source order.
    """
    src = source.scan(spec, extra="keep")
    rows = normalize(src, spec, extra="keep")
    schema = target_schema(spec, src, extra="keep")
    # The old table stays readable until its new definition and rows are committed together.
    seg, stats = write_checked(target, spec, target.aligned(spec.name, rows, schema))
    target.commit_segment(spec.name, seg, schema, identity_next=next_id_of(stats["max_id"]))
    if spec.key_columns and (stats["duplicate_keys"] or stats["null_keys"]):
        log.warning("%s: primary key has %d duplicate and %d NULL keys", spec.name, stats["duplicate_keys"], stats["null_keys"])
    return target.read(spec.name)


def load_table(target: Target, table: str, rows: DataFrame) -> DataFrame:
    """Append rows to an existing target table by column name, keeping their keys."""
    target.append(table, rows)
    return target.read(table)


def load_atomic(target: Target, table: str, rows: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Replace a table's content in one commit; a failed write leaves the old content."""
    target.replace(table, rows, schema=schema)
    return target.read(table)
