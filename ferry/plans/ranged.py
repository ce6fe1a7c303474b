"""Copy a large table as equal-count key ranges that commit independently.

The ranges are computed in one pass (exact ``NTILE`` over distinct keys, via
the distributed rank); only their bounds reach the driver. Each range is then
read with its own inclusive key predicate, normalised, checked and committed as
one slot of the target table, so a failed range can be retried without
touching the ranges already committed.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import TableSpec, col
from ferry.functions.hashing import H1, H2, with_row_key
from ferry.functions.normalize import target_schema
from ferry.operators.ranges import balanced_key_ranges, range_bounds, range_predicate
from ferry.operators.ranking import RANK, TOTAL_KEYS, ntile_col, rank_rows
from ferry.plans.copy import next_id_of, rows_for, run_parallel, write_checked
from ferry.sinks.target import Target
from ferry.sources.files import ParquetSource

log = logging.getLogger("ferry.ranged")

RANGE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("partition_num", T.IntegerType()),
        T.StructField("min_id", T.LongType()),
        T.StructField("max_id", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("duration_s", T.DoubleType()),
    ]
)


def slot_name(partition_num: int) -> str:
    return f"range={partition_num}"


def copy_range(source: ParquetSource, target: Target, spec: TableSpec, bound, validate: bool = True) -> tuple:
    """Read, normalise, stage, check and commit one key range as its own slot."""
    num, lo, hi = bound
    t0 = time.perf_counter()
    schema = target.schema(spec.name)
    rows = rows_for(source, target, spec, schema).where(range_predicate(spec.key, lo, hi))
    seg, stats = write_checked(target, spec, rows, slot_name(num), measure_bytes=True)
    n_rows, n_bytes = stats["rows"], stats["bytes"]
    status = "loaded"
    if validate and (stats["key_rows"] or stats["null_required"] or stats["misfit"]):
        status = "rejected"
    if status == "loaded":
        target.commit_segment(spec.name, seg, schema, identity_next=target.identity_next(spec.name), keep_other_slots=True)
    else:
        target.discard_segment(spec.name, seg)
    return (num, lo, hi, n_rows, status, n_bytes, time.perf_counter() - t0)


def finalize(target: Target, spec: TableSpec) -> int:
    """Set the identity counter after all ranges are in."""
    top = target.read(spec.name).agg(F.max(col(spec.key)).cast("bigint")).collect()[0][0]
    nxt = next_id_of(top)
    target.set_identity(spec.name, nxt)
    return nxt


def table_ranges(source: ParquetSource, spec: TableSpec, n: int = 4) -> list[tuple]:
    """``(partition_num, min_id, max_id)`` of the ``n`` balanced ranges of a source table."""
    return range_bounds(balanced_key_ranges(source.scan(spec), n, spec.key))


def dealt_ranges(source: ParquetSource, target: Target, spec: TableSpec, n: int, anew: bool) -> list[tuple]:
    """The ranges of a run, recorded with the table, so that a later retry copies the same keys.

    The source may have grown by then, and ranges dealt from it again would leave gaps.
    """
    recorded = None if anew else target.meta(spec.name).get("ranges")
    if recorded is None:
        recorded = table_ranges(source, spec, n)
        target.set_meta(spec.name, ranges=recorded)
    return [tuple(bound) for bound in recorded]


def replicate_by_ranges(
    source: ParquetSource, target: Target, spec: TableSpec, n: int = 4, validate: bool = True, only: list[int] | None = None
) -> DataFrame:
    """Copy one table as ``n`` balanced key ranges; one report row per range.

    A full run replaces the table's rows and keeps its definition. ``only`` restricts the
    run to some range numbers of an earlier run, with the bounds of that run (the others are
    left as they are). Rows that the source got since then are not in these ranges;
    ``copy_new_keys`` adds them.
    """
    anew = only is None or not target.exists(spec.name)
    if anew:
        # A full run starts from an empty table, whatever wrote its rows before.
        target.create(spec.name, target.schema(spec.name) or target_schema(spec))
    bounds = dealt_ranges(source, target, spec, n, anew)
    if only is not None:
        bounds = [b for b in bounds if b[0] in only]
    results = run_parallel(lambda b: copy_range(source, target, spec, b, validate), bounds, workers=n + 1)
    finalize(target, spec)
    return source.spark.createDataFrame(sorted(results), RANGE_REPORT_SCHEMA)


def retry_range(source: ParquetSource, target: Target, spec: TableSpec, bound, validate: bool = False) -> DataFrame:
    """Re-copy one range, replacing only that range's committed rows; repeat-safe."""
    copy_range(source, target, spec, bound, validate)
    finalize(target, spec)
    return target.read(spec.name)


NEW_KEYS_SCHEMA = "run int, partition_num int, min_id bigint, max_id bigint, rows bigint, status string"


def copy_new_keys(rows: DataFrame, target: Target, table: str, n: int = 4, run: int = 1, key: str = "id") -> DataFrame:
    """Copy the rows whose keys the target lacks, as ``n`` balanced ranges of these keys; one report row for each.

    The target's own keys are the record of what was copied, so it doesn't matter where in the
    order new keys appear, or which ranges of earlier runs failed. Each range commits by itself.
    One that fails is reported, and its keys are dealt again in the next run. A run over rows that
    are all copied adds nothing. If the table has columns ``run`` and ``partition_num``, they
    say which range brought each row. Rows without a key count as copied if the target holds an
    equal row.
    """
    schema = target.schema(table)
    columns = [f.name for f in schema.fields if f.name in rows.columns]
    lacking = rows.select(key).where(col(key).isNotNull()).join(target.read(table).select(key), key, "left_anti")
    ranked = rank_rows(lacking.distinct(), [key])
    fsutil.checkpoint_root(rows.sparkSession)
    dealt = ranked.select(col(key), ntile_col(F.col(RANK), F.col(TOTAL_KEYS), n).alias("partition_num")).checkpoint(eager=True)
    bounds = dealt.groupBy("partition_num").agg(F.min(col(key)).cast("bigint"), F.max(col(key)).cast("bigint")).orderBy("partition_num").collect()

    def copy(bound) -> tuple:
        num, lo, hi = bound
        # Keys between the bounds may have been copied before.
        keys = dealt.where(F.col("partition_num") == num).select(key)
        return commit(num, lo, hi, rows.where(col(key).between(F.lit(lo), F.lit(hi))).join(keys, key, "left_semi"))

    def commit(num: int, lo, hi, part: DataFrame) -> tuple:
        tagged = part.withColumns({"run": F.lit(run), "partition_num": F.lit(num)})
        try:
            seg = target.write_segment(table, target.aligned(table, tagged, schema))
            count = target.read_segment(table, seg, schema).count()
            target.add_segment(table, seg)
        except Exception as failure:
            log.warning("%s run %d: range %d (%s to %s) failed and is left for the next run: %s", table, run, num, lo, hi, failure)
            return run, num, lo, hi, 0, "failed"
        return run, num, lo, hi, count, "copied"

    done = run_parallel(copy, bounds, workers=n)
    keyless = with_row_key(rows.where(col(key).isNull()), columns)
    keyless = keyless.join(with_row_key(target.read(table).where(col(key).isNull()), columns).select(H1, H2), [H1, H2], "left_anti").select(*map(col, rows.columns))
    if not keyless.isEmpty():
        done.append(commit(0, None, None, keyless))
    return rows.sparkSession.createDataFrame(sorted(done, key=lambda r: r[1]), NEW_KEYS_SCHEMA)
