"""Streams that load a row only after the rows it refers to.

The table and its parents arrive as separate streams, in any order. Rows whose parents haven't
arrived wait in a table of their own beside the target, for as long as it takes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import col
from ferry.sinks.target import Target
from ferry.streaming.copy import file_stream, run_stream, start_feed

MISSING = "missing"


@dataclass(frozen=True)
class Parent:
    """A streamed table whose ids a column refers to. ``required``: a row without a reference waits too."""

    name: str
    column: str
    path: str
    schema: T.StructType
    required: bool = False
    key: str = "id"


def _judge(rows: DataFrame, arrived: DataFrame, parents: list[Parent]) -> DataFrame:
    """The rows with the sorted names of the parents that they still lack."""
    lacking = []
    for i, parent in enumerate(parents):
        found = f"_arrived_{i}"
        ids = arrived.where(F.col("parent") == parent.name).select(F.col("id").alias(found)).distinct()
        rows = rows.join(ids, col(parent.column) == F.col(found), "left")
        needed = F.lit(True) if parent.required else col(parent.column).isNotNull()
        lacking.append(F.when(needed & F.col(found).isNull(), parent.name))
    judged = rows.withColumn(MISSING, F.array_sort(F.array_compact(F.array(*lacking))))
    return judged.drop(*(f"_arrived_{i}" for i in range(len(parents))))


def stream_after_parents(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table: str,
    parents: list[Parent],
    target: Target,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Load each row once all its parents have arrived; return loaded and waiting rows with what they lack.

    Each batch first records the parents' ids that it brings, then looks at its own rows and at the
    waiting ones. Released rows are committed before they leave the waiting table, under the number
    of their batch. So a batch that comes again after a stop replaces what it loaded, and one that was
    applied whole is skipped. Repeated rows stay as often as they came.
    """
    waiting, arrived = f"{table}_waiting", f"{table}_parents"
    held = T.StructType(schema.fields + [T.StructField(MISSING, T.ArrayType(T.StringType()))])
    ids = T.StructType([T.StructField("parent", T.StringType()), T.StructField("id", T.LongType())])
    for name, columns in ((table, schema), (waiting, held), (arrived, ids)):
        if not target.exists(name):
            target.create(name, columns)
        feed = start_feed(target, name, path, checkpoint)

    def stream(name: str | None, at: str, columns: T.StructType, key: str | None) -> DataFrame:
        rows = file_stream(spark, at, columns, max_files_per_trigger)
        row = F.struct(*map(col, schema.names)) if name is None else F.lit(None)
        return rows.select(F.lit(name).cast("string").alias("parent"), (col(key) if key else F.lit(None)).cast("bigint").alias("id"), row.cast(schema).alias("row"))

    streams = [stream(None, path, schema, None), *(stream(p.name, p.path, p.schema, p.key) for p in parents)]

    def commit(batch: DataFrame, batch_id: int) -> None:
        slot = f"{feed}/batch={batch_id}"
        if any(s.slot == slot for s in target.segments(waiting)):
            return
        target.replace_slot(arrived, slot, batch.where("parent IS NOT NULL AND id IS NOT NULL").select("parent", "id").distinct())
        rows = batch.where("parent IS NULL").select("row.*").unionByName(target.read(waiting).drop(MISSING))
        fsutil.checkpoint_root(spark)
        judged = _judge(rows, target.read(arrived), parents).checkpoint()
        target.replace_slot(table, slot, judged.where(F.size(MISSING) == 0).drop(MISSING))
        target.commit_segment(waiting, target.write_segment(waiting, judged.where(F.size(MISSING) > 0), slot), held)

    run_stream(reduce(DataFrame.union, streams).writeStream.foreachBatch(commit), checkpoint, available_now)
    none = F.array().cast("array<string>")
    return target.read(table).withColumn(MISSING, none).unionByName(target.read(waiting))
