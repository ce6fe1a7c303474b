"""Continuous copies with Structured Streaming.

Sources are Parquet folders (or files) read with an explicit schema as file
streams; each micro-batch is handed to ``foreachBatch`` and committed to the
target in one step. Exactly-once delivery comes from two facts: the file
source replays a failed batch with the same files and the same batch id, and
each batch is committed as a target slot named after that id, so a replay
replaces its own earlier commit instead of adding to it. The query's progress
and any streaming state live in its checkpoint folder, so a restart resumes
after the last committed batch. ``trigger(availableNow=True)`` drains what is
there and stops, which suits scheduled runs; drop it to run continuously.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import TableSpec, col
from ferry.functions.normalize import normalize, target_schema
from ferry.operators.dedupe import POST_VERSION_ORDER
from ferry.plans.ranged import copy_new_keys
from ferry.plans.refresh import apply_changes, upsert
from ferry.sinks.target import Target


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``; a single file streams through its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fsutil.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_stream(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def start_feed(target: Target, table: str, path: str, checkpoint: str) -> str:
    """The name of the feed from ``path`` into a table, ready for batches of this checkpoint.

    Batch numbers belong to a checkpoint. With a new one, the feed starts over, so the
    rows that it wrote under the old one go first.
    """
    fsutil.mkdirs(target.spark, checkpoint)
    mark = f"{checkpoint}/feed-run"
    fsutil.write_new(target.spark, mark, uuid.uuid4().hex)
    feed = "feed=" + hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:16]
    target.start_feed(table, feed, fsutil.read_text(target.spark, mark))
    return feed


def stream_append(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    spec: TableSpec,
    target: Target,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Append every arriving row, normalised, exactly once; return the target table."""
    if not target.exists(spec.name):
        target.create(spec.name, target_schema(spec))
    feed = start_feed(target, spec.name, path, checkpoint)
    stream = normalize(file_stream(spark, path, schema, max_files_per_trigger), spec)

    def commit(batch: DataFrame, batch_id: int) -> None:
        target.replace_slot(spec.name, f"{feed}/batch={batch_id}", batch)

    run_stream(stream.writeStream.foreachBatch(commit), checkpoint, available_now)
    return target.read(spec.name)


def stream_upsert(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table: str,
    target: Target,
    checkpoint: str,
    key: str = "id",
    order: tuple[str, ...] = POST_VERSION_ORDER,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Merge each batch by key so only the latest version survives; replays change nothing.

    Each batch rewrites only the key buckets it touches (see ``ferry.plans.refresh.upsert``).
    """
    stream = file_stream(spark, path, schema, max_files_per_trigger)

    def commit(batch: DataFrame, batch_id: int) -> None:
        upsert(target, table, batch, key, order=order)

    run_stream(stream.writeStream.foreachBatch(commit), checkpoint, available_now)
    return target.read(table)


def stream_changes(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table: str,
    target: Target,
    checkpoint: str,
    key: str = "id",
    order: tuple[str, ...] = POST_VERSION_ORDER,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep a table current from a log of inserts, updates and deletes (see ``ferry.plans.refresh.apply_changes``).

    The log's files hold the table's columns and ``is_delete``. Each batch is one commit, and a
    batch that comes again after a stop changes nothing.
    """
    stream = file_stream(spark, path, schema, max_files_per_trigger)

    def commit(batch: DataFrame, batch_id: int) -> None:
        apply_changes(target, table, batch, key, order=order)

    run_stream(stream.writeStream.foreachBatch(commit), checkpoint, available_now)
    return target.read(table)


def stream_dedupe(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    table: str,
    target: Target,
    checkpoint: str,
    key: str = "id",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Write each key once, however late a copy arrives.

    ``dropDuplicates`` without a watermark keeps every written key in the
    query's state store, so no unseen row is ever dropped for being late; the
    state survives restarts in the checkpoint.
    """
    if not target.exists(table):
        target.create(table, schema)
    feed = start_feed(target, table, path, checkpoint)
    stream = file_stream(spark, path, schema, max_files_per_trigger).dropDuplicates([key])

    def commit(batch: DataFrame, batch_id: int) -> None:
        target.replace_slot(table, f"{feed}/batch={batch_id}", batch)

    run_stream(stream.writeStream.outputMode("append").foreachBatch(commit), checkpoint, available_now)
    return target.read(table)


def stream_new_keys(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    spec: TableSpec,
    target: Target,
    checkpoint: str,
    n: int = 4,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Copy a growing table in key ranges that are dealt anew for each delivery.

    What arrives is kept beside the target, so the ids of a range that failed are dealt again
    with the next delivery (see ``ferry.plans.ranged.copy_new_keys``). The target's columns ``run`` and
    ``partition_num`` name the delivery, from 1, and the range that committed a row.
    """
    delivered = f"{spec.name}_delivered"
    if not target.exists(spec.name):
        kept = target_schema(spec)
        target.create(spec.name, T.StructType(kept.fields + [T.StructField(name, T.IntegerType()) for name in ("run", "partition_num")]))
        target.create(delivered, kept)
    feed = start_feed(target, delivered, path, checkpoint)
    stream = normalize(file_stream(spark, path, schema, max_files_per_trigger), spec)

    def commit(batch: DataFrame, batch_id: int) -> None:
        target.replace_slot(delivered, f"{feed}/batch={batch_id}", batch)
        copy_new_keys(target.read(delivered), target, spec.name, n, batch_id + 1, spec.key)

    run_stream(stream.writeStream.foreachBatch(commit), checkpoint, available_now)
    return target.read(spec.name)


PROGRESS_TABLE = "stream_progress"


def stream_row_counts(
    spark: SparkSession,
    sources: dict[str, tuple[str, T.StructType]],
    target: Target,
    checkpoint: str,
    key: str = "id",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Running ``rows_seen`` and ``max_id`` per table over several table streams.

    The streams are unioned into one stateful aggregation; after every batch
    the complete, updated counts replace the progress table in one commit.
    """
    streams = [
        file_stream(spark, path, schema, max_files_per_trigger).select(
            F.lit(name).alias("table_name"), (col(key) if key in schema.fieldNames() else F.lit(None)).cast("bigint").alias("_k")
        )
        for name, (path, schema) in sources.items()
    ]
    counts = reduce(DataFrame.unionByName, streams).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_seen"), F.max("_k").cast("bigint").alias("max_id")
    )

    def commit(batch: DataFrame, batch_id: int) -> None:
        target.replace(PROGRESS_TABLE, batch)

    run_stream(counts.writeStream.outputMode("complete").foreachBatch(commit), checkpoint, available_now)
    return target.read(PROGRESS_TABLE)
