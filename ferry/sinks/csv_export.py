"""Staged CSV export: one record per row, written in parallel as text.

Records are rendered by ``ferry.functions.encode`` and written with Spark's
text writer, which adds only the line ending, so the bytes on disk are exactly
the measured ``record_bytes``. Chunked export numbers rows in key order with
the distributed rank, so each chunk holds a fixed range of positions and is
written by one task as one file.
"""

from __future__ import annotations

import shutil
import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fsutil
from ferry.functions.encode import RECORD, csv_record_col, with_record
from ferry.catalog import col
from ferry.operators.ranges import chunk_rows


def write_records(df: DataFrame, path: str, line_end: str = "\n", observation: Observation | None = None) -> None:
    """Write ``df`` (load-ready column order) as headerless CSV text under ``path``.

    With an ``Observation``, the row count and byte total are taken from the
    write itself.
    """
    recs = with_record(df, line_end)
    if observation is not None:
        recs = recs.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("record_bytes"), F.lit(0)).alias("bytes"),
        )
    recs.select(RECORD).write.mode("errorifexists").option("lineSep", line_end).text(path)


def csv_files(spark, path: str) -> list[str]:
    """Data files written under ``path`` (part files, ignoring markers)."""
    return [f"{path}/{n}" for n in fsutil.list_names(spark, path) if n.startswith("part-")]


def _join_files(spark, folder: str, files: list[str]) -> str:
    """Put files just written to a shared local folder into one; each task copies one file to its place."""
    sizes = [fsutil.size_bytes(spark, f) for f in files]
    places = [(fsutil.local_path(spark, f), sum(sizes[:i])) for i, f in enumerate(files)]
    joined = f"{folder}/_joined"
    out = fsutil.local_path(spark, joined)
    with open(out, "xb"):
        pass

    def copy(place: tuple[str, int]) -> None:
        with open(place[0], "rb") as part, open(out, "r+b") as whole:
            whole.seek(place[1])
            shutil.copyfileobj(part, whole, 1 << 22)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)
    for f in files:
        fsutil.delete_own(spark, f)
    fsutil.rename(spark, joined, files[0])
    return files[0]


def export_csv(df: DataFrame, path: str, single_file: bool = True, line_end: str = "\n") -> str:
    """Write a table as headerless, minimally quoted UTF-8 CSV and return the data file's path.

    With ``single_file``, tasks write parts and then copy each to its place in the one file.
    Stores other than a local or mounted folder can't write a file at several places, so there one
    task writes it. Without ``single_file``, one part file is written per task and the folder path
    is returned.
    """
    spark = df.sparkSession
    if single_file and fsutil.local_path(spark, path) is None:
        with_record(df, line_end).select(RECORD).repartition(1).write.mode("errorifexists").option("lineSep", line_end).text(path)
    else:
        write_records(df, path, line_end)
    if not single_file:
        return path
    files = csv_files(spark, path)
    if len(files) > 1:
        return _join_files(spark, path, files)
    return files[0] if files else path


CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def export_csv_chunks(df: DataFrame, path: str, size: int, key: str = "id", line_end: str = "\n") -> DataFrame:
    """Write numbered chunk files of at most ``size`` rows in key order; return the manifest.

    Chunk ``c`` holds rows ``c*size`` to ``c*size + size - 1`` and lands in
    ``<path>/chunk_id=<c>/``; one task writes each chunk, rows in key order.
    An empty table still gets one empty chunk file.
    """
    spark = df.sparkSession
    cols = df.columns
    placed, sizes = chunk_rows(df, size, key)
    record = csv_record_col(placed.select(*[col(c) for c in cols]))
    rendered = placed.select("chunk_id", col(key).alias("_key"), record.alias(RECORD))
    if len(sizes) <= 1:
        # One chunk (at most ``size`` rows): a single task sorts and writes it, no shuffle.
        written = rendered.coalesce(1).sortWithinPartitions("_key")
    else:
        # One task per chunk, rows in key order inside it.
        written = rendered.repartition("chunk_id").sortWithinPartitions("chunk_id", "_key")
    written.select("chunk_id", RECORD).write.mode("errorifexists").partitionBy("chunk_id").option("lineSep", line_end).text(path)
    rows = sizes
    if not rows:
        fsutil.mkdirs(spark, f"{path}/chunk_id=0")
        fsutil.write_new(spark, f"{path}/chunk_id=0/part-00000-empty.txt", "")
        rows = [(0, 0)]
    out_rows = []
    for cid, n in rows:
        files = csv_files(spark, f"{path}/chunk_id={cid}")
        out_rows.append((cid, cid * size, n, files[0] if files else f"{path}/chunk_id={cid}"))
    return spark.createDataFrame(out_rows, CHUNK_SCHEMA)


def timed_write(df: DataFrame, path: str, line_end: str = "\n") -> tuple[int, int, float]:
    """Write records and return ``(rows, bytes, seconds)`` observed during the write."""
    obs = Observation("csv_write")
    t0 = time.perf_counter()
    write_records(df, path, line_end, obs)
    elapsed = time.perf_counter() - t0
    m = obs.get
    return int(m.get("rows", 0)), int(m.get("bytes", 0)), elapsed
