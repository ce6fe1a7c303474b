"""Read staged, headerless CSV back into typed rows.

Fields are taken by position as strings and then cast to the target types, so
't'/'f' booleans, second-precision timestamps and '\\x' hex binaries parse the
same way they were written. ``FAILFAST`` turns a record with the wrong number
of fields into an error, and ANSI casts turn an unparseable value into one, so
a malformed record fails the read. Quoted values may hold CR and LF, so a line
is not always a record. Small files are read one task per file. Larger ones are
read as lines by several tasks, which first find out where quoted values are
open and then put the lines of each record together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import col
from ferry.functions.normalize import empty_to_null_col


def _decode(c, dtype: T.DataType):
    if isinstance(dtype, T.BinaryType):
        return F.when(c.startswith("\\x"), F.unhex(F.substr(c, F.lit(3)))).otherwise(F.unhex(c))
    if isinstance(dtype, T.StringType):
        return empty_to_null_col(c)
    text = empty_to_null_col(c)
    bad = F.raise_error(F.concat(F.lit(f"not a {dtype.simpleString()}: "), text))
    return F.when(text.isNotNull() & text.try_cast(dtype).isNull(), bad).otherwise(text.try_cast(dtype))


#: A line that starts outside quotes and ends in a quoted value that is still open.
_OPENS = r'(?s)^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+(?:""[^"]*+)*+$'
_PIECE = "record string, file string, start bigint, last boolean, ends boolean"


def _records(spark: SparkSession, paths: list[str], line_end: str) -> DataFrame:
    """One ``record`` for each record of the files, of which several tasks may read one."""
    value, quoted = F.col("value"), F.col("value").contains('"')
    lines = spark.read.option("lineSep", line_end).text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        # Whether a quoted value is open after the line, if none and if one was open before.
        (quoted & value.rlike(_OPENS)).alias("opens"),
        (~quoted | F.concat(F.lit('"'), value).rlike(_OPENS)).alias("stays"),
    )

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, int], tuple[bool, bool]] = {}
        for rows in batches:
            for file, start, opens, stays in rows.itertuples(index=False, name=None):
                found[file, start] = tuple(stays if before else opens for before in found.get((file, start), (False, True)))
        yield pd.DataFrame([(*place, *after) for place, after in found.items()], columns=["file", "start", "opens", "stays"])

    # One row for each block of a file in which quotes open or close.
    turns = lines.where("opens OR NOT stays").select("file", "start", "opens", "stays")
    blocks: dict[str, tuple[list[int], list[bool]]] = {}
    for file, start, opens, stays in sorted(map(tuple, turns.mapInPandas(ends, turns.schema).collect())):
        starts, after = blocks.setdefault(file, ([], []))
        after.append(stays if after and after[-1] else opens)
        starts.append(start)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole records, and with their block those pieces whose record goes on in another block."""
        place, held, inside, first = None, [], False, False
        for rows in batches:
            out = []
            for line, file, start, opens, stays in rows.itertuples(index=False, name=None):
                if place != (file, start):
                    if held:
                        out.append((line_end.join(held), *place, not first, False))
                    place, held = (file, start), []
                    starts, after = blocks.get(file, ((), ()))
                    before = bisect_left(starts, start)
                    inside = first = bool(before and after[before - 1])
                held.append(line)
                inside = stays if inside else opens
                if not inside:
                    out.append((line_end.join(held), *(place if first else (None, None)), False, True))
                    held, first = [], False
            yield pd.DataFrame(out, columns=["record", "file", "start", "last", "ends"]).astype({"start": "Int64"})
        if held:
            yield pd.DataFrame([(line_end.join(held), *place, not first, False)], columns=["record", "file", "start", "last", "ends"])

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        records, held = [], []
        for piece, ended in pieces.sort_values(["start", "last"])[["record", "ends"]].itertuples(index=False, name=None):
            held.append(piece)
            if ended:
                records.append(line_end.join(held))
                held = []
        return pd.DataFrame({"record": [*records, *([line_end.join(held)] if held else [])]})

    pieces = lines.mapInPandas(cut, _PIECE)
    # At most two pieces a block have to be joined.
    joined = pieces.where("file IS NOT NULL").groupBy("file").applyInPandas(join, "record string")
    return pieces.where("file IS NULL").select("record").union(joined).where("record != ''")


def scan_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType, line_end: str = "\n") -> DataFrame:
    """Parse headerless CSV files by position into ``schema``; empty fields are NULL.

    ``line_end='\\r\\n'`` reads files whose records end in CRLF while keeping
    CR and LF inside quoted values.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema.fields))])
    raw_schema = raw_schema.add("_corrupt", T.StringType())
    options = {
        "header": "false",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "lineSep": line_end,
        "mode": "FAILFAST",
        "enforceSchema": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "columnNameOfCorruptRecord": "_corrupt",
    }
    largest = spark.read.format("binaryFile").load(paths).agg(F.max("length")).first()[0] or 0
    block = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if largest > block:
        fields = ", ".join(f"{f.name} string" for f in raw_schema.fields)
        raw = _records(spark, paths, line_end).select(F.from_csv("record", fields, options).alias("r")).select("r.*")
    else:
        raw = spark.read.schema(raw_schema).options(**options).csv(paths)
    return raw.select(
        *[_decode(F.col(f"_c{i}"), f.dataType).alias(f.name, metadata=f.metadata) for i, f in enumerate(schema.fields)]
    )
