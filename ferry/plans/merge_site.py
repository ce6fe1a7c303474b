"""Adds the tables of another site to a target that already holds one.

Both sites count their keys from 1, so the added site's keys are renumbered above all keys that
the target holds or refers to. Keys and the references to them are one set of values: a user's id
is renumbered in the same way in every table, also where no such user exists. An added row thus
never refers to a row of the first site.

The new keys are exact ranks from a distributed sort of the distinct values, joined back to each
column that holds them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.catalog import REFERENCES, ForeignKey, col
from ferry.operators.ranking import RANK, rank_rows
from ferry.parallel import run_parallel
from ferry.sinks.target import Target

MERGE_SCHEMA = "table_name string, added_rows bigint, first_id bigint, next_id bigint"


def key_columns(table: str, tables: dict[str, DataFrame], edges: Sequence[ForeignKey], key: str = "id") -> list[tuple[str, str]]:
    """The table and name of every column that holds keys of ``table``."""
    held = [(table, key)] + [(fk.child, fk.column) for fk in edges if fk.parent == table]
    return [(name, column) for name, column in held if name in tables and column in tables[name].columns]


def _values(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    return reduce(DataFrame.union, (tables[name].select(col(column).cast("bigint").alias("old")) for name, column in columns))


def _renumbered(rows: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
    """``rows`` with one column's values replaced by their new numbers; NULL stays NULL."""
    kind = rows.schema[column].dataType
    matched = rows.join(numbers.toDF("_old", "_new"), col(column) == F.col("_old"), "left")
    return matched.select(*(F.col("_new").cast(kind).alias(c) if c == column else col(c) for c in rows.columns))


def _all_renumbered(rows: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with new numbers in several columns, each with numbers of its own.

    Each column takes a shuffle. So where rows hold text, only their keys go through those, and the rows
    are joined once with the result.
    """
    columns = list(numbers)
    text = any(isinstance(f.dataType, (T.StringType, T.BinaryType)) for f in rows.schema.fields)
    apart = text and len(columns) > 2
    held = rows.select(*map(col, columns)).distinct() if apart else rows
    if apart:
        held = held.select(*map(col, columns), *(col(c).alias(f"_was{i}") for i, c in enumerate(columns)))
    for column in columns:
        held = _renumbered(held, column, numbers[column])
    if not apart:
        return held
    held = held.withColumnsRenamed({c: f"_now{i}" for i, c in enumerate(columns)})
    same = reduce(lambda a, b: a & b, (col(c).eqNullSafe(F.col(f"_was{i}")) for i, c in enumerate(columns)))
    return rows.join(held, same).select(*(F.col(f"_now{columns.index(c)}").alias(c) if c in numbers else col(c) for c in rows.columns))


def merge_site(target: Target, tables: dict[str, DataFrame], token: str, edges: Sequence[ForeignKey] = REFERENCES, key: str = "id") -> DataFrame:
    """Add another site's ``tables`` to the target; one report row for each.

    ``tables`` leaves out the lookup tables that both sites share, and every reference to them
    stays as it is. ``token`` names the merge. A merge that was stopped is run again with its
    token: the numbers where its keys begin are recorded before the first row is added, and each
    table replaces what the same merge wrote before. Rows that the target had stay as they are,
    and its identity counters end above the new keys.
    """
    held = {name: target.read(name) for name in tables}
    mark, slot = f"merge={token}", f"merge={token}"

    def base(name: str) -> int:
        recorded = target.meta(name).get(mark)
        if recorded is None:
            top = _values(held, key_columns(name, held, edges, key)).agg(F.max("old")).first()[0]
            recorded = max(top or 0, target.identity_next(name) - 1 if target.identity_next(name) else 0, 0)
        return int(recorded)

    bases = dict(zip(tables, run_parallel(base, tables)))
    for name, top in bases.items():
        target.set_meta(name, **{mark: top})

    def renumber(name: str) -> DataFrame:
        values = _values(tables, key_columns(name, tables, edges, key)).where("old IS NOT NULL").distinct()
        return rank_rows(values, ["old"]).select("old", (F.col(RANK) + 1 + bases[name]).alias("new"))

    numbers = dict(zip(tables, run_parallel(renumber, tables)))

    def add(name: str) -> tuple:
        mine = {column: numbers[parent] for parent in tables for child, column in key_columns(parent, tables, edges, key) if child == name}
        target.replace_slot(name, slot, _all_renumbered(tables[name], mine) if mine else tables[name])
        top = numbers[name].agg(F.max("new")).first()[0] or bases[name]
        target.set_identity(name, max(top + 1, target.identity_next(name) or 0))
        return name, added_rows(target, name, token).count(), bases[name] + 1, top + 1

    return target.spark.createDataFrame(run_parallel(add, tables), MERGE_SCHEMA)


def added_rows(target: Target, table: str, token: str) -> DataFrame:
    """The rows that a merge added to a table."""
    return target.read_slot(table, f"merge={token}")
