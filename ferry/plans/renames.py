"""Refreshes tables whose source columns were renamed.

A column's old and new name are matched by the values that both sides hold for the same keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.catalog import col
from ferry.parallel import run_parallel
from ferry.sinks.target import Target

log = logging.getLogger("ferry.renames")

RENAMES_SCHEMA = "table_name string, target_column string, source_column string, agreement double"


def _single_rows(rows: DataFrame, columns: list[str], key: str, prefix: str) -> DataFrame:
    """Rows whose key occurs once, each value as a hash; long texts needn't be shuffled."""
    hashed = [F.when(col(c).isNotNull(), F.xxhash64(col(c))).alias(f"{prefix}{i}") for i, c in enumerate(columns)]
    rows = rows.where(col(key).isNotNull()).select(col(key).alias("key"), *hashed)
    return rows.groupBy("key").agg(F.count("*").alias("n"), *[F.max(f"{prefix}{i}").alias(f"{prefix}{i}") for i in range(len(columns))]).where("n = 1").drop("n")


def column_agreements(target: DataFrame, source: DataFrame, key: str = "id") -> dict[tuple[str, str], float]:
    """How often each target and source column of one type agree, over the keys with one row on each side.

    Keys for which both columns are NULL don't count. Without any other key the agreement is 0.
    """
    old, new = ([c for c in df.columns if c != key] for df in (target, source))
    pairs = [(i, j) for i, a in enumerate(old) for j, b in enumerate(new) if target.schema[a].dataType == source.schema[b].dataType]
    if not pairs:
        return {}
    both = _single_rows(target, old, key, "a").join(_single_rows(source, new, key, "b"), "key")
    held = [F.struct(F.count_if(F.expr(f"a{i} = b{j}")).alias("same"), F.count_if(F.expr(f"a{i} IS NOT NULL OR b{j} IS NOT NULL")).alias("held")) for i, j in pairs]
    counts = both.agg(F.array(*held)).first()[0]
    return {(old[i], new[j]): n["same"] / n["held"] if n["held"] else 0.0 for (i, j), n in zip(pairs, counts)}


def matches(agreements: dict[tuple[str, str], float], least: float = 0.5) -> dict[str, tuple[str, float]]:
    """For each target column the source column that it agrees with most, if that holds the other way round too."""

    def best(pair: tuple[str, str], share: float) -> bool:
        return all(share > other for rival, other in agreements.items() if rival != pair and (rival[0] == pair[0] or rival[1] == pair[1]))

    return {pair[0]: (pair[1], share) for pair, share in agreements.items() if share >= least and best(pair, share)}


def reload_renamed_columns(target: Target, sources: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Refresh every table whose columns are all found at the source, under the target's names; one report row per column.

    All tables are matched, and columns without a match logged, before anything is written. A table
    with such a column stays as it is. Each refreshed table is published in one commit.
    """
    names = [name for name in sources if target.exists(name)]
    found = dict(zip(names, run_parallel(lambda name: matches(column_agreements(target.read(name), sources[name], key)), names)))
    report, complete = [], []
    for name in names:
        columns = [c for c in target.schema(name).names if c != key]
        report += [(name, c, *found[name].get(c, (None, None))) for c in columns]
        lost = [c for c in columns if c not in found[name]]
        if lost:
            log.warning("%s is not refreshed: nothing at the source matches %s", name, ", ".join(lost))
        else:
            complete.append(name)

    def refresh(name: str) -> None:
        target.replace(name, sources[name].select(col(key), *[col(new).alias(old) for old, (new, _) in found[name].items()]))

    run_parallel(refresh, complete)
    return target.spark.createDataFrame(report, RENAMES_SCHEMA)
