"""Keeps the number of orphans per relationship current while rows come and go.

For each relationship and each referenced value, the number of child rows and of parent rows is
stored. A change touches only the values in the changed rows, and how these values stood before
and stand after it tells by how much the totals move. So a change costs what it touches, while
checking all tables again would read everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry import fsutil
from ferry.catalog import FOREIGN_KEYS, ForeignKey, col
from ferry.operators.checks import FK_SCHEMA
from ferry.plans.refresh import BUCKET, BUCKET_BYTES, bucket_count
from ferry.sinks.target import Target

TABLE = "reference_counts"
_COUNTS = "edge string, value bigint, children bigint, parents bigint"
#: What a stored value takes, roughly.
_VALUE_BYTES = 16


def _edge(fk: ForeignKey) -> str:
    return f"{fk.child}.{fk.column}"


def _held(tables: dict[str, DataFrame], sign: int, edges: tuple[ForeignKey, ...]) -> Iterator[DataFrame]:
    """By how much each table's rows change the counts of the values they hold, from one read of the table."""

    def entry(fk: ForeignKey, column: str, children: int, parents: int) -> Column:
        counts = {"children": children, "parents": parents}
        return F.struct(F.lit(_edge(fk)).alias("edge"), col(column).cast("bigint").alias("value"), *(F.lit(n).cast("bigint").alias(name) for name, n in counts.items()))

    for name, rows in tables.items():
        entries = [entry(fk, fk.column, sign, 0) for fk in edges if fk.child == name and fk.column in rows.columns]
        entries += [entry(fk, fk.parent_column, 0, sign) for fk in edges if fk.parent == name]
        if entries:
            yield rows.select(F.inline(F.array(*entries))).where("value IS NOT NULL")


def _orphans(children: str, parents: str) -> Column:
    return F.when((F.col(parents) <= 0) & (F.col(children) > 0), F.col(children)).otherwise(0)


def change_references(
    target: Target,
    inserted: dict[str, DataFrame] | None = None,
    deleted: dict[str, DataFrame] | None = None,
    batch: str | None = None,
    edges: tuple[ForeignKey, ...] = FOREIGN_KEYS,
) -> DataFrame:
    """Count inserted and deleted rows of any tables, and return the orphans per relationship after that.

    The counts and the totals are published in one commit. A ``batch`` that is sent again after a
    stop, before any other, changes nothing. Rows may be deleted in an earlier batch than the one that
    inserts them; the counts are right once both are in. NULL references and NULL ids don't count.
    """
    meta = target.meta(TABLE)
    changes = [*_held(inserted or {}, 1, edges), *_held(deleted or {}, -1, edges)]
    if not changes or batch is not None and meta.get("batch") == batch:
        return orphan_totals(target, edges)
    fsutil.checkpoint_root(target.spark)
    changed = reduce(DataFrame.union, changes).groupBy("edge", "value").agg(F.sum("children").alias("children"), F.sum("parents").alias("parents")).checkpoint()

    n = meta.get("buckets")
    wanted = max(bucket_count(target, TABLE), changed.count() * _VALUE_BYTES // BUCKET_BYTES)
    anew = n is None or wanted > 2 * n
    n = wanted if anew else n
    bucket = F.pmod(F.xxhash64("value"), F.lit(n))
    touched = frozenset() if anew else frozenset(f"{BUCKET}={b}" for b, in changed.select(bucket).distinct().collect())
    paths = [f"{target.root}/{TABLE}/{s.path}" for s in target.segments(TABLE) if anew or s.slot in touched]
    stored = target.spark.read.schema(_COUNTS).parquet(*paths) if paths else target.spark.createDataFrame([], _COUNTS)

    both = stored.withColumn("old", F.lit(1)).union(changed.withColumn("old", F.lit(0)))
    sums = [F.sum(c).alias(c) for c in ("children", "parents")] + [F.sum(F.col(c) * F.col("old")).alias(f"{c}_before") for c in ("children", "parents")]
    merged = both.groupBy("edge", "value").agg(*sums).checkpoint()
    after, before = _orphans("children", "parents"), _orphans("children_before", "parents_before")
    moved = merged.groupBy("edge").agg(F.sum(after - before), F.sum((after > 0).cast("int") - (before > 0).cast("int"))).collect()
    totals = dict(meta.get("orphans") or {})
    for edge, rows, values in moved:
        old = totals.get(edge, (0, 0))
        totals[edge] = [old[0] + rows, old[1] + values]

    left = merged.where("children <> 0 OR parents <> 0").select("edge", "value", "children", "parents", bucket.alias(BUCKET)).repartition(BUCKET)
    schema = target.spark.createDataFrame([], _COUNTS).schema
    target.replace_partitioned_slots(TABLE, left, BUCKET, schema, drop_others=anew, gone=touched, meta={"buckets": n, "batch": batch, "orphans": totals})
    return orphan_totals(target, edges)


def orphan_totals(target: Target, edges: tuple[ForeignKey, ...] = FOREIGN_KEYS) -> DataFrame:
    """Orphan rows and distinct orphan values per relationship, as last counted."""
    totals = target.meta(TABLE).get("orphans") or {}
    return target.spark.createDataFrame([(fk.child, fk.column, fk.parent, *totals.get(_edge(fk), (0, 0))) for fk in edges], FK_SCHEMA)
