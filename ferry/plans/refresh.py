"""Checked refreshes and post-load audits of a whole target.

``validated_refresh`` stages every table apart from the live target, runs four
checks on the staged rows and publishes only the passing tables, each in one
commit. ``verify_replication`` audits a finished target against its source.
``quarantine_rows`` splits a table into loadable rows and labelled rejects, and
``cascade_orphans`` removes orphans and their dependants until every reference
resolves. Everything runs as DataFrame jobs; only per-table summaries are
collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import FOREIGN_KEYS, PARENT_POST, ForeignKey, TableSpec, col
from ferry.functions.normalize import normalize, target_schema
from ferry.operators.checks import parent_keys, required_columns, resolved, too_long
from ferry.operators.compare import compare_tables
from ferry.operators.dedupe import POST_VERSION_ORDER, dedupe_exact_rows, latest_per_key, merge_latest
from ferry.plans.copy import next_id_of, rows_for, run_parallel, write_checked
from ferry.sinks.target import DELETED, Target
from ferry.sources.files import ParquetSource

CHECKS = ("not_null", "primary_key", "value_fit", "row_count")

VALIDATED_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("published", T.BooleanType()),
    ]
)


def _refresh_one(source: ParquetSource, target: Target, spec: TableSpec) -> list[tuple]:
    schema = target.schema(spec.name) or target_schema(spec)
    rows = rows_for(source, target, spec, schema)
    source_rows = source.read(spec.name).count()
    seg, stats = write_checked(target, spec, rows)
    violations = {
        "not_null": stats["null_required"],
        "primary_key": stats["key_rows"],
        "value_fit": stats["misfit"],
        "row_count": abs(stats["rows"] - source_rows),
    }
    publish = all(v == 0 for v in violations.values())
    if publish:
        target.commit_segment(spec.name, seg, schema, identity_next=next_id_of(stats["max_id"]))
    else:
        target.discard_segment(spec.name, seg)
    return [(spec.name, c, int(violations[c]), violations[c] == 0, publish) for c in CHECKS]


def validated_refresh(source: ParquetSource, target: Target, specs: dict[str, TableSpec]) -> DataFrame:
    """Stage, check and publish each table; failing tables keep their previous content."""
    results = run_parallel(lambda s: _refresh_one(source, target, s), [s for s in specs.values() if source.exists(s.name)])
    return source.spark.createDataFrame([r for rs in results for r in rs], VALIDATED_SCHEMA)


def rows_with_orphans(child: DataFrame, edges: list[ForeignKey], tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows (projected to their references) with at least one orphaned reference.

    Orphan values per edge are found on distinct reference values first, so the
    flagging joins are against a small set and are broadcast when small.
    """
    refs = child.select(*[col(fk.column).alias(f"_r{i}") for i, fk in enumerate(edges)])
    flags = []
    for i, fk in enumerate(edges):
        parent = tables.get(fk.parent)
        values = refs.where(F.col(f"_r{i}").isNotNull()).select(F.col(f"_r{i}").alias(f"_o{i}")).distinct()
        if parent is not None:
            values = values.join(parent_keys(parent, fk.parent_column), F.col(f"_o{i}") == F.col("_parent_key"), "left_anti")
        refs = refs.join(values.withColumn(f"_f{i}", F.lit(True)), F.col(f"_r{i}") == F.col(f"_o{i}"), "left").drop(f"_o{i}")
        flags.append(F.coalesce(F.col(f"_f{i}"), F.lit(False)))
    return refs.where(reduce(lambda a, b: a | b, flags))


VERIFY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("target_rows", T.LongType()),
        T.StructField("difference", T.LongType()),
        T.StructField("duplicate_ids", T.LongType()),
        T.StructField("null_required", T.LongType()),
        T.StructField("orphan_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def verify_replication(
    spark: SparkSession, specs: dict[str, TableSpec], source: dict[str, DataFrame], target: dict[str, DataFrame], edges=FOREIGN_KEYS
) -> DataFrame:
    """Counts, duplicate keys, required columns and orphans of a target, per table."""

    def one(name: str) -> tuple:
        s, t = source.get(name), target.get(name)
        s_rows = s.count() if s is not None else None
        if t is None:
            return (name, s_rows, None, None, None, None, None, "missing_target")
        spec = specs.get(name)
        key = spec.key if spec else "id"
        req = [c for c in required_columns(spec) if c in t.columns] if spec else []
        null_req = reduce(lambda a, b: a | b, [col(c).isNull() for c in req]) if req else F.lit(False)
        row = t.agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.count_if(null_req).cast("bigint").alias("nr")).collect()[0]
        dups = 0
        if key in t.columns:
            dups = t.groupBy(col(key)).count().where(col(key).isNotNull() & (F.col("count") > 1)).count()
        mine = [fk for fk in edges if fk.child == name and fk.column in t.columns]
        orphans = rows_with_orphans(t, mine, target).count() if mine else 0
        t_rows = int(row["n"])
        if s is None:
            return (name, None, t_rows, None, dups, int(row["nr"]), orphans, "missing_source")
        diff = t_rows - s_rows
        return (name, s_rows, t_rows, diff, dups, int(row["nr"]), orphans, "ok" if diff == 0 else "mismatch")

    names = sorted(set(source) | set(target))
    return spark.createDataFrame(run_parallel(one, names), VERIFY_SCHEMA)


COMPARE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("only_direct", T.LongType()),
        T.StructField("only_staged", T.LongType()),
        T.StructField("identical", T.BooleanType()),
    ]
)


def compare_targets(spark: SparkSession, direct: Target, staged: Target) -> DataFrame:
    """Rows of each table found in one target but not the other, with multiplicity."""

    def one(name: str) -> tuple:
        d = direct.read(name) if direct.exists(name) else None
        s = staged.read(name) if staged.exists(name) else None
        if d is None or s is None:
            n = (d if d is not None else s).count()
            return (name, n if d is not None else 0, n if s is not None else 0, False)
        r = compare_tables(d, s).collect()[0]
        return (name, int(r["only_left"]), int(r["only_right"]), r["only_left"] == 0 and r["only_right"] == 0)

    names = sorted(set(direct.tables()) | set(staged.tables()))
    return spark.createDataFrame(run_parallel(one, names), COMPARE_SCHEMA)


def quarantine_reasons(
    rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], edges=FOREIGN_KEYS, key: str = "id"
) -> DataFrame:
    """``rows`` (exact copies removed) with ``reasons``: every reason a row cannot load, sorted."""
    base = dedupe_exact_rows(rows)
    req = [c for c in required_columns(spec) if c in base.columns]
    null_req = reduce(lambda a, b: a | b, [col(c).isNull() for c in req]) if req else F.lit(False)
    long_conds = [F.coalesce(too_long(col(c.name), c.max_chars), F.lit(False)) for c in spec.columns if c.max_chars is not None and c.name in base.columns]
    misfit = reduce(lambda a, b: a | b, long_conds) if long_conds else F.lit(False)
    shared = base.groupBy(col(key).alias("_dk")).agg(F.count(F.lit(1)).alias("_dn")).where((F.col("_dn") > 1) & F.col("_dk").isNotNull())
    flagged = base.join(shared.select("_dk", F.lit(True).alias("_dup")), col(key) == F.col("_dk"), "left").drop("_dk")
    reason_cols = [
        F.when(null_req, F.lit("null_required")),
        F.when(misfit, F.lit("too_long")),
        F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_key")),
    ]
    for i, fk in enumerate([e for e in edges if e.child == spec.name and e.column in base.columns]):
        parent = parents.get(fk.parent)
        label = f"orphan_{fk.parent[:-1] if fk.parent.endswith('s') else fk.parent}"
        values = flagged.where(col(fk.column).isNotNull()).select(col(fk.column).alias(f"_o{i}")).distinct()
        if parent is not None:
            values = values.join(parent_keys(parent, fk.parent_column), F.col(f"_o{i}") == F.col("_parent_key"), "left_anti")
        flagged = flagged.join(values.withColumn(f"_f{i}", F.lit(True)), col(fk.column) == F.col(f"_o{i}"), "left").drop(f"_o{i}")
        reason_cols.append(F.when(F.coalesce(F.col(f"_f{i}"), F.lit(False)), F.lit(label)))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*reason_cols), lambda x: x.isNotNull())))
    return flagged.select(*[col(c) for c in rows.columns], reasons.alias("reasons"))


def quarantine_rows(
    rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame], target: Target | None = None, quarantine_table: str | None = None
) -> DataFrame:
    """Split rows into clean (published normalised) and quarantined (with reasons); return the latter."""
    labelled = quarantine_reasons(rows, spec, parents)
    if target is not None:
        fsutil.checkpoint_root(labelled.sparkSession)
        labelled = labelled.checkpoint(eager=True)
        clean = labelled.where(F.size("reasons") == 0).drop("reasons")
        target.replace(spec.name, normalize(clean, spec), schema=target_schema(spec))
        target.replace(quarantine_table or f"{spec.name}_quarantine", labelled.where(F.size("reasons") > 0))
    return labelled.where(F.size("reasons") > 0)


CASCADE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("kept_rows", T.LongType()),
        T.StructField("removed_rows", T.LongType()),
        T.StructField("rounds", T.IntegerType()),
    ]
)


def cascade_orphans(
    spark: SparkSession, tables: dict[str, DataFrame], edges=FOREIGN_KEYS + (PARENT_POST,), key: str = "id", target: Target | None = None
) -> DataFrame:
    """Remove orphans and their dependants round by round until every reference resolves.

    Each round works on narrow projections (key and reference columns) of the
    rows kept so far and is checkpointed, which bounds the lineage however
    many rounds are needed. When a target is given, the full rows meet only the
    keys and references that were removed: rows without a match are written as
    the table, the others apart with their table name.
    """
    fsutil.checkpoint_root(spark)
    by_child: dict[str, list[ForeignKey]] = {}
    for fk in edges:
        if fk.child in tables and fk.column in tables[fk.child].columns:
            by_child.setdefault(fk.child, []).append(fk)
    narrow = {}
    for name, df in tables.items():
        cols = [key] + [fk.column for fk in by_child.get(name, []) if fk.column != key]
        narrow[name] = df.select(*[col(c) for c in dict.fromkeys(cols)])
    counts = {n: d.count() for n, d in narrow.items()}
    original = dict(counts)
    rounds = {n: 0 for n in tables}
    kept = dict(narrow)
    r = 0
    while True:
        r += 1
        keys = {n: parent_keys(d, key) for n, d in kept.items()}
        changed = False
        nxt = dict(kept)

        def step_of(item):
            name, fks = item
            step = resolved(kept[name], fks, keys).checkpoint(eager=True)
            return name, step, step.count()

        # The child tables of one round depend only on the previous round: run them together.
        for name, step, n in run_parallel(step_of, list(by_child.items())):
            if n < counts[name]:
                changed = True
                rounds[name] = r
                counts[name] = n
            nxt[name] = step
        kept = nxt
        if not changed:
            break
    if target is not None:
        removed_all = []
        for name, df in tables.items():
            if name not in by_child:
                target.replace(name, df)
                continue
            # Copies of a key and its references are all kept or all removed.
            lost = narrow[name].subtract(kept[name]).checkpoint(eager=True)
            lost = lost.toDF(*[f"_lost{i}" for i in range(len(lost.columns))])
            same = reduce(lambda a, b: a & b, [col(c).eqNullSafe(F.col(f"_lost{i}")) for i, c in enumerate(narrow[name].columns)])
            target.replace(name, df.join(lost, same, "left_anti"))
            gone = df.join(lost, same, "left_semi")
            removed_all.append(gone.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*[col(c) for c in df.columns])).alias("row")))
        if removed_all:
            target.replace("removed_rows", reduce(DataFrame.unionByName, removed_all))
    rows = [(n, counts[n], original[n] - counts[n], rounds[n]) for n in tables]
    return spark.createDataFrame(rows, CASCADE_SCHEMA)


def evolve_additive(target: Target, table: str, incoming: DataFrame) -> DataFrame:
    """Append rows that may carry new columns: new columns are added to the definition.

    Older rows read the new columns as NULL; a column missing from the batch is
    NULL for those rows. Columns are matched by name.
    """
    schema = target.schema(table)
    if schema is None:
        target.replace(table, incoming)
        return target.read(table)
    have = set(schema.fieldNames())
    added = [T.StructField(f.name, f.dataType, True) for f in incoming.schema.fields if f.name not in have]
    if added:
        schema = T.StructType(list(schema.fields) + added)
        target.evolve(table, schema)
    batch = incoming.select(
        *[col(f.name) if f.name in incoming.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    target.append(table, batch)
    return target.read(table)


BUCKET = "_bucket"
BUCKET_BYTES = 1 << 28
LEAST_BUCKETS = 8
IS_DELETE = "is_delete"


def bucket_count(target: Target, table: str) -> int:
    """Buckets a keyed table is kept in: about 256 MiB each, 8 at least."""
    size = sum(fsutil.size_bytes(target.spark, f"{target.root}/{table}/{s.path}") for s in target.segments(table))
    return max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))


def _buckets_for(rows: DataFrame) -> int:
    """Buckets for rows that are not stored yet, by the bytes of their values."""
    sizes = [F.coalesce(F.octet_length(col(f.name)), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(8) for f in rows.schema.fields]
    size = rows.agg(F.sum(reduce(lambda a, b: a + b, sizes).cast("bigint"))).first()[0] or 0
    return max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))


def _buckets_of(target: Target, table: str) -> int | None:
    slots = [s.slot for s in target.segments(table)]
    if slots and all(s and s.startswith(f"{BUCKET}=") for s in slots):
        return int(target.meta(table).get("buckets") or 0) or None
    return None


def _latest_events(target: Target, table: str, buckets: list[int] | None = None) -> DataFrame:
    """The stored rows and delete marks of some buckets, or of all."""
    wanted = None if buckets is None else {f"{BUCKET}={b}" for b in buckets}
    held = [s for s in target.segments(table) if wanted is None or (s.slot or "").removesuffix(DELETED) in wanted]

    def read(deleted: bool) -> DataFrame:
        schema = target.schema(table)
        paths = [f"{target.root}/{table}/{s.path}" for s in held if (s.slot or "").endswith(DELETED) == deleted]
        rows = target.spark.read.schema(schema).parquet(*paths) if paths else target.spark.createDataFrame([], schema)
        return rows.withColumn(IS_DELETE, F.lit(deleted))

    return read(False).union(read(True))


def apply_changes(
    target: Target, table: str, changes: DataFrame, key: str = "id", buckets: int | None = None, order: tuple[str, ...] = POST_VERSION_ORDER
) -> DataFrame:
    """Apply a batch of inserts, updates and deletes to a keyed table, in one commit.

    Changes have the table's columns and ``is_delete``. A delete needs its key and the first
    column of ``order``, the moment of the event; its other columns don't count. For each key the
    latest event is kept, so batches may come in any order and more than once. A delete beats
    other events of the same moment; ``order`` decides between those. What is kept of a deleted
    key is a mark that readers don't see, which stops older events from bringing the row back.

    The table is kept as hash buckets of its key, each a slot of the target. A batch rewrites only
    the buckets it touches.
    """
    events = order[:1] + (IS_DELETE,) + order[1:]
    changes = changes.withColumn(IS_DELETE, F.coalesce(col(IS_DELETE), F.lit(False)))
    held = target.schema(table)
    if held is not None:
        # Equal keys of different types have different hashes.
        changes = changes.withColumn(key, col(key).cast(held[key].dataType))
    n = _buckets_of(target, table)
    wanted = buckets or (bucket_count(target, table) if target.segments(table) else _buckets_for(changes))
    touched = None
    if n is None or wanted > 2 * n:
        # A new table, one written by other jobs, or one that has outgrown its buckets, is dealt anew.
        n = wanted
    else:
        touched = [int(r[0]) for r in changes.select(F.pmod(F.xxhash64(col(key)), F.lit(n))).distinct().collect()]
    bucket = F.pmod(F.xxhash64(col(key)), F.lit(n)).cast("string")
    # Each task first brings the changes of a key down to one, so a busy key doesn't fill a bucket.
    latest = latest_per_key(changes, key, events).withColumn(BUCKET, bucket)
    if target.exists(table):
        # Stored rows move once: to the task that compares and writes their bucket.
        latest = merge_latest(_latest_events(target, table, touched).withColumn(BUCKET, bucket), latest, key, events, within=BUCKET)
    else:
        latest = latest.repartition(BUCKET)
    slot = F.concat(col(BUCKET), F.when(col(IS_DELETE), DELETED).otherwise(""))
    dealt = latest.withColumn(BUCKET, slot).drop(IS_DELETE)
    schema = target.schema(table) or changes.drop(IS_DELETE).schema
    # A bucket may lose its last row or its last mark, so both slots are replaced.
    gone = {f"{BUCKET}={b}{part}" for b in touched or () for part in ("", DELETED)}
    target.replace_partitioned_slots(table, dealt, BUCKET, schema, drop_others=touched is None, gone=gone)
    if touched is None:
        target.set_meta(table, buckets=n)
    return target.read(table)


def upsert(
    target: Target, table: str, incoming: DataFrame, key: str = "id", buckets: int | None = None, order: tuple[str, ...] = POST_VERSION_ORDER
) -> DataFrame:
    """Merge a batch of rows into a keyed table so each key keeps its latest version; see ``apply_changes``."""
    return apply_changes(target, table, incoming.withColumn(IS_DELETE, F.lit(False)), key, buckets, order)
