"""Ready-to-run jobs over a folder of source tables.

Every function takes a session and the folder holding ``<table>.parquet``
files plus the ``source_columns`` descriptors, and returns a DataFrame. Jobs
that write (copies, exports, streams) write into a fresh folder under the
session's checkpoint directory unless a target folder is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import FOREIGN_KEYS, TABLES
from ferry.functions.encode import encode_text_rows as encode_rows
from ferry.functions.normalize import conform_types as conform
from ferry.functions.normalize import empty_to_null as to_null
from ferry.functions.normalize import normalize, project_to_target as project
from ferry.functions.normalize import truncate_timestamps as truncate
from ferry.operators import checks, compare, counts, dedupe, keys, profile, ranges, references
from ferry.plans import copy, keyset, ranged, refresh, staged, subset
from ferry.sinks.csv_export import export_csv as write_csv
from ferry.sinks.csv_export import export_csv_chunks as write_csv_chunks
from ferry.sinks.csv_export import timed_write
from ferry.sinks.target import Target
from ferry.sources import tables as source_tables
from ferry.sources.csv import scan_csv
from ferry.sources.files import ParquetSource
from ferry.streaming import copy as streams
from ferry.streaming.references import Parent, stream_after_parents


def _source(spark: SparkSession, source_dir: str) -> ParquetSource:
    return ParquetSource(spark, source_dir)


def _target(spark: SparkSession, target_dir: str | None, label: str) -> Target:
    return Target(spark, target_dir or fsutil.fresh_dir(spark, label))


# ------------------------------------------------------------------ scans
def scan_table(spark: SparkSession, source_dir: str, table: str = "posts") -> DataFrame:
    """Every row of a table by its descriptor column list, values untouched."""
    src = _source(spark, source_dir)
    return src.scan(src.specs()[table])


def scan_key_ranges(spark: SparkSession, source_dir: str, table: str = "votes", n: int = 4) -> DataFrame:
    """A table read as ``n`` balanced, inclusive key ranges, each row tagged with its range."""
    src = _source(spark, source_dir)
    df = src.read(table)
    bounds = ranges.range_bounds(ranges.balanced_key_ranges(df, n))
    return ranges.scan_key_ranges(df, bounds)


def scan_page(spark: SparkSession, source_dir: str, table: str = "votes", offset: int = 1000, limit: int | None = 500) -> DataFrame:
    """One page of a table in key order, with each row's 0-based position."""
    return ranges.scan_page(_source(spark, source_dir).read(table), offset, limit)


# ------------------------------------------------------------------ transforms
def conform_types(spark: SparkSession, source_dir: str, table: str = "badges") -> DataFrame:
    """Cast a table to the types its descriptors map to; values are only cast."""
    src = _source(spark, source_dir)
    spec = src.specs()[table]
    return conform(src.read(table), spec)


def project_to_target(spark: SparkSession, source_dir: str, table: str = "users") -> DataFrame:
    """Select the described columns by exact name in ordinal order; fail if one is missing."""
    src = _source(spark, source_dir)
    return project(src.read(table), src.specs()[table].column_names)


def empty_to_null(spark: SparkSession, source_dir: str, table: str = "users") -> DataFrame:
    """Turn '' into NULL in every text column."""
    return to_null(_source(spark, source_dir).read(table))


def truncate_timestamps(spark: SparkSession, source_dir: str, table: str = "comments") -> DataFrame:
    """Cut every timestamp to the whole second at or before it, with no zone shift."""
    return truncate(_source(spark, source_dir).read(table))


def encode_text_rows(spark: SparkSession, source_dir: str, table: str = "badges") -> DataFrame:
    """Render every column as load-ready text."""
    return encode_rows(_source(spark, source_dir).read(table))


def normalize_table(spark: SparkSession, source_dir: str, table: str = "users") -> DataFrame:
    """Apply the full copy normalisation: described columns, mapped types, '' to NULL, whole seconds."""
    src = _source(spark, source_dir)
    spec = src.specs()[table]
    return normalize(src.scan(spec), spec)


# ------------------------------------------------------------------ counts
def count_rows(spark: SparkSession, source_dir: str, table: str = "votes") -> DataFrame:
    """Exact row count of one table."""
    return counts.count_rows(_source(spark, source_dir).read(table))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row count per table, sorted by table name."""
    src = _source(spark, source_dir)
    return counts.table_row_counts(spark, source_tables.present(src), list(TABLES))


def total_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total rows over all tables, counted from the rows."""
    src = _source(spark, source_dir)
    return counts.total_row_count(spark, source_tables.present(src), list(TABLES))


def key_high_water(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Highest key and next key per table; with a target, its identity counters are set too."""
    src = _source(spark, source_dir)
    report = counts.key_high_water(spark, source_tables.present(src))
    if target_dir:
        tgt = Target(spark, target_dir)
        for r in report.collect():
            if tgt.exists(r["table_name"]):
                tgt.set_identity(r["table_name"], int(r["next_id"]))
    return report


def top_users_by_reputation(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest reputation (NULLs first), ties by id then latest access."""
    users = _source(spark, source_dir).read("users")
    return top_users(users, k)


def top_k(
    spark: SparkSession, source_dir: str, table: str = "users", metric: str = "reputation", label: str = "display_name", k: int = 10
) -> DataFrame:
    """The ``k`` rows of a table with the highest ``metric`` (NULLs first), ties by key.

    Spark plans this as a take-ordered: each task keeps its own ``k`` best rows,
    so no full sort or shuffle of the table happens.
    """
    df = _source(spark, source_dir).read(table)
    order = [F.desc_nulls_first(metric), F.asc("id")]
    if "last_access_date" in df.columns:
        order.append(F.desc_nulls_last("last_access_date"))
    return df.orderBy(*order).limit(k).select(label, metric)


def top_users(users: DataFrame, k: int = 10) -> DataFrame:
    return (
        users.orderBy(F.desc_nulls_first("reputation"), F.asc("id"), F.desc_nulls_last("last_access_date"))
        .limit(k)
        .select("display_name", "reputation")
    )


# ------------------------------------------------------------------ checks
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required non-text column."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return checks.check_not_null(spark, specs, source_tables.present(src, list(specs)))


def check_value_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values over their declared text length or integer width, per column."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return checks.check_value_fit(spark, specs, source_tables.present(src, list(specs)))


def check_primary_key(spark: SparkSession, source_dir: str, mode: str = "warn") -> DataFrame:
    """NULL and repeated keys per table; mode 'fail' raises on any violation."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return checks.check_primary_key(spark, specs, source_tables.present(src, list(specs)), mode)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and values per documented relationship; NULL references pass."""
    src = _source(spark, source_dir)
    return checks.check_foreign_keys(spark, source_tables.present(src))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each orphaned (child id, missing value) per relationship, with its row count."""
    src = _source(spark, source_dir)
    return checks.orphan_rows(spark, source_tables.present(src))


def fk_hot_keys(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The most referenced parent values per relationship and their share."""
    src = _source(spark, source_dir)
    return checks.fk_hot_keys(spark, source_tables.present(src), k)


def cascade_orphans(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Tables cut down until every reference resolves; kept and removed rows are written."""
    src = _source(spark, source_dir)
    return refresh.cascade_orphans(spark, source_tables.present(src), target=_target(spark, target_dir, "cascade"))


def quarantine_bad_rows(spark: SparkSession, source_dir: str, target_dir: str | None = None, table: str = "comments") -> DataFrame:
    """Split a table into clean rows (written normalised) and quarantined rows labelled with every reason."""
    src = _source(spark, source_dir)
    specs = src.specs()
    parents = {fk.parent: src.read(fk.parent) for fk in FOREIGN_KEYS if fk.child == table and src.exists(fk.parent)}
    return refresh.quarantine_rows(src.read(table), specs[table], parents, _target(spark, target_dir, "quarantine"))


# ------------------------------------------------------------------ reports
def column_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared description of every column beside its observed NULL count and longest text."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return profile.column_report(spark, specs, source_tables.present(src, list(specs)))


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct-value estimate of every described column, exact when small."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return profile.approx_column_cardinality(spark, specs, source_tables.present(src, list(specs)))


def row_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encoded record sizes of the load-ready rows of every described table."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return profile.row_size_quantiles(spark, source_tables.normalized(src, specs))


def lossy_copy_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values the copy normalisation changes, per text and datetime column."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return profile.lossy_copy_audit(spark, specs, source_tables.present(src, list(specs)))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns added at the source without descriptors, and described columns it lost."""
    src = _source(spark, source_dir)
    specs = src.specs()
    schemas = {t: (src.file_schema(t) if src.exists(t) else None) for t in specs}
    return profile.schema_drift_report(spark, specs, schemas)


def identity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of missing keys between each table's smallest and largest key."""
    src = _source(spark, source_dir)
    return profile.identity_gaps(spark, source_tables.present(src))


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dated before a row with a smaller key, per table: what a copy by time would miss."""
    src = _source(spark, source_dir)
    return profile.late_rows_report(spark, source_tables.present(src))


def duplicate_link_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post links recorded twice under different ids."""
    return profile.duplicate_link_pairs(_source(spark, source_dir).read("post_links"))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and keys carrying conflicting rows, per table."""
    src = _source(spark, source_dir)
    return compare.duplicate_rows_report(spark, source_tables.present(src))


def discover_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns whose values are nearly all ids of some table, to restore foreign keys nobody recorded."""
    src = _source(spark, source_dir)
    return references.discover_references(spark, src.specs(), source_tables.present(src))


def discover_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every smallest set of columns that tells a table's rows apart, to restore keys nobody recorded."""
    src = _source(spark, source_dir)
    specs = src.specs()
    return keys.discover_keys(spark, specs, source_tables.normalized(src, specs))


# ------------------------------------------------------------------ ranks, ranges, chunks
def balanced_key_ranges(spark: SparkSession, source_dir: str, table: str = "posts", n: int = 4) -> DataFrame:
    """Equal-count key ranges as NTILE deals distinct keys."""
    return ranges.balanced_key_ranges(_source(spark, source_dir).read(table), n)


def balanced_key_ranges_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-count key ranges of votes, the largest table."""
    return balanced_key_ranges(spark, source_dir, "votes")


def approx_key_ranges(spark: SparkSession, source_dir: str, table: str = "votes", n: int = 4, rel_error: float = 0.01) -> DataFrame:
    """Disjoint key ranges from sampled split points, with exact row counts."""
    return ranges.approx_key_ranges(_source(spark, source_dir).read(table), n, rel_error)


def assign_chunks(spark: SparkSession, source_dir: str, table: str = "comments", size: int = 100_000) -> DataFrame:
    """Chunks of a fixed number of rows in key order, with offsets and key bounds."""
    return ranges.assign_chunks(_source(spark, source_dir).read(table), size)


def assign_chunks_4000(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments in chunks of 4,000 rows, small enough for a loader with little memory."""
    return assign_chunks(spark, source_dir, "comments", 4000)


# ------------------------------------------------------------------ dedupe
def dedupe_exact_rows(spark: SparkSession, source_dir: str, table: str = "votes") -> DataFrame:
    """Each distinct row once."""
    return dedupe.dedupe_exact_rows(_source(spark, source_dir).read(table))


def dedupe_latest_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each post."""
    return dedupe.latest_per_key(_source(spark, source_dir).read("posts"))


# ------------------------------------------------------------------ exports
def export_csv(spark: SparkSession, source_dir: str, table: str = "comments", out_dir: str | None = None) -> DataFrame:
    """Write one headerless CSV file of load-ready text and read its records back as strings."""
    src = _source(spark, source_dir)
    spec = src.specs()[table]
    path = write_csv(src.scan(spec), out_dir or fsutil.fresh_dir(spark, "export"))
    text_schema = spec.schema()
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in text_schema.fields])
    return scan_csv(spark, path, as_text)


def export_csv_chunks(spark: SparkSession, source_dir: str, table: str = "votes", size: int = 500_000, out_dir: str | None = None) -> DataFrame:
    """Numbered CSV chunk files in key order; the manifest without file paths."""
    src = _source(spark, source_dir)
    spec = src.specs()[table]
    manifest = write_csv_chunks(src.scan(spec), out_dir or fsutil.fresh_dir(spark, "chunks"), size, spec.key)
    return manifest.select("partition_id", "offset", "row_count")


def load_metrics(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows, bytes and seconds of writing each table in load-ready form, observed in the write."""
    src = _source(spark, source_dir)
    specs = src.specs()
    root = out_dir or fsutil.fresh_dir(spark, "metrics")
    present = [s for s in specs.values() if src.exists(s.name)]

    def one(spec):
        rows, nbytes, secs = timed_write(normalize(src.scan(spec), spec), f"{root}/{spec.name}")
        return (spec.name, rows, nbytes, float(secs))

    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("bytes", T.LongType()),
            T.StructField("duration_s", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(copy.run_parallel(one, present), schema)


def csv_round_trip_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export each table as CSV, read it back typed, and compare with the normalised source."""
    src = _source(spark, source_dir)
    return staged.csv_round_trip_check(src, src.specs())


# ------------------------------------------------------------------ end-to-end copies
def smoke_replicate_users(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Copy users to a fresh target, read it back, check the counts, return the top ten."""
    src = _source(spark, source_dir)
    spec = src.specs()["users"]
    tgt = _target(spark, target_dir, "smoke")
    rows = normalize(src.scan(spec), spec)
    tgt.replace("users", rows, schema=spec.schema())
    back = tgt.read("users")
    n_src, n_tgt = src.read("users").count(), back.count()
    if n_src != n_tgt:
        raise RuntimeError(f"users: source has {n_src} rows, target has {n_tgt}")
    return top_users(back)


def replicate_direct(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Full refresh of every table into a target, checked and published per table."""
    src = _source(spark, source_dir)
    return copy.replicate_direct(src, _target(spark, target_dir, "direct"), src.specs())


def replicate_by_ranges(spark: SparkSession, source_dir: str, target_dir: str | None = None, table: str = "posts", n: int = 4) -> DataFrame:
    """Copy one table as balanced key ranges that commit independently."""
    src = _source(spark, source_dir)
    return ranged.replicate_by_ranges(src, _target(spark, target_dir, "ranges"), src.specs()[table], n)


def replicate_via_files(spark: SparkSession, source_dir: str, target_dir: str | None = None, chunk_size: int = 500_000) -> DataFrame:
    """Staged full refresh through CSV chunk files into recreated tables."""
    src = _source(spark, source_dir)
    return staged.replicate_via_files(src, _target(spark, target_dir, "staged"), src.specs(), chunk_size=chunk_size)


def replicate_keyset(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, table: str = "votes", chunk_size: int = 100_000
) -> DataFrame:
    """Copy one table in ascending key chunks, one commit per chunk, with progress."""
    src = _source(spark, source_dir)
    return keyset.copy_keyset(src, _target(spark, target_dir, "keyset"), src.specs()[table], chunk_size)


def replicate_keyset_small_chunks(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, table: str = "votes", chunks: int = 10, first_window: int = 3
) -> DataFrame:
    """Copy a table in about ten key chunks over two time windows; the second resumes after the first.

    The chunks are numbered through both windows, and each has a commit of its own.
    """
    src = _source(spark, source_dir)
    spec, target = src.specs()[table], _target(spark, target_dir, "keyset")
    ids = src.scan(spec).select(spec.key).where(F.col(spec.key).isNotNull()).distinct().count()
    chunk_size = max(1, -(-ids // chunks))
    begun = keyset.copy_keyset(src, target, spec, chunk_size, max_chunks=first_window)
    rest = keyset.copy_keyset(src, target, spec, chunk_size)
    return begun.union(rest.withColumn("chunk_num", F.col("chunk_num") + begun.count()))


def extract_test_subset(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """A complete test database around the tenth of all posts whose id ends in 0."""
    src = _source(spark, source_dir)
    return subset.extract_subset(spark, source_tables.present(src), _target(spark, target_dir, "subset"), F.col("id") % 10 == 0)


def compare_copy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the direct and the staged copy from the same source and compare their targets."""
    src = _source(spark, source_dir)
    specs = src.specs()
    direct = _target(spark, None, "direct")
    files = _target(spark, None, "staged")
    copy.replicate_direct(src, direct, specs)
    staged.replicate_via_files(src, files, specs)
    return refresh.compare_targets(spark, direct, files)


# ------------------------------------------------------------------ streams
def stream_append_votes(spark: SparkSession, source_dir: str, target_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append votes as a stream, each batch exactly once."""
    src = _source(spark, source_dir)
    target = _target(spark, target_dir, "stream")
    return streams.stream_append(
        spark, src.path("votes"), src.file_schema("votes"), src.specs()["votes"], target, checkpoint or f"{target.root}/_checkpoints/stream_append_votes"
    )


def stream_upsert_posts(spark: SparkSession, source_dir: str, target_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep a posts target current from a stream, latest version per key."""
    src = _source(spark, source_dir)
    target = _target(spark, target_dir, "stream")
    return streams.stream_upsert(spark, src.path("posts"), src.file_schema("posts"), "posts", target, checkpoint or f"{target.root}/_checkpoints/stream_upsert_posts")


def stream_dedupe_comments(spark: SparkSession, source_dir: str, target_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Copy comments from a stream, each id once however late its copy arrives."""
    src = _source(spark, source_dir)
    target = _target(spark, target_dir, "stream")
    return streams.stream_dedupe(
        spark, src.path("comments"), src.file_schema("comments"), "comments", target, checkpoint or f"{target.root}/_checkpoints/stream_dedupe_comments"
    )


def stream_row_counts(spark: SparkSession, source_dir: str, target_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Running rows seen and highest key per table over table streams."""
    src = _source(spark, source_dir)
    target = _target(spark, target_dir, "stream")
    sources = {t: (src.path(t), src.file_schema(t)) for t in TABLES if src.exists(t)}
    return streams.stream_row_counts(spark, sources, target, checkpoint or f"{target.root}/_checkpoints/stream_row_counts")


def stream_load_after_parents(spark: SparkSession, source_dir: str, target_dir: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Load comments from a stream, each after its post and author; ``missing`` names the parents that others still wait for."""
    src = _source(spark, source_dir)
    target = _target(spark, target_dir, "stream")

    def parent(name: str, column: str, table: str, required: bool) -> Parent:
        return Parent(name, column, src.path(table), T.StructType([src.file_schema(table)["id"]]), required)

    parents = [parent("post", "post_id", "posts", True), parent("user", "user_id", "users", False)]
    return stream_after_parents(
        spark, src.path("comments"), src.file_schema("comments"), "comments", parents, target, checkpoint or f"{target.root}/_checkpoints/stream_load_after_parents"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.
# Tables are views named after the source tables. Tests compare each job with
# its statement on small data.


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _normalized_select(columns: list[tuple[str, str]]) -> str:
    """Select list applying the parity normalisation: '' to NULL, whole seconds."""
    out = []
    for name, kind in columns:
        if kind == "text":
            out.append(f"nullif({name}, '') AS {name}")
        elif kind == "time":
            out.append(f"date_trunc('second', {name}) AS {name}")
        else:
            out.append(name)
    return ", ".join(out)


USERS_COLUMNS = [
    ("id", "n"), ("display_name", "text"), ("reputation", "n"), ("about_me", "text"), ("location", "text"),
    ("website_url", "text"), ("views", "n"), ("up_votes", "n"), ("down_votes", "n"),
    ("creation_date", "time"), ("last_access_date", "time"),
]
COMMENTS_COLUMNS = [
    ("id", "n"), ("post_id", "n"), ("score", "n"), ("text", "text"), ("creation_date", "time"),
    ("user_display_name", "text"), ("user_id", "n"),
]
VOTES_COLUMNS = [
    ("id", "n"), ("post_id", "n"), ("user_id", "n"), ("bounty_amount", "n"), ("vote_type_id", "n"), ("creation_date", "time"),
]
POSTS_COLUMNS = [
    ("id", "n"), ("post_type_id", "n"), ("parent_id", "n"), ("accepted_answer_id", "n"), ("owner_user_id", "n"),
    ("last_editor_user_id", "n"), ("score", "n"), ("view_count", "n"), ("answer_count", "n"), ("comment_count", "n"),
    ("favorite_count", "n"), ("title", "text"), ("body", "text"), ("tags", "text"), ("is_closed", "n"),
    ("creation_date", "time"), ("last_activity_date", "time"), ("last_edit_date", "time"),
]

TOP_USERS_BY_REPUTATION_SQL = """
SELECT display_name, reputation FROM users
ORDER BY reputation DESC NULLS FIRST, id ASC, last_access_date DESC NULLS LAST
LIMIT 10
"""

SMOKE_REPLICATE_USERS_SQL = """
SELECT nullif(display_name, '') AS display_name, reputation FROM users
ORDER BY reputation DESC NULLS FIRST, id ASC, last_access_date DESC NULLS LAST
LIMIT 10
"""

TABLE_ROW_COUNTS_SQL = (
    _union_sql([f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLES])
    + "\nORDER BY table_name"
)

TOTAL_ROW_COUNT_SQL = (
    "SELECT 'Total Rows' AS info, CAST(sum(n) AS BIGINT) AS row_count FROM (\n"
    + _union_sql([f"SELECT count(*) AS n FROM {t}" for t in TABLES])
    + "\n)"
)

COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM votes"

KEY_HIGH_WATER_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, CAST(coalesce(max(id), 0) AS BIGINT) AS max_id, "
        f"CAST(greatest(coalesce(max(id), 0), 0) + 1 AS BIGINT) AS next_id FROM {t}"
        for t in TABLES
    ]
)

BALANCED_KEY_RANGES_SQL = """
WITH k AS (SELECT id, count(*) AS c FROM posts WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT id, c, ntile(4) OVER (ORDER BY id) AS p FROM k)
SELECT CAST(p AS INTEGER) AS partition_num, CAST(min(id) AS BIGINT) AS min_id, CAST(max(id) AS BIGINT) AS max_id,
       CAST(count(*) AS BIGINT) AS ids, CAST(sum(c) AS BIGINT) AS row_count
FROM t GROUP BY p
UNION ALL
SELECT 0, NULL, NULL, 0, CAST(count(*) AS BIGINT) FROM posts WHERE id IS NULL HAVING count(*) > 0
"""

ASSIGN_CHUNKS_SQL = """
WITH t AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS i FROM comments WHERE id IS NOT NULL)
SELECT CAST(i // 100000 AS INTEGER) AS chunk_id, CAST((i // 100000) * 100000 AS BIGINT) AS "offset",
       CAST(count(*) AS BIGINT) AS row_count, CAST(min(id) AS BIGINT) AS first_id, CAST(max(id) AS BIGINT) AS last_id
FROM t GROUP BY i // 100000
"""

SCAN_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS position,
         id, post_id, user_id, bounty_amount, vote_type_id, creation_date
  FROM votes
) WHERE position >= 1000 AND position < 1500
"""

SCAN_TABLE_SQL = "SELECT " + ", ".join(c for c, _ in POSTS_COLUMNS) + " FROM posts"

SCAN_KEY_RANGES_SQL = """
WITH k AS (SELECT id FROM votes WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT id, ntile(4) OVER (ORDER BY id) AS p FROM k),
r AS (SELECT p, min(id) AS lo, max(id) AS hi FROM t GROUP BY p)
SELECT CAST(r.p AS INTEGER) AS partition_num, v.id, v.post_id, v.user_id, v.bounty_amount, v.vote_type_id, v.creation_date
FROM votes v JOIN r ON v.id BETWEEN r.lo AND r.hi
"""

DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM votes"

_POST_ORDER = ["last_activity_date", "last_edit_date", "score", "body"]
_POST_ALL = [c for c, _ in POSTS_COLUMNS] + ["content_license"]
DEDUPE_LATEST_POSTS_SQL = (
    "SELECT " + ", ".join(_POST_ALL) + " FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in _POST_ORDER + [c for c in _POST_ALL if c not in _POST_ORDER])
    + ") AS rn FROM posts) WHERE rn = 1"
)

EMPTY_TO_NULL_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if k == "text" else c for c, k in USERS_COLUMNS
) + " FROM users"

TRUNCATE_TIMESTAMPS_SQL = "SELECT " + ", ".join(
    f"date_trunc('second', {c}) AS {c}" if k == "time" else c for c, k in COMMENTS_COLUMNS
) + " FROM comments"

NORMALIZE_TABLE_SQL = "SELECT " + _normalized_select(USERS_COLUMNS) + " FROM users"

PROJECT_TO_TARGET_SQL = "SELECT " + ", ".join(c for c, _ in USERS_COLUMNS) + " FROM users"

CONFORM_TYPES_SQL = "SELECT id, name, user_id, date, CAST(class AS SMALLINT) AS class, tag_based FROM badges"

ENCODE_TEXT_ROWS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, nullif(name, '') AS name, CAST(user_id AS VARCHAR) AS user_id,
       strftime(date, '%Y-%m-%d %H:%M:%S') AS date, CAST(class AS VARCHAR) AS class,
       CASE WHEN tag_based THEN 't' WHEN NOT tag_based THEN 'f' END AS tag_based
FROM badges
"""

EXPORT_CSV_SQL = """
SELECT CAST(id AS VARCHAR) AS id, CAST(post_id AS VARCHAR) AS post_id, CAST(score AS VARCHAR) AS score,
       nullif(text, '') AS text, strftime(creation_date, '%Y-%m-%d %H:%M:%S') AS creation_date,
       nullif(user_display_name, '') AS user_display_name, CAST(user_id AS VARCHAR) AS user_id
FROM comments
"""

EXPORT_CSV_CHUNKS_SQL = """
SELECT CAST(0 AS INTEGER) AS partition_id, CAST(0 AS BIGINT) AS "offset", CAST(count(*) AS BIGINT) AS row_count FROM votes
"""

STREAM_APPEND_VOTES_SQL = "SELECT " + _normalized_select(VOTES_COLUMNS) + " FROM votes"

STREAM_DEDUPE_COMMENTS_SQL = "SELECT DISTINCT * FROM comments"

STREAM_LOAD_AFTER_PARENTS_SQL = """
SELECT c.*, list_filter([
    CASE WHEN c.post_id IS NULL OR c.post_id NOT IN (SELECT id FROM posts WHERE id IS NOT NULL) THEN 'post' END,
    CASE WHEN c.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) THEN 'user' END
], lambda x: x IS NOT NULL) AS missing
FROM comments c
"""

STREAM_ROW_COUNTS_SQL = _union_sql(
    [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_seen, CAST(max(id) AS BIGINT) AS max_id FROM {t}" for t in TABLES]
)

REPLICATE_KEYSET_SQL = """
WITH k AS (SELECT id, count(*) AS c FROM votes WHERE id IS NOT NULL GROUP BY id),
r AS (SELECT id, c, (row_number() OVER (ORDER BY id) - 1) // 100000 AS ch FROM k),
g AS (SELECT ch, min(id) AS first_id, max(id) AS last_id, sum(c) AS n FROM r GROUP BY ch)
SELECT CAST(ch + 1 AS INTEGER) AS chunk_num, CAST(first_id AS BIGINT) AS first_id, CAST(last_id AS BIGINT) AS last_id,
       CAST(n AS BIGINT) AS rows, CAST(sum(n) OVER (ORDER BY ch) AS BIGINT) AS cumulative_rows,
       CAST(100.0 * sum(n) OVER (ORDER BY ch) / (SELECT count(*) FROM votes) AS DOUBLE) AS pct_done
FROM g
"""


def _edge_sql(fk, body: str) -> str:
    return body.format(child=fk.child, column=fk.column, parent=fk.parent)


CHECK_FOREIGN_KEYS_SQL = _union_sql(
    [
        _edge_sql(
            fk,
            "SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
            "CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.{column}) AS BIGINT) AS orphan_values "
            "FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})",
        )
        for fk in FOREIGN_KEYS
    ]
)

ORPHAN_ROWS_SQL = _union_sql(
    [
        _edge_sql(
            fk,
            "SELECT '{child}' AS child_table, '{column}' AS child_column, CAST(c.id AS BIGINT) AS child_id, "
            "CAST(c.{column} AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS occurrences "
            "FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column}) "
            "GROUP BY c.id, c.{column}",
        )
        for fk in FOREIGN_KEYS
    ]
)

FK_HOT_KEYS_SQL = _union_sql(
    [
        _edge_sql(
            fk,
            "SELECT * FROM (SELECT '{child}' AS child_table, '{column}' AS child_column, "
            "CAST(row_number() OVER (ORDER BY n DESC, v ASC) AS INTEGER) AS rank, CAST(v AS BIGINT) AS parent_value, "
            "CAST(n AS BIGINT) AS child_rows, CAST(n AS DOUBLE) / sum(n) OVER () AS share "
            "FROM (SELECT {column} AS v, count(*) AS n FROM {child} WHERE {column} IS NOT NULL GROUP BY {column})) WHERE rank <= 10",
        )
        for fk in FOREIGN_KEYS
    ]
)

IDENTITY_GAPS_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, CAST(id + 1 AS BIGINT) AS gap_start, CAST(nxt - 1 AS BIGINT) AS gap_end, "
        f"CAST(nxt - id - 1 AS BIGINT) AS missing FROM (SELECT id, lead(id) OVER (ORDER BY id) AS nxt "
        f"FROM (SELECT DISTINCT id FROM {t} WHERE id IS NOT NULL)) WHERE nxt - id > 1"
        for t in TABLES
    ]
)

DUPLICATE_ROWS_REPORT_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
        f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
        f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS extra_copies, "
        f"CAST((SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_ids, "
        f"CAST((SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {t}) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS conflicting_ids"
        for t in TABLES
    ]
)

CHECK_PRIMARY_KEY_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, 'id' AS key_columns, "
        f"CAST((SELECT count(*) FROM {t} WHERE id IS NULL) AS BIGINT) AS null_keys, "
        f"CAST((SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_keys, "
        f"CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS duplicate_rows, "
        f"CASE WHEN (SELECT count(*) FROM {t} WHERE id IS NULL) = 0 AND "
        f"(SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) = 0 THEN 'ok' ELSE 'violated' END AS status"
        for t in TABLES
    ]
)

LATE_ROWS_REPORT_SQL = _union_sql(
    [
        f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
        f"CAST(coalesce(sum(CASE WHEN ts < before THEN 1 ELSE 0 END), 0) AS BIGINT) AS late_rows, "
        f"CAST(max(CASE WHEN ts < before THEN (epoch_us(before) - epoch_us(ts)) // 1000000 END) AS BIGINT) AS max_lag_seconds "
        f"FROM (SELECT {c} AS ts, max({c}) OVER (ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before "
        f"FROM {t} WHERE id IS NOT NULL AND {c} IS NOT NULL)"
        for t, c in profile.TIME_COLUMNS.items()
    ]
)

DUPLICATE_LINK_PAIRS_SQL = """
SELECT CAST(post_id AS BIGINT) AS post_id, CAST(related_post_id AS BIGINT) AS related_post_id, CAST(link_type_id AS BIGINT) AS link_type_id,
       CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT id) AS BIGINT) AS ids
FROM post_links GROUP BY post_id, related_post_id, link_type_id HAVING count(DISTINCT id) > 1
"""
