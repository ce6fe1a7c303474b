"""Each job against its reference SQL, run by DuckDB on the same small tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from ferry import jobs

TABLES = ["vote_types", "post_types", "link_types", "users", "posts", "comments", "votes", "badges", "post_links", "source_columns"]

PAIRS = {
    "smoke_replicate_users": jobs.SMOKE_REPLICATE_USERS_SQL,
    "top_users_by_reputation": jobs.TOP_USERS_BY_REPUTATION_SQL,
    "top_k": jobs.TOP_USERS_BY_REPUTATION_SQL,
    "table_row_counts": jobs.TABLE_ROW_COUNTS_SQL,
    "total_row_count": jobs.TOTAL_ROW_COUNT_SQL,
    "count_rows": jobs.COUNT_ROWS_SQL,
    "key_high_water": jobs.KEY_HIGH_WATER_SQL,
    "duplicate_rows_report": jobs.DUPLICATE_ROWS_REPORT_SQL,
    "orphan_rows": jobs.ORPHAN_ROWS_SQL,
    "identity_gaps": jobs.IDENTITY_GAPS_SQL,
    "balanced_key_ranges": jobs.BALANCED_KEY_RANGES_SQL,
    "assign_chunks": jobs.ASSIGN_CHUNKS_SQL,
    "replicate_keyset": jobs.REPLICATE_KEYSET_SQL,
    "dedupe_exact_rows": jobs.DEDUPE_EXACT_ROWS_SQL,
    "dedupe_latest_posts": jobs.DEDUPE_LATEST_POSTS_SQL,
    "fk_hot_keys": jobs.FK_HOT_KEYS_SQL,
    "normalize_table": jobs.NORMALIZE_TABLE_SQL,
    "scan_table": jobs.SCAN_TABLE_SQL,
    "scan_key_ranges": jobs.SCAN_KEY_RANGES_SQL,
    "scan_page": jobs.SCAN_PAGE_SQL,
    "export_csv": jobs.EXPORT_CSV_SQL,
    "stream_append_votes": jobs.STREAM_APPEND_VOTES_SQL,
    "stream_upsert_posts": jobs.DEDUPE_LATEST_POSTS_SQL,
    "stream_dedupe_comments": jobs.STREAM_DEDUPE_COMMENTS_SQL,
    "stream_row_counts": jobs.STREAM_ROW_COUNTS_SQL,
    "stream_load_after_parents": jobs.STREAM_LOAD_AFTER_PARENTS_SQL,
    "conform_types": jobs.CONFORM_TYPES_SQL,
    "project_to_target": jobs.PROJECT_TO_TARGET_SQL,
    "empty_to_null": jobs.EMPTY_TO_NULL_SQL,
    "truncate_timestamps": jobs.TRUNCATE_TIMESTAMPS_SQL,
    "encode_text_rows": jobs.ENCODE_TEXT_ROWS_SQL,
    "check_primary_key": jobs.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": jobs.CHECK_FOREIGN_KEYS_SQL,
    "late_rows_report": jobs.LATE_ROWS_REPORT_SQL,
    "duplicate_link_pairs": jobs.DUPLICATE_LINK_PAIRS_SQL,
}


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    return v


def rows_of(seq):
    return sorted((tuple(canon(x) for x in r) for r in seq), key=repr)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small_tables(spark, small_dir, name):
    got = rows_of(getattr(jobs, name)(spark, small_dir).collect())
    assert got == rows_of(duck(small_dir).sql(PAIRS[name]).fetchall())


ODD_SAFE = [n for n in sorted(PAIRS) if n not in ("scan_page", "replicate_keyset", "assign_chunks")]


@pytest.mark.parametrize("name", ODD_SAFE)
def test_odd_tables(spark, odd_dir, name):
    got = rows_of(getattr(jobs, name)(spark, odd_dir).collect())
    assert got == rows_of(duck(odd_dir).sql(PAIRS[name]).fetchall())


def test_multi_chunk_paths_on_the_larger_tables(spark):
    """Chunk assignment and chunked export with several chunks, against row_number in DuckDB."""
    import os

    from ferry.sinks.csv_export import export_csv_chunks
    from ferry.sources.csv import scan_csv
    from ferry.sources.files import ParquetSource
    import tempfile

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    con = duck(folder)
    got = rows_of(jobs.assign_chunks(spark, folder, size=4000).collect())
    ref = rows_of(con.sql(jobs.ASSIGN_CHUNKS_SQL.replace("100000", "4000")).fetchall())
    assert len(got) > 1 and got == ref
    src = ParquetSource(spark, folder)
    spec = src.specs()["votes"]
    manifest = export_csv_chunks(src.scan(spec), tempfile.mkdtemp(prefix="ferry-chunks-") + "/votes", 4000, "id").orderBy("partition_id").collect()
    expected = con.sql(
        "SELECT c, count(*) FROM (SELECT (row_number() OVER (ORDER BY id) - 1) // 4000 AS c FROM votes) GROUP BY c ORDER BY c"
    ).fetchall()
    assert [(r["partition_id"], r["row_count"]) for r in manifest] == [(int(c), int(n)) for c, n in expected]
    last = manifest[-1]
    back = scan_csv(spark, last["path"], spec.schema()).select("id").collect()
    tail = con.sql(f"SELECT id FROM votes ORDER BY id OFFSET {last['offset']}").fetchall()
    assert sorted(r[0] for r in back) == sorted(r[0] for r in tail)
