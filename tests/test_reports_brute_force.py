"""Reports checked against statements generated per described column and run by DuckDB."""

import duckdb
import pytest

from ferry import jobs

TABLES = ["vote_types", "post_types", "link_types", "users", "posts", "comments", "votes", "badges", "post_links"]
TEXT = {"char", "nchar", "varchar", "nvarchar", "text", "ntext"}
INT_RANGES = {"tinyint": (0, 255), "smallint": (-32768, 32767), "int": (-2147483648, 2147483647), "bigint": (-(2**63), 2**63 - 1)}


def con_for(folder):
    con = duckdb.connect()
    for t in TABLES + ["source_columns"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def descriptors(con):
    rows = con.sql(
        "SELECT DISTINCT table_name, column_name, ordinal_position, data_type, char_len, is_nullable FROM source_columns"
    ).fetchall()
    return sorted(rows, key=lambda r: (r[0], r[2]))


def columns_of(con, table):
    return {r[0] for r in con.sql(f"DESCRIBE {table}").fetchall()}


@pytest.fixture(params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_lossy_copy_audit(spark, folder):
    con = con_for(folder)
    expected = set()
    for t, c, _, d, _, _ in descriptors(con):
        if c not in columns_of(con, t):
            continue
        if d.lower() in TEXT:
            n = con.sql(f'SELECT count(*) FROM {t} WHERE "{c}" = \'\'').fetchall()[0][0]
            expected.add((t, c, "empty_text", n))
        elif d.lower() in ("datetime", "datetime2", "smalldatetime"):
            n = con.sql(f'SELECT count(*) FROM {t} WHERE "{c}" IS NOT NULL AND "{c}" <> date_trunc(\'second\', "{c}")').fetchall()[0][0]
            expected.add((t, c, "sub_second", n))
    got = {tuple(r) for r in jobs.lossy_copy_audit(spark, folder).collect()}
    assert got == expected


def test_check_not_null(spark, folder):
    con = con_for(folder)
    expected = set()
    for t, c, _, d, _, nullable in descriptors(con):
        if nullable == "NO" and d.lower() not in TEXT and c in columns_of(con, t):
            n = con.sql(f'SELECT count(*) FROM {t} WHERE "{c}" IS NULL').fetchall()[0][0]
            expected.add((t, c, n, n == 0))
    assert {tuple(r) for r in jobs.check_not_null(spark, folder).collect()} == expected


def test_check_value_fit(spark, folder):
    con = con_for(folder)
    expected = set()
    for t, c, _, d, n, _ in descriptors(con):
        if c not in columns_of(con, t):
            continue
        d = d.lower()
        if d in ("char", "nchar", "varchar", "nvarchar") and n is not None and n > 0:
            v, m = con.sql(f'SELECT count(*) FILTER (WHERE length(rtrim("{c}", \' \')) > {n}), max(length("{c}")) FROM {t}').fetchall()[0]
            expected.add((t, c, f"{d}({n})", v, m, v == 0))
        elif d in INT_RANGES:
            lo, hi = INT_RANGES[d]
            v = con.sql(f'SELECT count(*) FROM {t} WHERE "{c}" IS NOT NULL AND ("{c}" < {lo} OR "{c}" > {hi})').fetchall()[0][0]
            expected.add((t, c, d, v, None, v == 0))
    got = {tuple(r) for r in jobs.check_value_fit(spark, folder).collect()}
    assert {(a, b, c.lower(), d, e, f) for a, b, c, d, e, f in got} == expected


def test_column_report_counts(spark, folder):
    con = con_for(folder)
    got = {(r["table_name"], r["column_name"]): (r["null_count"], r["max_length"]) for r in jobs.column_report(spark, folder).collect()}
    for t, c, _, d, _, _ in descriptors(con):
        if c not in columns_of(con, t):
            assert got[(t, c)][0] is None
            continue
        nulls = con.sql(f'SELECT count(*) FROM {t} WHERE "{c}" IS NULL').fetchall()[0][0]
        longest = con.sql(f'SELECT max(length("{c}")) FROM {t}').fetchall()[0][0] if d.lower() in TEXT else None
        assert got[(t, c)] == (nulls, longest), (t, c)


def test_cardinality_within_bounds(spark, folder):
    con = con_for(folder)
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"] for r in jobs.approx_column_cardinality(spark, folder).collect()}
    for t, c, *_ in descriptors(con):
        if c not in columns_of(con, t):
            assert got[(t, c)] is None
            continue
        exact = con.sql(f'SELECT count(DISTINCT "{c}") FROM {t}').fetchall()[0][0]
        if exact <= 1000:
            assert got[(t, c)] == exact, (t, c)
        else:
            assert abs(got[(t, c)] - exact) <= 0.05 * exact, (t, c)


def test_schema_drift(spark, folder):
    con = con_for(folder)
    described = {}
    for t, c, *_ in descriptors(con):
        described.setdefault(t, set()).add(c)
    expected = set()
    for t, cols in described.items():
        present = columns_of(con, t)
        expected |= {(t, c, "removed") for c in cols - present}
        expected |= {(t, c, "added") for c in present - cols}
    got = {(r["table_name"], r["column_name"], r["change"]) for r in jobs.schema_drift_report(spark, folder).collect()}
    assert got == expected


def test_row_size_quantiles_within_rank_bound(spark, folder):
    from ferry.functions.encode import with_record
    from ferry.functions.normalize import normalize
    from ferry.sources.files import ParquetSource

    src = ParquetSource(spark, folder)
    specs = src.specs()
    report = {r["table_name"]: r for r in jobs.row_size_quantiles(spark, folder).collect()}
    for name, spec in specs.items():
        sizes = sorted(r[0] for r in with_record(normalize(src.scan(spec), spec)).select("record_bytes").collect())
        r = report[name]
        assert r["rows"] == len(sizes) and r["max_bytes"] == sizes[-1]
        for q, col_name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col_name]
            lo = sum(1 for s in sizes if s < v)
            hi = sum(1 for s in sizes if s <= v)
            target = q * len(sizes)
            assert v in sizes and lo - 0.01 * len(sizes) - 1 <= target <= hi + 0.01 * len(sizes) + 1, (name, col_name)
