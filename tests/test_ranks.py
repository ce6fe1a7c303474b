import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ferry.operators import ranges


def ntile_reference(keys: list[int], n: int):
    distinct = sorted(set(k for k in keys if k is not None))
    d = len(distinct)
    q, r = divmod(d, n)
    out, i = [], 0
    for t in range(1, n + 1):
        size = q + 1 if t <= r else q
        if size == 0:
            continue
        part = distinct[i : i + size]
        i += size
        out.append((t, part[0], part[-1], len(part), sum(1 for k in keys if k is not None and part[0] <= k <= part[-1])))
    return out


@pytest.mark.parametrize("rows,sizes", [(10, [3, 3, 2, 2]), (3, [1, 1, 1]), (0, [])])
def test_range_sizes(spark, rows, sizes):
    df = spark.createDataFrame([(i,) for i in range(rows)], "id long")
    got = ranges.balanced_key_ranges(df, 4).collect()
    assert [r["ids"] for r in got] == sizes


def test_repeated_and_null_keys_are_copied_once(spark):
    keys = [1, 2, 2, 2, 3, 4, 4, 5, None, None]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = [tuple(r) for r in ranges.balanced_key_ranges(df, 2).collect()]
    assert got[0] == (0, None, None, 0, 2)
    assert got[1:] == ntile_reference(keys, 2)
    bounds = ranges.range_bounds(ranges.balanced_key_ranges(df, 2))
    assert ranges.scan_key_ranges(df, bounds).count() == len(keys)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.integers(min_value=-50, max_value=10_000), max_size=120), n=st.integers(min_value=1, max_value=7))
def test_tiles_equal_ntile(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = [tuple(r) for r in ranges.balanced_key_ranges(df, n).collect()]
    assert got == ntile_reference(keys, n)


def test_heavy_key_and_sparse_skewed_keys(spark):
    # A third of all rows share one key; keys are squares, so gaps grow.
    keys = [k * k for k in range(3000)] + [7 * 7] * 1500
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = [tuple(r) for r in ranges.balanced_key_ranges(df, 4).collect()]
    assert got == ntile_reference(keys, 4)
    chunks = ranges.assign_chunks(df, 1000).collect()
    pdf = pd.DataFrame({"id": sorted(keys)})
    pdf["chunk"] = pdf.index // 1000
    ref = pdf.groupby("chunk").agg(n=("id", "size"), lo=("id", "min"), hi=("id", "max")).reset_index()
    assert [(r["chunk_id"], r["row_count"], r["first_id"], r["last_id"]) for r in chunks] == [
        (int(a), int(b), int(c), int(d)) for a, b, c, d in ref.itertuples(index=False)
    ]


def test_no_single_partition_window_over_the_table(spark):
    from ferry.operators.ranking import rank_rows

    ranked = rank_rows(spark.range(0, 5000), ["id"])
    lines = ranked._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles, "the per-partition summary should be gathered"
    for i in singles:
        # Only the one-row-per-partition summary is gathered into one task.
        assert "HashAggregate(keys=[_pid" in lines[i + 1]
    assert "PythonUDF" not in "\n".join(lines)


@pytest.mark.parametrize("offset,limit", [(0, 5), (7, 5), (18, 5), (30, 5), (3, None)])
def test_page(spark, offset, limit):
    keys = [5, 1, 1, 9, 3, 3, 3, 8, 2, 7, 6, 4, 4, 10, 11, 12, 13, 14, 15, 16]
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "id long, v string")
    got = [(r["position"], r["id"]) for r in ranges.scan_page(df, offset, limit).orderBy("position").collect()]
    ordered = sorted(keys)
    if limit is None:
        expected = list(enumerate(ordered))
    else:
        expected = [(i, k) for i, k in enumerate(ordered) if offset <= i < offset + limit]
    assert got == expected


def test_assign_identity_laws(spark):
    rows = [("b", 2), ("a", 1), ("a", 1), (None, 3), ("c", None)]
    df = spark.createDataFrame(rows, "name string, v int")
    out = ranges.assign_identity(df, 41, ["name"]).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(42, 42 + len(rows)))
    by_id = {r["id"]: (r["name"], r["v"]) for r in out}
    assert by_id[42] == (None, 3)
    assert {by_id[43], by_id[44]} == {("a", 1)}
    assert ranges.assign_identity(df, -5, ["name"]).agg({"id": "min"}).collect()[0][0] == 1


def test_approx_ranges_cover_every_row(spark):
    keys = list(range(1, 2001)) + [500] * 300
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = ranges.approx_key_ranges(df, 4, 0.01).collect()
    assert len(got) == 4
    assert sum(r["row_count"] for r in got) == len(keys)
    for a, b in zip(got, got[1:]):
        assert a["max_id"] < b["min_id"]
    assert got[0]["min_id"] == 1 and got[-1]["max_id"] == 2000
    n = len(keys)
    for r in got:
        assert abs(r["row_count"] - n / 4) <= 2 * 0.01 * n + 301 + math.ceil(n * 0.01)


def test_range_reads_push_filters_and_prune_columns(spark, small_dir):
    from ferry import jobs

    plan = jobs.scan_key_ranges(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(id,") == 4 and plan.count("LessThanOrEqual(id,") == 4
    scan = jobs.scan_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "content_license" not in scan


def test_direct_copy_plan_has_no_python(spark, small_dir):
    from ferry.functions.normalize import normalize
    from ferry.sources.files import ParquetSource

    src = ParquetSource(spark, small_dir)
    spec = src.specs()["posts"]
    plan = normalize(src.scan(spec), spec)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    # Whole-stage code generation marks its operators with "*(n)".
    assert "*(" in plan


@pytest.mark.parametrize("offset,limit", [(0, 3), (2, 10), (9, 30), (40, 100)])
def test_page_with_heavy_and_null_keys(spark, offset, limit):
    # Key 4 is repeated so it spans the page edges; NULL keys sort first.
    rows = [(None, "n")] * 2 + [(k, f"v{k}") for k in range(1, 12)] + [(4, "v4")] * 20
    df = spark.createDataFrame(rows, "id long, v string")
    got = [(r["position"], r["id"], r["v"]) for r in ranges.scan_page(df, offset, limit).orderBy("position").collect()]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    expected = [(i, k, v) for i, (k, v) in enumerate(ordered) if offset <= i < offset + limit]
    assert got == expected
