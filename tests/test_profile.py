import datetime as dt
import random

from ferry.operators.profile import late_rows


def brute_force(rows):
    out = {}
    for k, t in rows:
        if k is None or t is None:
            continue
        earlier = [t2 for k2, t2 in rows if k2 is not None and t2 is not None and k2 < k]
        if earlier and t < max(earlier):
            lag = int((max(earlier) - t).total_seconds() // 1)
            key = (k, t)
            out[key] = (out.get(key, (0, lag))[0] + 1, lag)
    return out


def test_late_rows_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2010, 1, 1)
    rows = []
    for k in range(300):
        t = base + dt.timedelta(seconds=k * 60 + rnd.randint(0, 30), microseconds=rnd.randint(0, 999_999))
        if rnd.random() < 0.08:
            t -= dt.timedelta(days=rnd.randint(1, 400))
        rows.append((k, t))
        if rnd.random() < 0.05:
            rows.append((k, t))
    rows += [(None, base), (5, None), (7, base - dt.timedelta(days=9))]
    df = spark.createDataFrame(rows, "id long, creation_date timestamp_ntz")
    got = {(r["id"], r["creation_date"]): (r["copies"], r["lag_seconds"]) for r in late_rows(df, "id", "creation_date", partitions=5).collect()}
    assert got == brute_force(rows)


def test_late_rows_and_weighted_ranks_across_arrow_batches(spark):
    from ferry.operators import ranges

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rnd = random.Random(11)
        base = dt.datetime(2011, 5, 1)
        rows = []
        for k in range(120):
            t = base + dt.timedelta(minutes=k) - (dt.timedelta(days=3) if rnd.random() < 0.1 else dt.timedelta(0))
            rows += [(k, t + dt.timedelta(seconds=j)) for j in range(rnd.randint(1, 4))]
        df = spark.createDataFrame(rows, "id long, creation_date timestamp_ntz")
        got = {(r["id"], r["creation_date"]): (r["copies"], r["lag_seconds"]) for r in late_rows(df, "id", "creation_date", partitions=3).collect()}
        assert got == brute_force(rows)
        chunks = [(r["chunk_id"], r["row_count"]) for r in ranges.assign_chunks(df, 25).collect()]
        n = len(rows)
        assert chunks == [(c, min(25, n - 25 * c)) for c in range(-(-n // 25))]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
