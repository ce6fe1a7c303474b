import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sinks.csv_export import export_csv, export_csv_chunks, write_records, timed_write
from ferry.sources.csv import scan_csv

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("t", T.StringType()),
        T.StructField("b", T.BooleanType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("bin", T.BinaryType()),
    ]
)

# Made-up text values covering every character the format must carry.
EDGE_ROWS = [
    (1, "comma, inside", True, dt.datetime(2013, 1, 1, 1, 2, 3), bytearray(b"\x01\xff")),
    (2, 'say "hi"', False, None, None),
    (3, "line1\nline2", None, dt.datetime(2013, 1, 1, 1, 2, 3), bytearray(b"")),
    (4, "cr\ronly", True, None, None),
    (5, "crlf\r\ninside", False, None, None),
    (6, "", True, None, None),
    (7, None, True, None, None),
    (8, "  padded  ", True, None, None),
    (9, "emoji \U0001F600 back\\slash\ttab", False, None, None),
    (10, "NULL", None, None, None),
]


def _expected():
    return sorted((r[0], r[1] or None, r[2], r[3], bytes(r[4]) if r[4] else None) for r in EDGE_ROWS)


def _rows(df):
    return sorted((r[0], r[1], r[2], r[3], bytes(r[4]) if r[4] else None) for r in df.collect())


def test_round_trip_lf(spark, workdir):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    path = export_csv(df, f"{workdir}/lf")
    assert _rows(scan_csv(spark, path, SCHEMA)) == _expected()


def test_round_trip_crlf_keeps_inner_line_breaks(spark, workdir):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    write_records(df.coalesce(1), f"{workdir}/crlf", "\r\n")
    back = scan_csv(spark, f"{workdir}/crlf", SCHEMA, line_end="\r\n")
    assert _rows(back) == _expected()


def test_minimal_quoting_and_bytes(spark, workdir):
    df = spark.createDataFrame([(1, "plain"), (2, "a,b"), (3, 'q"q'), (4, None)], "id long, t string")
    path = export_csv(df, f"{workdir}/q")
    with open(path.replace("file:", ""), "rb") as fh:
        data = fh.read()
    lines = sorted(data.decode("utf-8").split("\n")[:-1])
    assert lines == ['1,plain', '2,"a,b"', '3,"q""q"', '4,']
    rows, nbytes, _ = timed_write(df, f"{workdir}/m")
    assert rows == 4 and nbytes == len(data)


@pytest.mark.parametrize("text", ["1,x,t\n2,y\n", "1,x,t,4\n", "z,x,t\n"])
def test_malformed_record_fails_the_read(spark, workdir, text):
    path = f"{workdir}/bad.csv"
    with open(path, "w") as fh:
        fh.write(text)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("t", T.StringType()), T.StructField("b", T.BooleanType())])
    with pytest.raises(Exception):
        scan_csv(spark, path, schema).collect()


@pytest.mark.parametrize("n,files", [(0, 1), (4, 1), (5, 2), (9, 3)])
def test_chunk_files(spark, workdir, n, files):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(n)], "id long, v string")
    manifest = export_csv_chunks(df, f"{workdir}/chunks", 4).orderBy("partition_id").collect()
    assert len(manifest) == files
    assert sum(r["row_count"] for r in manifest) == n
    assert [r["offset"] for r in manifest] == [4 * i for i in range(files)]
    back = scan_csv(spark, [r["path"] for r in manifest], df.schema) if n else None
    if back is not None:
        assert sorted(back.collect()) == sorted(df.collect())


def test_chunks_split_a_heavy_key_and_keep_null_keys(spark, workdir):
    # One key carries a third of the rows and straddles several chunks; two rows have no key.
    rows = [(k, f"r{k}") for k in range(60)] + [(30, "same")] * 35 + [(None, "n1"), (None, "n2")]
    df = spark.createDataFrame(rows, "id long, v string")
    manifest = export_csv_chunks(df, f"{workdir}/heavy", 10).orderBy("partition_id").collect()
    assert [r["row_count"] for r in manifest] == [10] * 9 + [7]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0))
    for r in manifest:
        back = scan_csv(spark, r["path"], df.schema).collect()
        expect = ordered[r["offset"] : r["offset"] + 10]
        assert sorted(map(repr, (tuple(x) for x in back))) == sorted(map(repr, expect))


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=25))
def test_any_text_round_trips(spark, workdir, values):
    import uuid

    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, t string")
    path = export_csv(df, f"{workdir}/{uuid.uuid4().hex}")
    back = sorted(tuple(r) for r in scan_csv(spark, path, df.schema).collect())
    assert back == sorted((i, v if v else None) for i, v in rows)


def test_no_task_writes_all_records_of_one_file(spark, workdir):
    spark.sparkContext.setJobGroup(workdir, "one file")
    path = export_csv(spark.range(0, 1000, 1, 5), f"{workdir}/one")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup(workdir) for i in tracker.getJobInfo(job).stageIds]
    assert stages and min(s.numTasks for s in stages) == 5
    with open(path.replace("file:", "")) as f:
        assert f.read().split() == [str(i) for i in range(1000)]


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 100 bytes, as large files are in larger ones."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, "100b")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_several_tasks_read_one_file(spark, workdir, small_blocks, line_end):
    # Made-up texts; some values are longer than several blocks.
    texts = ['a "quoted", word', "x\r\ny", 'in\n"line"\n,"', "plain", None, "long\n" * 90, "\n", '"', 'wide "" ' * 50, " a ", "\r\n\r\n"]
    rows = [(i, texts[i * 7 % 11], texts[i * 5 % 11]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t string, u string")
    path = export_csv(df.repartition(5), f"{workdir}/one", line_end=line_end)
    assert path.rpartition("/")[2].startswith("part-") and len(spark.read.format("binaryFile").load(f"{workdir}/one").select("path").collect()) == 1
    back = scan_csv(spark, path, df.schema, line_end)
    assert sorted(map(tuple, back.collect())) == rows
    assert back.select(F.spark_partition_id()).distinct().count() > 5


def test_blocks_of_a_file_give_the_records_of_the_whole(spark, workdir):
    # Made-up records with quotes in odd places.
    odd = ['1,5" disk,x', '2,a"b,"c\nd"', '3,"",""', '4, "x","y"', '5,"a""","""b"', '6,,"\n\n"', "", '7,"q\n""r"",\n",z', "8,é ,"]
    with open(f"{workdir}/odd.csv", "w", newline="") as f:
        f.write("\n".join(odd * 9))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    whole = sorted(map(repr, scan_csv(spark, f"{workdir}/odd.csv", schema).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (7, 40, 150):
            spark.conf.set("spark.sql.files.maxPartitionBytes", f"{size}b")
            assert sorted(map(repr, scan_csv(spark, f"{workdir}/odd.csv", schema).collect())) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("text", ["1,x,t\n2,y\n", "1,x,t,4\n", "z,x,t\n"])
def test_malformed_record_fails_the_read_of_blocks(spark, workdir, small_blocks, text):
    with open(f"{workdir}/bad.csv", "w") as f:
        f.write("1,x,t\n" * 50 + text)
    with pytest.raises(Exception):
        scan_csv(spark, f"{workdir}/bad.csv", T.StructType([T.StructField("id", T.LongType()), T.StructField("t", T.StringType()), T.StructField("b", T.BooleanType())])).collect()
