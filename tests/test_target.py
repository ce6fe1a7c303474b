import pytest
from pyspark.sql import functions as F

from ferry.plans.copy import next_id_of
from ferry.sinks.target import Target


def _rows(spark, ids, tag):
    return spark.createDataFrame([(i, f"{tag}{i}") for i in ids], "id long, name string")


def test_failed_write_keeps_previous_content(spark, workdir):
    t = Target(spark, f"{workdir}/db")
    t.replace("badges", _rows(spark, range(10), "old"))
    failing = _rows(spark, range(100), "new").withColumn(
        "name", F.when(F.col("id") == 57, F.raise_error(F.lit("injected failure"))).otherwise(F.col("name"))
    )
    with pytest.raises(Exception):
        t.replace("badges", failing)
    assert sorted(r["name"] for r in t.read("badges").collect()) == sorted(f"old{i}" for i in range(10))
    t.replace("badges", _rows(spark, range(100), "new"))
    t.replace("badges", _rows(spark, range(100), "new"))
    names = [r["name"] for r in t.read("badges").collect()]
    assert len(names) == 100 and len(set(names)) == 100 and all(n.startswith("new") for n in names)


def test_slots_append_evolve_and_identity(spark, workdir):
    t = Target(spark, f"{workdir}/db")
    t.create("posts", _rows(spark, [], "x").schema)
    assert t.read("posts").count() == 0
    t.replace_slot("posts", "range=1", _rows(spark, [1, 2], "a"))
    t.replace_slot("posts", "range=2", _rows(spark, [3, 4], "b"))
    t.replace_slot("posts", "range=2", _rows(spark, [3, 4], "c"))
    assert sorted(r["name"] for r in t.read("posts").collect()) == ["a1", "a2", "c3", "c4"]
    t.append("posts", _rows(spark, [5], "d").select("name", "id"))
    assert t.read("posts").count() == 5
    t.evolve("posts", t.schema("posts").add("license", "string"))
    assert t.read("posts").where(F.col("license").isNull()).count() == 5
    t.set_identity("posts", 6)
    assert t.identity_next("posts") == 6
    t.drop("posts")
    assert not t.exists("posts") and "posts" not in t.tables()


@pytest.mark.parametrize("keys,expected", [([], 1), ([-1], 1), ([0], 1), ([-1, 7], 8)])
def test_next_key(keys, expected):
    assert next_id_of(max(keys) if keys else None) == expected


def test_additive_evolution_adds_columns_and_fills_missing_ones(spark, workdir):
    from ferry.plans.refresh import evolve_additive

    t = Target(spark, f"{workdir}/e")
    t.replace("posts", spark.createDataFrame([(1, "a"), (2, "b")], "id long, title string"))
    newer = spark.createDataFrame([(3, "c", "CC BY-SA")], "id long, title string, content_license string")
    out = evolve_additive(t, "posts", newer.select("content_license", "title", "id"))
    assert out.columns == ["id", "title", "content_license"]
    assert sorted(map(tuple, out.collect())) == [(1, "a", None), (2, "b", None), (3, "c", "CC BY-SA")]
    lacking = spark.createDataFrame([(4,)], "id long")
    out = evolve_additive(t, "posts", lacking)
    assert sorted(map(tuple, out.collect()))[-1] == (4, None, None)
