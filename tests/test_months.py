"""Monthly refreshes on small made-up rows."""

from ferry.plans.months import refresh_changed_months
from ferry.sinks.target import Target


def test_only_changed_months_are_written(spark, workdir):
    def rows(*values):
        return spark.createDataFrame(list(values), "id long, day string").selectExpr("id", "CAST(day AS timestamp_ntz) AS day")

    def refresh(df):
        return {(r.year, r.month): (r.old_rows, r.new_rows, r.action) for r in refresh_changed_months(target, "t", df, "day").collect()}

    target = Target(spark, workdir)
    target.replace("t", rows((1, "2011-01-05"), (1, "2011-01-05"), (2, "2011-02-01"), (3, None), (4, "2011-04-30")))
    refresh(target.read("t"))
    before = {s.slot: s.path for s in target.segments("t")}
    new = rows((1, "2011-01-05"), (2, "2011-02-01"), (3, None), (5, "2012-01-01"))
    assert refresh(new) == {
        (2011, 1): (2, 1, "rewritten"), (2011, 2): (1, 1, "kept"), (None, None): (1, 1, "kept"), (2011, 4): (1, 0, "dropped"), (2012, 1): (0, 1, "created"),
    }
    after = {s.slot: s.path for s in target.segments("t")}
    assert {slot for slot in after if before.get(slot) == after[slot]} == {"of_month=2011-2", "of_month=undated"}
    assert sorted(map(tuple, target.read("t").collect()), key=str) == sorted(map(tuple, new.collect()), key=str)
    assert {x[2] for x in refresh(new).values()} == {"kept"}
