"""Keeps a table partitioned by month and rewrites only the months that changed.

Both sides are compared by row hashes, so only hashes and counts are shuffled. Changed
months are written side by side and replace the old ones in one commit; the files of all
other months stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.catalog import col
from ferry.functions.hashing import H1, H2, row_hash_cols
from ferry.sinks.target import Target

MONTH = "of_month"
REPORT_SCHEMA = "year int, month int, old_rows bigint, new_rows bigint, action string"


def _slot(year, month) -> str:
    return f"{MONTH}=" + ("undated" if year is None else f"{year}-{month}")


def refresh_changed_months(target: Target, table: str, rows: DataFrame, time_column: str) -> DataFrame:
    """Make the target table equal to ``rows``; report each month's rows before and after.

    Rows without a date are a month of their own. A table that is not yet kept by month is
    dealt into months first, whatever has changed.
    """
    year, month = F.year(col(time_column)), F.month(col(time_column))
    h1, h2 = row_hash_cols(rows.columns)

    def side(df: DataFrame, new: int, old: int) -> DataFrame:
        return df.select(year.alias("year"), month.alias("month"), h1.alias(H1), h2.alias(H2), F.lit(new).alias("new"), F.lit(old).alias("old"))

    both = side(rows, 1, 0).union(side(target.read(table).select(rows.columns), 0, 1))
    counts = both.groupBy("year", "month", H1, H2).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    months = counts.groupBy("year", "month").agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("new") != F.col("old")).alias("differs")).collect()

    def action(m) -> str:
        return "created" if not m.old else "dropped" if not m.new else "rewritten" if m.differs else "kept"

    by_month = all((s.slot or "").startswith(f"{MONTH}=") for s in target.segments(table))
    changed = {_slot(m.year, m.month) for m in months if action(m) != "kept"}
    if changed or not by_month:
        dealt = rows.withColumn(MONTH, F.coalesce(F.concat(year.cast("string"), F.lit("-"), month.cast("string")), F.lit("undated")))
        if by_month:
            dealt = dealt.where(F.concat(F.lit(f"{MONTH}="), F.col(MONTH)).isin(sorted(changed)))
        # Months share out over tasks, and a very large one is split.
        target.replace_partitioned_slots(table, dealt.hint("rebalance", MONTH), MONTH, drop_others=not by_month, gone=changed)
    return rows.sparkSession.createDataFrame([(m.year, m.month, m.old, m.new, action(m)) for m in months], REPORT_SCHEMA)
