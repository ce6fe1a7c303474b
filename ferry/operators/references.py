"""Finds references between tables from their values alone.

Each whole-number column is reduced to its distinct values with counts, map-side first, so
a value that a third of all rows share is one row from then on. All columns then meet all
tables' ids in a single join on the value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.catalog import TableSpec, col

WHOLE_NUMBERS = {"bigint", "int", "smallint", "tinyint"}
_SCHEMA = "child_table string, child_column string, parent_table string, child_rows bigint, matched_rows bigint, coverage double"


def _values(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each value of each column, from one read of the table."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("child_column"), col(c).cast("bigint").alias("value")) for c in columns]))
    return df.select(F.lit(name).alias("child_table"), each.alias("held")).select("child_table", "held.*").where("value IS NOT NULL")


def discover_references(
    spark: SparkSession, specs: dict[str, TableSpec], tables: dict[str, DataFrame], least_coverage: float = 0.95, key: str = "id"
) -> DataFrame:
    """Columns whose values are nearly all found among a table's keys.

    Every whole-number column outside the primary key is tried against every table that has
    the key column, its own included. ``coverage`` is the share of rows with a value whose
    value is a key there. Columns without any value are left out.
    """
    children = []
    for name, df in tables.items():
        spec = specs.get(name)
        columns = [c.name for c in spec.columns if c.data_type.lower() in WHOLE_NUMBERS and c.pk_position is None and c.name in df.columns] if spec else []
        if columns:
            children.append(_values(name, df, columns))
    parents = [df.select(F.lit(name).alias("parent_table"), col(key).cast("bigint").alias("value")) for name, df in tables.items() if key in df.columns]
    if not children or not parents:
        return spark.createDataFrame([], _SCHEMA)
    column = ["child_table", "child_column"]
    values = reduce(DataFrame.unionByName, children).groupBy(*column, "value").agg(F.count("*").alias("rows"))
    keys = reduce(DataFrame.unionByName, parents).where("value IS NOT NULL").distinct()
    matched = values.join(keys, "value").groupBy(*column, "parent_table").agg(F.sum("rows").alias("matched_rows"))
    totals = values.groupBy(*column).agg(F.sum("rows").alias("child_rows"))
    found = matched.join(totals, column).withColumn("coverage", F.col("matched_rows") / F.col("child_rows"))
    return found.where(F.col("coverage") >= least_coverage).select(*column, "parent_table", "child_rows", "matched_rows", "coverage")
