"""Working tables in the shared folder that the session names.

Long jobs cut their lineage by writing a step's rows and reading them back, so a
lost executor costs a task, not the job. A table that no later step reads is
removed by the object that wrote it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry import fsutil


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused_name(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


class WorkTables:
    """Parquet tables of one run, under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fsutil.fresh_dir(spark, label)
        self._next = 0

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return the table as read back."""
        self._next += 1
        path = f"{self.root}/{self._next}"
        # Nothing reads a step's shuffle files once its table is written.
        before = self.spark.conf.get(_CLEANUP, None)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            rows.write.option("compression", "zstd").parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(_CLEANUP)
            else:
                self.spark.conf.set(_CLEANUP, before)
        table = self.spark.read.schema(rows.schema).parquet(path)
        table._work_path = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote and that nothing reads any more."""
        for table in tables:
            path = table._work_path
            if path.startswith(self.root + "/"):
                fsutil.delete_own(self.spark, path)
