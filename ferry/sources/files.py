"""Source tables stored as one Parquet file (or folder) per table.

Reads always name their columns explicitly: the described columns of a table,
in ordinal order, under the types the file stores them with. Undescribed
columns are not read at all, so Parquet column pruning skips their bytes, and
a described column missing from the file fails before any row is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import TableSpec, load_specs

DESCRIPTORS = "source_columns"


class ParquetSource:
    """A folder holding ``<table>.parquet`` for every source table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self._specs: dict[str, TableSpec] | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def exists(self, table: str) -> bool:
        return fsutil.exists(self.spark, self.path(table))

    def file_schema(self, table: str) -> T.StructType:
        """Schema stored in the file's footer."""
        if table not in self._schemas:
            self._schemas[table] = self.spark.read.parquet(self.path(table)).schema
        return self._schemas[table]

    def read(self, table: str) -> DataFrame:
        """Every column of the file, as stored."""
        return self.spark.read.schema(self.file_schema(table)).parquet(self.path(table))

    def specs(self) -> dict[str, TableSpec]:
        """Table specs from the descriptor table, read once per source."""
        if self._specs is None:
            self._specs = load_specs(self.read(DESCRIPTORS))
        return self._specs

    def read_schema(self, spec: TableSpec, extra: str = "drop") -> T.StructType:
        """Explicit read schema: described columns in ordinal order, file types.

        ``extra='keep'`` adds undescribed file columns after them, in file order.
        """
        stored = {f.name: f for f in self.file_schema(spec.name).fields}
        missing = [c for c in spec.column_names if c not in stored]
        if missing:
            raise ValueError(f"{spec.name} lacks described columns: {', '.join(missing)}")
        fields = [stored[c] for c in spec.column_names]
        if extra == "keep":
            described = set(spec.column_names)
            fields += [f for f in self.file_schema(spec.name).fields if f.name not in described]
        return T.StructType(fields)

    def scan(self, spec: TableSpec, extra: str = "drop") -> DataFrame:
        """Read a table by its descriptor column list with an explicit schema."""
        schema = self.read_schema(spec, extra)
        return self.spark.read.schema(schema).parquet(self.path(spec.name))
