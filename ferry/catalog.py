"""Table specs built from recorded source column descriptors.

A descriptor row gives one column of one source table: its name, ordinal
position, source type, declared length, precision, scale, nullability, identity
flag and position in the primary key. The descriptors are catalog metadata, a
few rows per column, so they are collected to the Spark driver once and turned
into plain Python specs that every job shares.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import types as ft

# The nine tables of the question-and-answer site, lookups first.
TABLES = (
    "vote_types",
    "post_types",
    "link_types",
    "users",
    "posts",
    "comments",
    "votes",
    "badges",
    "post_links",
)


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str = "id"


# Documented relationships between the tables (child column -> parent id).
FOREIGN_KEYS = (
    ForeignKey("badges", "user_id", "users"),
    ForeignKey("posts", "owner_user_id", "users"),
    ForeignKey("posts", "last_editor_user_id", "users"),
    ForeignKey("comments", "user_id", "users"),
    ForeignKey("votes", "user_id", "users"),
    ForeignKey("posts", "post_type_id", "post_types"),
    ForeignKey("comments", "post_id", "posts"),
    ForeignKey("votes", "post_id", "posts"),
    ForeignKey("post_links", "post_id", "posts"),
    ForeignKey("post_links", "related_post_id", "posts"),
    ForeignKey("votes", "vote_type_id", "vote_types"),
    ForeignKey("post_links", "link_type_id", "link_types"),
)

# Answers refer to their question; removing orphans follows this edge as well.
PARENT_POST = ForeignKey("posts", "parent_id", "posts")

#: Every column that holds keys of another table, whether or not a key constraint says so.
REFERENCES = FOREIGN_KEYS + (PARENT_POST, ForeignKey("posts", "accepted_answer_id", "posts"))


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and reserved words survive."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    """Column reference by exact name."""
    return F.col(quote(name))


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    ordinal: int
    data_type: str
    char_len: int | None = None
    num_prec: int | None = None
    num_scale: int | None = None
    declared_nullable: bool = True
    is_identity: bool = False
    pk_position: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return ft.spark_type(self.data_type, self.num_prec, self.num_scale)

    @property
    def type_name(self) -> str:
        return self.spark_type.simpleString()

    @property
    def is_text(self) -> bool:
        return ft.is_text(self.data_type)

    @property
    def nullable(self) -> bool:
        """Nullability in the target: text columns always accept NULL."""
        return ft.target_nullable(self.data_type, self.declared_nullable)

    @property
    def required(self) -> bool:
        """Declared NOT NULL and not relaxed by the text rule."""
        return not self.nullable

    @property
    def max_chars(self) -> int | None:
        """Declared character limit for bounded text, else None."""
        if self.data_type.lower() in ft.BOUNDED_TEXT_TYPES and self.char_len is not None and self.char_len > 0:
            return int(self.char_len)
        return None

    @property
    def declared(self) -> str:
        """Source type as written in a definition, such as ``nvarchar(40)``."""
        if self.data_type.lower() in ft.BOUNDED_TEXT_TYPES and self.char_len is not None:
            return f"{self.data_type}({'max' if self.char_len == -1 else self.char_len})"
        return self.data_type

    @property
    def metadata(self) -> dict:
        """Source description kept on the Spark field."""
        return {
            "source_type": self.data_type,
            "char_len": self.char_len,
            "num_prec": self.num_prec,
            "num_scale": self.num_scale,
            "is_identity": self.is_identity,
            "declared_nullable": self.declared_nullable,
        }

    def field(self) -> T.StructField:
        return T.StructField(self.name, self.spark_type, self.nullable, self.metadata)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def key_columns(self) -> list[str]:
        keyed = sorted((c for c in self.columns if c.pk_position is not None), key=lambda c: c.pk_position)
        return [c.name for c in keyed]

    @property
    def identity(self) -> str | None:
        for c in self.columns:
            if c.is_identity:
                return c.name
        return None

    @property
    def key(self) -> str:
        """Single ordering key used for ranges, chunks and counters."""
        return self.identity or (self.key_columns[0] if self.key_columns else self.columns[0].name)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no described column {name!r}")

    def schema(self) -> T.StructType:
        """Target schema: described columns in ordinal order, mapped types, text nullable."""
        return T.StructType([c.field() for c in self.columns])


def _int_or_none(v):
    return None if v is None else int(v)


def specs_from_rows(rows) -> dict[str, TableSpec]:
    """Build specs from descriptor rows (Row objects or dicts)."""
    grouped: dict[str, dict[str, ColumnSpec]] = {}
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        spec = ColumnSpec(
            name=d["column_name"],
            ordinal=int(d["ordinal_position"]),
            data_type=d["data_type"],
            char_len=_int_or_none(d.get("char_len")),
            num_prec=_int_or_none(d.get("num_prec")),
            num_scale=_int_or_none(d.get("num_scale")),
            declared_nullable=str(d.get("is_nullable", "YES")).upper() == "YES",
            is_identity=bool(d.get("is_identity") or 0),
            pk_position=_int_or_none(d.get("pk_position")),
        )
        # Repeated descriptor rows for the same column are copies; keep one.
        grouped.setdefault(d["table_name"], {})[spec.name] = spec
    out = {}
    for table, cols in grouped.items():
        ordered = tuple(sorted(cols.values(), key=lambda c: (c.ordinal, c.name)))
        fks = tuple(fk for fk in FOREIGN_KEYS if fk.child == table)
        out[table] = TableSpec(table, ordered, fks)
    return out


def load_specs(descriptors: DataFrame) -> dict[str, TableSpec]:
    """Collect descriptor rows (catalog metadata, one row per column) into specs."""
    wanted = [
        "table_name",
        "column_name",
        "ordinal_position",
        "data_type",
        "char_len",
        "num_prec",
        "num_scale",
        "is_nullable",
        "is_identity",
        "pk_position",
    ]
    present = [c for c in wanted if c in descriptors.columns]
    rows = descriptors.select(*present).distinct().collect()
    return specs_from_rows(rows)


def table_order(specs: dict[str, TableSpec]) -> list[str]:
    """Known tables in their usual order, then any others by name."""
    known = [t for t in TABLES if t in specs]
    return known + sorted(t for t in specs if t not in TABLES)
