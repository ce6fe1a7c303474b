"""A target database made of versioned Parquet tables with atomic publishing.

Layout under the target root, per table::

    <root>/<table>/_log/0000000001.json   one manifest per committed version
    <root>/<table>/seg-<id>/part-*.parquet data segments

A manifest lists the table's schema (the target definition, kept even when the
table is empty), the data segments that make up this version, each with an
optional slot name (a key range, for example), and the identity counter. Data
is always written to a new segment first; the version becomes visible only when
its manifest is created, which is one atomic file rename. A reader therefore
sees the old version or the new one, never a partial write, and a failed write
leaves the previous version untouched. Replacing a slot swaps one range's
segments without rewriting the others; appending adds a segment.

Commits assume one writer per table at a time (a lock serialises writers
inside one process). Across processes, two writers racing for the same version
are told apart only where creating the manifest file is atomic, as on HDFS.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ferry import fsutil
from ferry.catalog import col

LOG = "_log"
#: Slots whose names end like this hold marks of deleted keys. They are published with the
#: rows, in the same commit, but are no rows of the table.
DELETED = "-deleted"


class CommitConflict(RuntimeError):
    """Another writer committed the same version of a table first."""


@dataclass(frozen=True)
class Segment:
    path: str
    slot: str | None = None


class Target:
    """Tables of one target database under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Segments are written in parallel; reading the latest manifest and
        # committing the next one is serialised per target.
        self._lock = threading.RLock()

    # ----------------------------------------------------------------- reading
    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self, table: str) -> list[int]:
        names = fsutil.list_names(self.spark, f"{self._table_dir(table)}/{LOG}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, table: str) -> dict | None:
        """Latest committed manifest, or None if the table was never created or was dropped."""
        versions = self._versions(table)
        if not versions:
            return None
        m = json.loads(fsutil.read_text(self.spark, f"{self._table_dir(table)}/{LOG}/{versions[-1]:010d}.json"))
        m["version"] = versions[-1]
        return None if m.get("dropped") else m

    def exists(self, table: str) -> bool:
        return self.manifest(table) is not None

    def tables(self) -> list[str]:
        return [t for t in fsutil.list_names(self.spark, self.root) if not t.startswith(("_", ".")) and self.exists(t)]

    def schema(self, table: str) -> T.StructType | None:
        m = self.manifest(table)
        return None if m is None else T.StructType.fromJson(m["schema"])

    def segments(self, table: str) -> list[Segment]:
        m = self.manifest(table)
        return [] if m is None else [Segment(s["path"], s.get("slot")) for s in m["segments"]]

    def read(self, table: str) -> DataFrame:
        m = self.manifest(table)
        if m is None:
            raise ValueError(f"target table {table!r} does not exist in {self.root}")
        schema = T.StructType.fromJson(m["schema"])
        paths = [f"{self._table_dir(table)}/{s['path']}" for s in m["segments"] if not (s.get("slot") or "").endswith(DELETED)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_slot(self, table: str, slot: str) -> DataFrame:
        """The rows committed under one slot."""
        schema = self.schema(table)
        paths = [f"{self._table_dir(table)}/{s.path}" for s in self.segments(table) if s.slot == slot]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def identity_next(self, table: str) -> int | None:
        m = self.manifest(table)
        return None if m is None else m.get("identity_next")

    # ----------------------------------------------------------------- writing
    def _commit(self, table: str, schema: T.StructType, segments: list[Segment], identity_next, dropped=False, meta=None):
        versions = self._versions(table)
        nxt = (versions[-1] + 1) if versions else 1
        current = self.manifest(table) if versions else None
        carried = dict(current.get("meta") or {}) if current is not None and not dropped else {}
        carried.update(meta or {})
        body = {
            "schema": json.loads(schema.json()),
            "segments": [{"path": s.path, "slot": s.slot} for s in segments],
            "identity_next": identity_next,
            "dropped": dropped,
            "meta": carried,
        }
        fsutil.mkdirs(self.spark, f"{self._table_dir(table)}/{LOG}")
        if not fsutil.write_new(self.spark, f"{self._table_dir(table)}/{LOG}/{nxt:010d}.json", json.dumps(body)):
            raise CommitConflict(f"version {nxt} of {table} was committed by another writer")
        return nxt

    def write_segment(self, table: str, df: DataFrame, slot: str | None = None) -> Segment:
        """Write rows to a new, not yet visible segment; a failed write is removed."""
        name = f"seg-{uuid.uuid4().hex}"
        path = f"{self._table_dir(table)}/{name}"
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            fsutil.delete_own(self.spark, path)
            raise
        return Segment(name, slot)

    def _aligned(self, table: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        """Rows in the table's column order and types, matched by name."""
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows for {table} lack columns: {', '.join(missing)}")
        return df.select(*[col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])

    def commit_segment(self, table: str, seg: Segment, schema: T.StructType, identity_next=None, keep_other_slots: bool = False) -> int:
        """Publish an already written segment as the whole table (or as its slot)."""
        with self._lock:
            kept = [s for s in self.segments(table) if keep_other_slots and s.slot != seg.slot]
            return self._commit(table, schema, kept + [seg], identity_next)

    def add_segment(self, table: str, seg: Segment) -> int:
        """Publish an already written segment beside the table's other rows."""
        with self._lock:
            return self._commit(table, self.schema(table), self.segments(table) + [seg], self.identity_next(table))

    def read_segment(self, table: str, seg: Segment, schema: T.StructType) -> DataFrame:
        """Read a written segment before it is published, for checks."""
        return self.spark.read.schema(schema).parquet(f"{self._table_dir(table)}/{seg.path}")

    def discard_segment(self, table: str, seg: Segment) -> None:
        """Remove a segment written in this run that will not be published."""
        fsutil.delete_own(self.spark, f"{self._table_dir(table)}/{seg.path}")

    def aligned(self, table: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        return self._aligned(table, df, schema)

    def create(self, table: str, schema: T.StructType, keep_identity: bool = False) -> int:
        """Create or redefine an empty table."""
        with self._lock:
            ident = self.identity_next(table) if keep_identity else None
            return self._commit(table, schema, [], ident)

    def replace(self, table: str, df: DataFrame, schema: T.StructType | None = None, identity_next=None) -> int:
        """Publish ``df`` as the table's whole content in one step.

        With no ``schema`` the existing definition is kept (or ``df``'s own when
        the table is new); rows are matched to it by column name.
        """
        current = self.schema(table)
        schema = schema or current or df.schema
        seg = self.write_segment(table, self._aligned(table, df, schema))
        with self._lock:
            if identity_next is None and current is not None:
                identity_next = self.identity_next(table)
            return self._commit(table, schema, [seg], identity_next)

    def append(self, table: str, df: DataFrame) -> int:
        """Add rows to an existing table by column name, in one commit."""
        m = self.manifest(table)
        if m is None:
            raise ValueError(f"target table {table!r} does not exist")
        schema = T.StructType.fromJson(m["schema"])
        seg = self.write_segment(table, self._aligned(table, df, schema))
        with self._lock:
            m = self.manifest(table)
            return self._commit(table, schema, self.segments(table) + [seg], m.get("identity_next"))

    def replace_slot(self, table: str, slot: str, df: DataFrame) -> int:
        """Replace only the rows committed under ``slot``; other slots stay as they are."""
        m = self.manifest(table)
        if m is None:
            raise ValueError(f"target table {table!r} does not exist")
        schema = T.StructType.fromJson(m["schema"])
        seg = self.write_segment(table, self._aligned(table, df, schema), slot)
        with self._lock:
            m = self.manifest(table)
            kept = [s for s in self.segments(table) if s.slot != slot]
            return self._commit(table, schema, kept + [seg], m.get("identity_next"))

    def start_feed(self, table: str, feed: str, run: str) -> None:
        """Begin or resume the run of a feed; a new run replaces what the feed's last run wrote.

        A feed's slots are named ``<feed>/...``; slots of other feeds stay.
        """
        with self._lock:
            m = self.manifest(table)
            if (m.get("meta") or {}).get(feed) != run:
                kept = [s for s in self.segments(table) if not (s.slot or "").startswith(f"{feed}/")]
                self._commit(table, T.StructType.fromJson(m["schema"]), kept, m.get("identity_next"), meta={feed: run})

    def replace_partitioned_slots(
        self,
        table: str,
        df: DataFrame,
        slot_col: str,
        schema: T.StructType | None = None,
        drop_others: bool = False,
        gone: set[str] = frozenset(),
        meta: dict | None = None,
    ) -> int:
        """Write rows split by ``slot_col`` and replace exactly those slots in one commit.

        Slots the rows do not touch keep their segments, unless they are ``gone`` or ``drop_others`` is set.
        Each value of ``slot_col`` becomes the slot ``<slot_col>=<value>``. ``meta`` holds table
        properties to record in the same commit.
        """
        schema = schema or self.schema(table) or T.StructType([f for f in df.schema.fields if f.name != slot_col])
        name = f"seg-{uuid.uuid4().hex}"
        path = f"{self._table_dir(table)}/{name}"
        if slot_col not in df.columns:
            raise ValueError(f"rows lack the slot column {slot_col}")
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"rows for {table} lack columns: {', '.join(missing)}")
        rows = df.select(
            *[col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields], col(slot_col)
        )
        try:
            rows.write.mode("errorifexists").partitionBy(slot_col).parquet(path)
        except Exception:
            fsutil.delete_own(self.spark, path)
            raise
        written = [n for n in fsutil.list_names(self.spark, path) if n.startswith(f"{slot_col}=")]
        new = [Segment(f"{name}/{n}", n) for n in written]
        touched = {seg.slot for seg in new} | gone
        with self._lock:
            m = self.manifest(table)
            kept = [s for s in self.segments(table) if s.slot not in touched] if m is not None and not drop_others else []
            ident = m.get("identity_next") if m is not None else None
            return self._commit(table, schema, kept + new, ident, meta=meta)

    def compact(self, table: str) -> int | None:
        """Join the segments of each slot, so later reads list fewer files; rows added meanwhile stay.

        All batches of a feed become one, except the latest, which a stream may send again after a
        stop. So a feed that starts over still finds the rows that it has to replace.
        """
        parts: dict[str | None, list[Segment]] = {}
        latest: dict[str, tuple[int, str]] = {}
        for seg in self.segments(table):
            feed, _, batch = (seg.slot or "").rpartition("/batch=")
            if feed:
                latest[feed] = max(latest.get(feed, (-1, "")), (int(batch), seg.slot))
        for seg in self.segments(table):
            feed = (seg.slot or "").rpartition("/")[0]
            earlier = feed in latest and seg.slot != latest[feed][1]
            parts.setdefault(f"{feed}/earlier" if earlier else seg.slot, []).append(seg)
        schema = self.schema(table)
        joined, old = [], set()
        for slot, segments in parts.items():
            if len(segments) > 1:
                paths = [f"{self._table_dir(table)}/{seg.path}" for seg in segments]
                joined.append(self.write_segment(table, self.spark.read.schema(schema).parquet(*paths), slot))
                old |= {seg.path for seg in segments}
        if not joined:
            return None
        with self._lock:
            held = self.segments(table)
            if not old <= {seg.path for seg in held}:
                raise CommitConflict(f"{table} was rewritten while it was compacted")
            return self._commit(table, schema, [seg for seg in held if seg.path not in old] + joined, self.identity_next(table))

    def evolve(self, table: str, schema: T.StructType) -> int:
        """Change the definition without touching data: added columns read as NULL."""
        m = self.manifest(table)
        if m is None:
            raise ValueError(f"target table {table!r} does not exist")
        with self._lock:
            return self._commit(table, schema, self.segments(table), self.manifest(table).get("identity_next"))

    def set_identity(self, table: str, next_id: int) -> int:
        """Record the next key the table's identity counter hands out."""
        m = self.manifest(table)
        if m is None:
            raise ValueError(f"target table {table!r} does not exist")
        with self._lock:
            m = self.manifest(table)
            return self._commit(table, T.StructType.fromJson(m["schema"]), self.segments(table), int(next_id))

    def meta(self, table: str) -> dict:
        m = self.manifest(table)
        return dict(m.get("meta") or {}) if m is not None else {}

    def set_meta(self, table: str, **values) -> int:
        """Record table properties (such as a bucket count) with the next version."""
        with self._lock:
            m = self.manifest(table)
            if m is None:
                raise ValueError(f"target table {table!r} does not exist")
            return self._commit(table, T.StructType.fromJson(m["schema"]), self.segments(table), m.get("identity_next"), meta=values)

    def drop(self, table: str) -> None:
        """Remove the table from the target (its definition and rows)."""
        with self._lock:
            if self.exists(table):
                self._commit(table, T.StructType([]), [], None, dropped=True)
