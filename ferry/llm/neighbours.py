"""Pairs of rows that lie close together in a global sort order.

Rows are range-partitioned and sorted by a binary key, so even a key that a third of all
rows share is spread over many tasks. Each row meets the few rows before it. Rows at the
ends of partitions meet across the border in one more small step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.hashing import byte_rows
from ferry.llm.storage import WorkTables

#: What ``neighbour_pairs`` reads.
ROWS = "id long, key binary, sketch binary, grp long"
_MET = "a long, b long, key binary, sketch binary, grp long"


#: Which of two equally long lists of sketches belong to pairs worth a look, and how unlike the sides are.
Compare = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def neighbour_pairs(rows: DataFrame, work: WorkTables, reach: int, depth: int, compare: Compare, few: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a < b`` of ids whose keys share ``depth`` words and lie within ``reach`` rows.

    ``rows`` has ``id`` and ``grp`` (long), ``key`` (4-byte words, equally long) and ``sketch``
    (bytes, equally long). Rows of one ``grp`` are joined already and do not meet. ``compare``
    judges the sketches of the others; the pairs' column ``unlike`` comes from it. In each order
    a row keeps the ``few`` most alike of the rows before it.

    The second table has the ids to search again: those with more good partners than ``few``, and
    those in places that may be crowded, where rows beyond ``reach`` share the ``depth`` words too
    and were not looked at.
    """

    names = ["a", "b", "key", "sketch", "grp"]
    empty = np.iinfo(np.int64).max

    def meet(batches: Iterator[pa.RecordBatch], borders: bool = True) -> Iterator[pa.RecordBatch]:
        last: pa.Table | None = None
        sent = None
        for batch in batches:
            if not batch.num_rows:
                continue
            fresh = pa.Table.from_batches([batch])
            table = pa.concat_tables([last, fresh]) if last is not None else fresh
            old = table.num_rows - fresh.num_rows
            table = table.combine_chunks()
            ids = table["id"].to_numpy()
            groups = table["grp"].to_numpy()
            keys, sketches = byte_rows(table["key"]).view(np.uint32), byte_rows(table["sketch"])
            # Rows between the starts of their place and of the next one share the first words.
            place = np.cumsum(np.append(True, (keys[1:, :depth] != keys[:-1, :depth]).any(axis=1)))
            # Each row's partners, as how unlike they are times 65,536 plus how far back they lie.
            best = np.full((len(ids), few), empty)
            more = np.zeros(len(ids), bool)
            for back in range(1, min(reach, len(ids) - 1) + 1):
                here = np.arange(max(old, back), len(ids))
                here = here[(place[here] == place[here - back]) & (groups[here] != groups[here - back])]
                good, unlike = compare(sketches[here], sketches[here - back])
                here, score = here[good], (unlike[good] << 16) + back
                worst = best[here].argmax(axis=1)
                held = best[here, worst]
                best[here, worst] = np.minimum(held, score)
                left = np.maximum(held, score)
                here, left = here[left < empty], left[left < empty]
                more[here] = more[here - (left & 65535)] = True
            here, slot = np.nonzero(best < empty)
            if len(here):
                score = best[here, slot]
                x, y = ids[here], ids[here - (score & 65535)]
                yield pairs(np.minimum(x, y), np.maximum(x, y), score >> 16)
            far = np.arange(max(old, reach), len(ids))
            far = far[place[far] == place[far - reach]]
            crowded = np.zeros(len(ids), bool)
            crowded[far] = crowded[far - reach] = True
            if sent is None:
                sent = int((place[:reach] == place[0]).sum()) if borders else 0
                crowded[:sent] = more[:sent] = False
                yield border(table.slice(0, sent))
            else:
                sent = 0
            again = np.flatnonzero(crowded | more)
            if len(again):
                yield pairs(ids[again], ids[again], np.zeros(len(again), np.int64))
            # What shares the last row's place, but for rows that went out as the first ones.
            start = max(0, table.num_rows - reach)
            edge = max(start, sent, int(np.searchsorted(place, place[-1])))
            last = table.slice(start)
        if last is not None and borders:
            yield border(table.slice(edge))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return meet(batches, borders=False)

    def pairs(a: np.ndarray, b: np.ndarray, unlike: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none, pa.array(unlike)], names)

    def border(rows: pa.Table) -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in rows.columns], rows.column_names)
        return pa.RecordBatch.from_arrays(
            [rows.column("id"), pa.nulls(rows.num_rows, pa.int64()), rows.column("key"), rows.column("sketch"), rows.column("grp")], names
        )

    rows = rows.select("id", "key", "sketch", "grp")
    met = work.write(rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(meet, _MET))
    # A few rows for each partition of the sort, however long the table is. Places stay whole.
    borders = met.where("b IS NULL").select(F.col("a").alias("id"), "key", "sketch", "grp")
    placed = borders.repartition(F.substring("key", 1, 4 * depth)).sortWithinPartitions("key", "id")
    both = met.select("a", F.coalesce("b", "a").alias("b"), F.when(F.col("b").isNotNull(), F.col("grp")).alias("unlike"))
    both = both.union(placed.mapInArrow(across, _MET).select("a", "b", "grp"))
    found = work.write(both.groupBy("a", "b").agg(F.max("unlike").alias("unlike")))
    work.drop(met)
    return found.where("a < b"), found.where("a = b").select("a")


def band_pairs(rows: DataFrame, work: WorkTables, reach: int) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a < b`` of ids with an equal key that lie within ``reach`` rows in the order.

    ``rows`` has ``key`` and ``id``, both long. Most keys occur once and fall out at the first look.
    The second table has the ids whose key has rows beyond ``reach``, which were not looked at.
    """

    def batch(a: np.ndarray, b: np.ndarray | None, key: np.ndarray | None) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a), none if b is None else pa.array(b), none if key is None else pa.array(key)], ["a", "b", "key"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ids = np.zeros(0, np.int64)
        begun = False
        for some in batches:
            old = len(keys)
            keys = np.concatenate([keys, some.column("key").to_numpy()])
            ids = np.concatenate([ids, some.column("id").to_numpy()])
            if not begun and len(keys):
                yield batch(ids[:reach], None, keys[:reach])
                begun = True
            here = np.arange(old, len(keys))
            for back in range(1, reach + 1):
                here = here[here >= back]
                here = here[keys[here] == keys[here - back]]
                if not len(here):
                    break
                x, y = ids[here], ids[here - back]
                apart = x != y
                yield batch(np.minimum(x, y)[apart], np.maximum(x, y)[apart], None)
            far = np.arange(max(old, reach), len(keys))
            far = far[keys[far] == keys[far - reach]]
            if len(far):
                crowd = np.unique(np.concatenate([ids[far], ids[far - reach]]))
                yield batch(crowd, crowd, None)
            keys, ids = keys[-reach:], ids[-reach:]
        yield batch(ids, None, keys)

    kind = "a long, b long, key long"
    met = work.write(rows.select("key", "id").repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(meet, kind))
    # A few rows for each partition of the sort, however long the table is.
    borders = met.where("b IS NULL").select("key", F.col("a").alias("id")).distinct()
    across = borders.repartition(1).sortWithinPartitions("key", "id").mapInArrow(meet, kind)
    found = met.union(across).where("b IS NOT NULL").select("a", "b")
    return found.where("a < b").distinct(), found.where("a = b").select("a").distinct()
