"""Removing repeated rows and keeping the latest version of a keyed row.

Both are single aggregations: exact duplicates collapse in a group-by over all
columns, and the latest version per key is the maximum of one ordering struct
per key. Each is computed partially on the map side, so a key repeated on a
third of all rows still leaves one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.catalog import col


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULL equals NULL); rows that differ anywhere are all kept."""
    return df.dropDuplicates()


# Version order of a post: latest activity, then latest edit (NULL lowest),
# then higher score, then the greater body in code-point order.
POST_VERSION_ORDER = ("last_activity_date", "last_edit_date", "score", "body")


def latest_per_key(df: DataFrame, key: str = "id", order: tuple[str, ...] = POST_VERSION_ORDER, priority: str | None = None, within: str | None = None) -> DataFrame:
    """One row per key: the greatest by ``order``, then ``priority``, then all columns.

    Struct comparison puts NULL below every value, which gives "NULL lowest".
    Comparing the remaining columns last makes the choice deterministic among
    rows tied on ``order``; such rows are equal in every compared column. The
    ``priority`` column only breaks ties and is not returned. ``within`` names a
    column that follows from the key; rows already dealt by it stay where they are.
    """
    cols = [c for c in df.columns if c not in (priority, within)]
    rest = [c for c in cols if c not in order]
    parts = [col(c).alias(f"o{i}") for i, c in enumerate(order)]
    if priority is not None:
        parts.append(col(priority).alias("_priority"))
    parts += [col(c).alias(f"r{i}") for i, c in enumerate(rest)]
    groups = [col(key).alias("_key"), *([col(within)] if within else [])]
    best = df.groupBy(*groups).agg(F.max(F.struct(*parts)).alias("_best"))
    out = []
    for c in cols:
        if c in order:
            out.append(F.col("_best").getField(f"o{order.index(c)}").alias(c))
        else:
            out.append(F.col("_best").getField(f"r{rest.index(c)}").alias(c))
    return best.select(*out, *([col(within)] if within else []))


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = "id", order: tuple[str, ...] = POST_VERSION_ORDER, within: str | None = None) -> DataFrame:
    """Upsert by key: the latest version among current and incoming rows wins.

    An incoming row wins an exact tie with the current row, so replaying the
    same batch changes nothing, and a stale incoming row never replaces a newer one.
    With ``within``, a column of both, all rows are dealt by it, and the result stays so.
    """
    cols = current.columns
    both = current.select(*[col(c) for c in cols], F.lit(0).alias("_incoming")).unionByName(
        incoming.select(*[col(c) for c in cols], F.lit(1).alias("_incoming"))
    )
    if within:
        both = both.repartition(within)
    return latest_per_key(both, key, order, priority="_incoming", within=within)
