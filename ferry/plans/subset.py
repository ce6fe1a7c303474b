"""Cuts a small database out of a large one without breaking a reference.

The chosen posts pull in the posts that they refer to, round by round. Each round follows
only the posts added in the last one and is checkpointed, so its cost is that of the new
posts and a lost executor repeats one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fsutil
from ferry.operators.counts import row_counts
from ferry.parallel import run_parallel
from ferry.sinks.target import Target

POST_REFERENCES = ("parent_id", "accepted_answer_id")
USER_REFERENCES = {"posts": ("owner_user_id", "last_editor_user_id"), "comments": ("user_id",), "votes": ("user_id",)}


def _ids(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The distinct values of some reference columns, as ``id``."""
    return rows.select(F.explode(F.array(*columns)).alias("id")).where("id IS NOT NULL").distinct()


def _closed_posts(posts: DataFrame, chosen: Column) -> DataFrame:
    """The ids of the chosen posts and of all posts they lead to."""
    narrow = posts.select("id", *POST_REFERENCES).where("id IS NOT NULL")
    kept = new = narrow.where(chosen).select("id").distinct().checkpoint()
    while not new.isEmpty():
        referred = _ids(narrow.join(new, "id", "left_semi"), POST_REFERENCES)
        new = referred.join(narrow, "id", "left_semi").join(kept, "id", "left_anti").checkpoint()
        kept = kept.union(new)
    return kept


def extract_subset(spark: SparkSession, tables: dict[str, DataFrame], target: Target, chosen: Column) -> DataFrame:
    """Write the chosen posts with all that belongs to them and all they refer to.

    Comments and votes follow their post, links stay when both posts do, users when a kept
    row names them, and badges follow their user. Other tables are kept whole. Returns the
    rows of every table at the source and in the subset, repeats counted.
    """
    fsutil.checkpoint_root(spark)
    posts = _closed_posts(tables["posts"], chosen)
    kept = dict(tables)
    kept["posts"] = tables["posts"].join(posts, "id", "left_semi")
    of_post = posts.withColumnRenamed("id", "post_id")
    for name in ("comments", "votes"):
        kept[name] = tables[name].join(of_post, "post_id", "left_semi")
    kept["post_links"] = tables["post_links"].join(of_post, "post_id", "left_semi").join(posts.withColumnRenamed("id", "related_post_id"), "related_post_id", "left_semi")
    users = reduce(DataFrame.union, [_ids(kept[name], columns) for name, columns in USER_REFERENCES.items()]).distinct()
    users = users.join(tables["users"], "id", "left_semi").checkpoint()
    kept["users"] = tables["users"].join(users, "id", "left_semi")
    kept["badges"] = tables["badges"].join(users.withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    run_parallel(lambda name: target.replace(name, kept[name].select(tables[name].columns)), list(tables))
    written = row_counts(spark, {name: target.read(name) for name in tables}).withColumnRenamed("row_count", "subset_rows")
    return row_counts(spark, tables).withColumnRenamed("row_count", "source_rows").join(written, "table_name")
