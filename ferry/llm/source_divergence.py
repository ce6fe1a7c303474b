"""How the vocabularies of sources differ, within each language.

The counts of terms by source form a sparse matrix for each language. Its columns are dealt
into blocks, its rows into bands, and every part is held as a quadtree: a square is stored only
if it has a count in it. Two sources are compared by walking their trees together, so squares
that are empty on both sides are never visited. Every term in them adds the same difference,
which is priced by its number alone.

Shares are whole numbers of a billion, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.storage import WorkTables

#: A-Z become lower case; other ASCII characters than letters separate terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
PRIOR = 5


def _count_terms(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and the documents that hold it."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def emit() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = [term.decode() for term in n]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.string()),
                 pa.array(n.values(), pa.int64()), pa.array([docs[term] for term in n], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(2)), batch.column(2).cast(pa.binary()).to_pylist()):
            terms = text.translate(_TERM_BYTES).split()
            n, docs = counts[lang, source]
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) > most:
            yield from emit()
    yield from emit()


class Quadtree:
    """Rows of a sparse matrix as the squares of each size that hold a value."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, levels: int):
        codes = rows << 32 | columns
        order = np.argsort(codes)
        self.values = values[order]
        self.squares = [codes[order]]
        for level in range(1, levels + 1):
            self.squares.append(np.unique((rows >> level) << 32 | columns >> level))

    def find(self, level: int, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether squares hold a value, and where they are stored."""
        wanted, held = rows << 32 | columns, self.squares[level]
        if not len(held):
            return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
        return held[at] == wanted, at


def walk_together(a: Quadtree, b: Quadtree, zeros_a: np.ndarray, zeros_b: np.ndarray, most: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """Compare all rows of ``a`` with all rows of ``b`` over the columns where either holds a value.

    Returns matrices of the summed absolute differences and of the number of such columns;
    ``zeros_a`` and ``zeros_b`` stand for missing values. If both are one tree, only pairs with a
    smaller first row are compared.
    """
    apart = np.zeros((len(zeros_a), len(zeros_b)), dtype=np.int64)
    met = np.zeros_like(apart)
    top = np.zeros(1, np.int64)
    left = [(len(a.squares) - 1, top, top, top)]
    while left:
        level, x, y, column = left.pop()
        in_a, at_a = a.find(level, x, column)
        in_b, at_b = b.find(level, y, column)
        some = in_a | in_b
        if a is b:
            some &= x <= y if level else x < y
        if not level:
            values = [np.where(held, tree.values[at] if len(tree.values) else 0, zeros[rows]) for tree, held, at, zeros, rows in ((a, in_a, at_a, zeros_a, x), (b, in_b, at_b, zeros_b, y))]
            np.add.at(apart, (x[some], y[some]), np.abs(values[0] - values[1])[some])
            np.add.at(met, (x[some], y[some]), 1)
            continue
        x, y, column = (2 * part[some] for part in (x, y, column))
        down = [np.concatenate(part) for part in zip(*((x + i, y + j, column + k) for i in (0, 1) for j in (0, 1) for k in (0, 1)))]
        inside = (down[0] << (level - 1) < len(zeros_a)) & (down[1] << (level - 1) < len(zeros_b))
        x, y, column = (part[inside] for part in down)
        left += [(level - 1, x[i : i + most], y[i : i + most], column[i : i + most]) for i in range(0, len(x), most)]
    return apart, met


def _comparison(band: int):
    """Compares the sources of two bands over one block of terms.

    Rows without a term give a source's share of an absent term.
    """

    def compare(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        lang, _, *bands = (part.as_py() for part in key)
        source, term, share = (cells[name].to_numpy() for name in ("number", "column", "share"))
        held = term >= 0
        # Frequent terms first, so that empty squares grow large.
        terms, column, times = np.unique(term[held], return_inverse=True, return_counts=True)
        place = np.empty(len(terms), dtype=np.int64)
        place[np.argsort(-times, kind="stable")] = np.arange(len(terms))
        levels = int(max(len(terms), band) - 1).bit_length()
        sides = []
        for own_band in dict.fromkeys(bands):
            own = source // band == own_band
            absent = own & ~held
            order = np.argsort(source[absent])
            sources, zeros = source[absent][order], share[absent][order]
            tree = Quadtree(np.searchsorted(sources, source[held & own]), place[column[own[held]]], share[held & own], levels)
            sides.append((tree, zeros, sources))
        (a, zeros_a, first), (b, zeros_b, second) = sides[0], sides[-1]
        apart, met = walk_together(a, b, zeros_a, zeros_b)
        x, y = np.triu_indices(len(first), 1) if a is b else (part.ravel() for part in np.indices(apart.shape))
        return pa.table({"lang": pa.array([lang] * len(x), pa.string()), "a": first[x].astype(np.int64), "b": second[y].astype(np.int64), "apart": apart[x, y], "met": met[x, y]})

    return compare


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths; decimals keep large counts exact."""
    above = (count + PRIOR).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", above, (total + PRIOR * terms).cast("decimal(20,0)"))


def compare_sources(
    documents: DataFrame, least_documents: int = 30, top_terms: int = 50, lang_column: str = "lang", source_column: str = "source", text_column: str = "text",
    block: int = 4096, band: int = 256,
) -> DataFrame:
    """What sets each source apart from its language's other sources, and by which terms.

    Terms are runs of letters (all characters beyond ASCII are letters), with A-Z lower-cased. A
    language keeps those found in at least ``least_documents`` of its documents. A term's share
    in a source or language is ``1 + floor(10**9 * (count + 5) / (total + 5 * terms))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, highest value first
    and equal ones by item. Part ``pair`` has a row for each other source, with the differences
    of all shares summed up. Part ``term`` has the ``top_terms`` terms whose share is furthest
    above the language's.

    A NULL text, language or source counts as empty text, and ``''`` is a language or source of
    its own. A source without terms is compared too; in a language without kept terms all values
    are 0. Repeated rows count as often as they occur. Other columns are ignored, and an empty
    table gives an empty result.

    A task holds about ``block`` terms of two bands of ``band`` sources.
    """
    work = WorkTables(documents.sparkSession, "divergence")
    blank = F.lit("")
    rows = documents.select(*(F.coalesce(documents[c], blank).alias(n) for c, n in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    # Dealt by language and term, so that the counts and the choice of terms share one shuffle.
    dealt = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    counts = dealt.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    counts = counts.withColumn("column", F.monotonically_increasing_id()).select(
        "lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"), F.min("column").over(of_term).alias("column"),
    )
    kept = work.write(counts.where(F.col("docs") >= least_documents).drop("docs"))

    # One row for each source of a language; the result has one for each two of them.
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("column").alias("terms"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0)
    groups = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    groups = groups.select("*", absent.alias("absent"), F.count("*").over(Window.partitionBy("lang")).alias("sources"))
    groups = work.write(groups)

    cells = kept.join(groups, ["lang", "source"])
    cells = cells.withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    above = cells.select("lang", "source", "term", (F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source")
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", F.row_number().over(order.orderBy(F.desc("value"), "term")).alias("rank"))
    terms = terms.where(F.col("rank") <= top_terms)

    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / block))
    matrix = cells.select("lang", "number", "sources", "column", "share", F.pmod(F.xxhash64("column"), blocks).alias("block"))
    missing = groups.select("lang", "number", "sources", F.lit(-1).cast("long").alias("column"), F.col("absent").alias("share"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / band).cast("int"))).alias("other")
    banded = matrix.union(missing).select("lang", "block", "number", "column", "share", F.floor(F.col("number") / band).cast("int").alias("band"), other)
    banded = banded.select("lang", "block", F.least("band", "other").alias("band_a"), F.greatest("band", "other").alias("band_b"), "number", "column", "share")
    compared = banded.groupBy("lang", "block", "band_a", "band_b").applyInArrow(_comparison(band), "lang string, a long, b long, apart long, met long")
    sums = compared.groupBy("lang", "a", "b").agg(F.sum("apart").alias("apart"), F.sum("met").alias("met"))
    a, b = (groups.select("lang", F.col("number").cast("long").alias(x), F.col("source").alias(f"source_{x}"), F.col("absent").alias(f"absent_{x}"), *more) for x, more in (("a", ["terms"]), ("b", [])))
    pairs = sums.join(a, ["lang", "a"]).join(b, ["lang", "b"])
    value = F.col("apart") + (F.col("terms") - F.col("met")) * F.abs(F.col("absent_a") - F.col("absent_b"))
    pairs = pairs.select("lang", value.alias("value"), F.expr("inline(array(struct(source_a AS source, source_b AS item), struct(source_b AS source, source_a AS item)))"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order.orderBy(F.desc("value"), "item")).alias("rank"))
    return pairs.union(terms)
