"""Quality rules: fixed base rules, then robust multivariate outliers.

Each text becomes a short vector of transformed statistics. For every language and
source, the minimum-covariance-determinant estimate finds the centre and scatter of the
``support`` share of texts that lie closest together, so junk cannot widen the limits
that are to catch it. Texts too far from the centre by Mahalanobis distance are rejected.

One concentration step is one aggregation: distances fall into fine bins, each bin keeps
counts, sums and products, and the bins nearest the centre make the next estimate. No
group is sorted or gathered, however many texts it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.storage import WorkTables

#: Transformed statistics, each with the least standard deviation it is taken to have.
#: Rates are smoothed by a few pseudo-words, so short texts do not scatter more than long ones.
FEATURES = {"word_length": 0.08, "symbol_rate": 0.6, "duplicate_line_rate": 0.16, "repeat_rate": 0.08}
BINS_PER_DOUBLING = 16

SYMBOLS = "#*$%&|<>"
_N = len(FEATURES)
_X = [f"x{i}" for i in range(_N)]
_PAIRS = list(combinations_with_replacement(range(_N), 2))
_CENTRE = [f"m{i}" for i in range(_N)]
_INVERSE = [f"v{i}_{j}" for i, j in _PAIRS]
_STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 5-word windows, lines."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for window in windows:
            (twice if window in seen else seen).add(window)
        covered = 0
        for i, window in enumerate(windows):
            if window in twice:
                repeated += i + 5 - max(covered, i)
                covered = i + 5
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated, len(lines),
    )


def _vector(n_words: int, chars: int, symbols: int, dup_lines: int, repeated: int, lines: int) -> tuple[float, ...]:
    return (
        float(np.log((chars + 300) / (n_words + 50))), float(np.log1p(1000 * symbols / (chars + 300))),
        dup_lines / (lines + 2), repeated / (n_words + 50),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text.as_py()) for text in batch.column("text")]
        counts = list(zip(*rows)) or [()] * 6
        vectors = list(zip(*(_vector(*row) for row in rows))) or [()] * _N
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("grp"), *(pa.array(c, pa.int64()) for c in counts[:5]), *(pa.array(x, pa.float64()) for x in vectors)],
            ["id", "grp", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *_X],
        )


def _chi2_quantile(share: float) -> float:
    """Wilson and Hilferty's approximation for as many degrees of freedom as features."""
    spread = 2 / (9 * _N)
    return _N * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def _solved(group: str, centre: np.ndarray, scatter: np.ndarray) -> pd.DataFrame:
    # In units of the least deviations, no direction scatters by less than 1, however many rows there are.
    units = np.outer(*[list(FEATURES.values())] * 2)
    spread, axes = np.linalg.eigh(scatter / units)
    scatter = (axes * np.maximum(spread, 1)) @ axes.T * units
    inverse = np.linalg.inv(scatter)
    weights = [inverse[i, j] * (1 if i == j else 2) for i, j in _PAIRS]
    return pd.DataFrame([[group, *centre, *weights, float(np.linalg.slogdet(scatter)[1])]], columns=["grp", *_CENTRE, *_INVERSE, "log_det"])


def _concentrate(support: float):
    def step(bins: pd.DataFrame) -> pd.DataFrame:
        """The next estimate of one group from its bins, the nearest first."""
        bins = bins.sort_values("bin")
        upto = np.cumsum(bins["n"].to_numpy())
        near = int(np.searchsorted(upto, support * upto[-1])) + 1
        inside, rows = bins.iloc[:near], float(upto[min(near, len(upto)) - 1])
        centre = inside[[f"s{i}" for i in range(_N)]].sum().to_numpy() / rows
        scatter = np.zeros((_N, _N))
        for i, j in _PAIRS:
            scatter[i, j] = scatter[j, i] = inside[f"p{i}_{j}"].sum() / rows - centre[i] * centre[j]
        # The nearest rows scatter less than all rows would; a normal cloud tells by how much.
        share = min(rows / upto[-1], 0.999)
        return _solved(bins["grp"].iloc[0], centre, scatter * _chi2_quantile(share) / _N / share)

    return step


def _start(quartiles: pd.DataFrame) -> pd.DataFrame:
    row = quartiles.iloc[0]
    low, middle, high = (np.array([row[f"q{i}_{k}"] for i in range(_N)]) for k in (1, 2, 3))
    return _solved(row["grp"], middle, np.diag(np.square((high - low) / 1.349)))


def _distance() -> Column:
    """Squared Mahalanobis distance to the centre of the row's group."""
    gap = [F.col(x) - F.col(m) for x, m in zip(_X, _CENTRE)]
    return sum((F.col(v) * gap[i] * gap[j] for v, (i, j) in zip(_INVERSE, _PAIRS)), F.lit(0.0))


def reject_outliers(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_columns: tuple[str, ...] = ("lang", "source"),
    support: float = 0.75, tail: float = 1e-9, steps: int = 6,
) -> DataFrame:
    """Statistics of every whole text, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than 10 words, or with more than 20% of their
    words in repeated 5-word windows. Estimates use the texts that pass the base rules.
    ``tail`` is the share of a normal group that the distance limit would reject.

    A NULL text has no words and fails. NULL group values form groups of their own.
    Repeated rows each count, NULL ids are kept, other columns are ignored, and an empty
    table gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "outliers")
    rows = documents.select(
        documents[id_column].alias("id"), documents[text_column].alias("text"),
        F.to_json(F.struct(*(documents[c].alias(f"g{i}") for i, c in enumerate(group_columns)))).alias("grp"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInArrow(_measure, f"id {kind}, grp string, {_STATISTICS}, " + ", ".join(f"{x} double" for x in _X))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = work.write(measured.withColumn("base_failed", failed))
    passing = measured.where(~F.col("base_failed"))

    schema = "grp string, " + ", ".join(f"{c} double" for c in [*_CENTRE, *_INVERSE, "log_det"])
    # Rounded values keep the exact quartiles of a huge group in a small table. They are values
    # of the group, not between two of them, so they stay the same if every row is repeated.
    quartiles = passing.groupBy("grp").agg(
        *(F.expr(f"percentile_disc({k / 4}) WITHIN GROUP (ORDER BY round({x}, 3))").alias(f"q{i}_{k}") for i, x in enumerate(_X) for k in (1, 2, 3))
    )
    estimates = work.write(quartiles.groupBy("grp").applyInPandas(_start, schema))
    nearness = F.floor(F.log2(_distance() + 1e-9) * BINS_PER_DOUBLING).alias("bin")
    for _ in range(steps):
        bins = passing.join(estimates, "grp").groupBy("grp", nearness).agg(
            F.count("*").alias("n"), *(F.sum(x).alias(f"s{i}") for i, x in enumerate(_X)),
            *(F.sum(F.col(_X[i]) * F.col(_X[j])).alias(f"p{i}_{j}") for i, j in _PAIRS),
        )
        closer = work.write(bins.groupBy("grp").applyInPandas(_concentrate(support), schema))
        change = closer.join(estimates.select("grp", F.col("log_det").alias("before")), "grp").agg(F.max(F.abs(F.col("log_det") - F.col("before")))).first()[0]
        work.drop(estimates)
        estimates = closer
        if change is None or change < 1e-2:
            break
    judged = measured.join(estimates, "grp", "left").withColumn("distance", F.when(~F.col("base_failed"), F.sqrt(_distance())))
    inside = F.coalesce(F.col("distance") <= _chi2_quantile(1 - tail) ** 0.5, F.lit(False))
    return judged.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & inside).alias("kept"), "distance",
    )
