"""Find credentials in texts, and link their parts.

Some secrets give themselves away: values assigned to names like ``password``, access key ids
with their fixed prefix, and long hexadecimal strings. Others look like ordinary text alone: a
random-looking key, a login name, the address of a service. Such weak candidates are reported
only where the parts that complete them stand nearby, found by an interval join over the
positions within each text.

Only texts with a candidate go beyond the scan, and of these only the positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.storage import WorkTables

#: Parts belong together if they start within this many characters of each other.
SCOPE = 300


@dataclass(frozen=True)
class Kind:
    """What a kind of candidate looks like, and which part of a credential it is."""

    name: str
    pattern: str
    part: str
    #: A match must also fit this pattern.
    valid: str = ""
    #: Parts that must stand in the scope; a kind without any is reported wherever it occurs.
    needs: tuple[str, ...] = ()


_NAMES = r"(?i:password|passwd|secret|token|api_?key)"
_KEY = r"[A-Za-z0-9+/_-]"
KINDS = (
    Kind("assign", _NAMES + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", "secret", "^" + _NAMES + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    Kind("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    Kind("hex", r"[0-9a-f]{24,}", "secret"),
    Kind("key", rf"(?<![A-Za-z0-9+/_.=-]){_KEY}{{32,88}}={{0,2}}(?![A-Za-z0-9+/_.=-])", "secret", r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])", ("identifier",)),
    Kind("login", r"""(?i:\b(?:user(?:name)?|login|client_?id|account_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,64}""", "identifier", needs=("secret",)),
    Kind("endpoint", r"""(?i:\b(?:https?|ftps?|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?))://[^\s"'<>]+""", "endpoint", needs=("identifier", "secret")),
)


def _candidates(text: Column, kind: Kind) -> Column:
    """Length of the text before each match, back to the match before it, and the match's own length."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    before = F.transform(F.split(text, kind.pattern, -1), F.length)
    valid = (lambda match: match.rlike(kind.valid)) if kind.valid else lambda match: F.lit(True)
    parts = F.zip_with(F.slice(before, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), F.length(match).alias("length"), valid(match).alias("valid")))
    return F.when(text.rlike(kind.pattern), parts)


def find_credentials(documents: DataFrame, scope: int = SCOPE, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id of each row, and the ``spans`` of its text that hold credentials.

    A span has ``start`` and ``end`` (in characters, end exclusive), ``kind`` and ``linked``, which
    tells whether it was reported only for the parts around it. Spans are sorted by start, then
    in the order of ``KINDS``. A linked span never overlaps one that stands for itself.

    Whole texts are searched. A NULL or empty text has no spans. Repeated rows and rows with a
    NULL id all come back, each with its own spans. Other columns are ignored, and an empty table
    gives an empty result.
    """
    work = WorkTables(documents.sparkSession, "credentials")
    text = documents[text_column]
    scanned = documents.select(documents[id_column].alias("id"), *(_candidates(text, kind).alias(kind.name) for kind in KINDS))
    scanned = work.write(scanned.withColumn("row", F.monotonically_increasing_id()))
    empty = F.greatest(*(F.coalesce(F.size(kind.name), F.lit(0)) for kind in KINDS)) <= 0

    each = F.array(*(F.struct(F.lit(number).alias("kind"), F.col(kind.name).alias("found")) for number, kind in enumerate(KINDS)))
    listed = scanned.where(~empty).select("row", "id", F.inline(each)).select("row", "id", "kind", F.posexplode("found").alias("place", "found"))
    # All positions of a text in one task: as many as its own length allows.
    upto = F.sum(F.col("found.gap").cast("long") + F.col("found.length")).over(Window.partitionBy("row", "kind").orderBy("place"))
    # A match that fails its test keeps its row, without a kind.
    placed = listed.repartition("row").select("row", "id", F.when(F.col("found.valid"), F.col("kind")).alias("kind"), (upto - F.col("found.length")).alias("start"), upto.alias("end"))

    def holds(chosen: Callable[[Kind], bool]) -> Column:
        return F.col("kind").isin([number for number, kind in enumerate(KINDS) if chosen(kind)])

    known = holds(lambda kind: not kind.needs)
    in_text = Window.partitionBy("row").orderBy("start")
    ends = F.max(F.when(known, F.col("end"))).over(in_text.rangeBetween(Window.unboundedPreceding, 0))
    starts = F.min(F.when(known, F.col("start"))).over(in_text.rangeBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(ends, F.lit(0)) <= F.col("start")) & (F.coalesce(starts, F.col("end")) >= F.col("end"))
    complete = free & F.col("kind").isNotNull()
    for part in sorted({part for kind in KINDS for part in kind.needs}):
        near = F.max(holds(lambda kind: kind.part == part)).over(in_text.rangeBetween(-scope, scope))
        complete &= near | ~holds(lambda kind: part in kind.needs)
    judged = placed.select("*", known.alias("known"), complete.alias("complete"))

    span = F.when(F.col("known") | F.col("complete"), F.struct("start", "kind", "end", (~F.col("known")).alias("linked")))
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    named = F.transform(F.sort_array(F.collect_list(span)), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), names[s.kind].alias("kind"), s.linked.alias("linked")))
    found = judged.groupBy("row").agg(F.first("id").alias("id"), named.alias("spans")).select(F.col("id").alias(id_column), "spans")
    none = F.array().cast(found.schema["spans"].dataType)
    return found.union(scanned.where(empty).select("id", none))
