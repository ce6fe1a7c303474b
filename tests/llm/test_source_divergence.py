"""Source vocabularies against a direct computation over all terms."""

import random
import re
from collections import Counter, defaultdict

from ferry.llm.source_divergence import compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string"


def _expected(rows, least, top):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    found = []
    for lang, named in sources.items():
        kept = {t for t, n in docs[lang].items() if n >= least}
        total = {s: sum(n for t, n in counts[lang, s].items() if t in kept) for s in named}
        whole = sum((counts[lang, s] for s in named), Counter())

        def share(count, total):
            return 1 + 10**9 * (count + 5) // (total + 5 * len(kept))

        shares = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in named}
        of_lang = {t: share(whole[t], sum(total.values())) for t in kept}
        for s in named:
            pairs = [(o, sum(abs(shares[s][t] - shares[o][t]) for t in kept)) for o in named - {s}]
            terms = [(t, shares[s][t] - of_lang[t]) for t in kept if counts[lang, s][t] and shares[s][t] > of_lang[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)]
    return sorted(found)


def _rows(count, sources, seed):
    draw = random.Random(seed)
    words = [a + b for a in ("sol", "Été", "MAR", "x", "straße") for b in ("a", "is", "um", "eux", "ñ", "日")]
    rows = []
    for i in range(count):
        source = draw.randrange(sources) if draw.random() > 0.3 else 0  # one source holds a third of all rows
        some = draw.sample(words, 12) + [f"only{chr(97 + source % 26)}{chr(97 + source // 26)}"] * (source % 4)
        rows.append((i, draw.choice([" ", "-7_", "\n"]).join(draw.choices(some, k=30)), draw.choice(["en", "fr"]), f"s{source}", i, "x"))
    return rows


def test_equals_the_direct_computation(spark):
    rows = _rows(300, 9, 1)
    rows += [(1, None, "en", "s1", 0, ""), (2, "", "de", "empty", 0, ""), (3, "Sola solA 12", None, None, 0, ""), (3, "Sola solA 12", None, None, 0, ""), (None, "sola", "en", "", 0, None)]
    found = compare_sources(spark.createDataFrame(rows, SCHEMA), least_documents=2, top_terms=5)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 2, 5)


def test_blocks_and_bands_change_nothing(spark):
    rows = _rows(400, 11, 2)
    found = compare_sources(spark.createDataFrame(rows, SCHEMA), least_documents=3, top_terms=4, block=7, band=4)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 3, 4)


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []
