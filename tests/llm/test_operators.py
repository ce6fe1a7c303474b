"""Each training-data operator on small rows, against plain Python versions of what it computes."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import fuzzy_lines, language_spans, lsh_forest, metric_join, pseudonyms, robust_outliers, source_mix, suffix_dedup, token_counts, window_packing
from ferry.llm.components import components
from ferry.llm.storage import WorkTables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _groups(links, nodes):
    """The smallest node reachable from each, by repeated relabelling."""
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(links, "a long, b long").repartition(7), WorkTables(spark, "test"))
    expected = _groups(links, {x for link in links for x in link if link[0] != link[1]})
    assert {r["node"]: r["component"] for r in found.collect()} == expected


def test_token_counts_equal_the_tokenizers(spark, documents, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.ranked_vocabulary(_tokenizer("piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
    odd = ["  a  b", "▁y ▁▁", "日本語 テキスト\n\n🙂 ok", "x" * 3000, "tab\tnew\nline "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string").union(documents.select("doc_id", "text"))
    found = sorted((r["n_tokens"] for r in token_counts.count_tokens(rows, vocabulary).collect()))
    assert found == sorted(len(exact.encode(t or "", add_special_tokens=False).ids) for t in odd + [t[1] for t in texts])


def test_outliers_are_junk_and_clean_texts_stay(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9)))
    rows = [(i, " ".join(word() for _ in range(draw.randint(30, 300)))) for i in range(300)]
    rows += [(1000 + i, " ".join(word() + "&&&" for _ in range(80))) for i in range(30)]
    rows += [(2000, "too short"), (2001, "a b c d e f " * 20), (2002, None), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, None, "s") for r in rows], "doc_id long, text string, lang string, source string")
    found = {r["doc_id"]: r for r in robust_outliers.reject_outliers(table).collect()}
    assert all(found[i]["kept"] for i in range(300)) and not any(found[1000 + i]["kept"] or found[1000 + i]["base_failed"] for i in range(30))
    assert found[2000]["base_failed"] and found[2001]["base_failed"] and found[2002]["n_words"] == 0 and found[None]["kept"]


def test_repeating_every_row_changes_no_outlier(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9)))
    rows = [(i, " ".join(word() for _ in range(draw.randint(60, 300))) + " #" * (i % 10 == 0) * (i // 10)) for i in range(200)]
    rows += [(1000 + i, " ".join(word() + "&&&" for _ in range(80))) for i in range(10)]
    table = spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")
    kept = lambda docs: {(r["doc_id"], r["kept"]) for r in robust_outliers.reject_outliers(docs).select("doc_id", "kept").distinct().collect()}
    once = kept(table)
    assert {kept for _, kept in once} == {True, False} and (10, True) in once
    assert kept(table.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100))))) == once


def test_text_statistics():
    text = "a b c d e x a b c d e\n\nsame #1\n\nsame #1"
    assert robust_outliers.text_statistics(text) == (15, 23, 2, 1, 10, 3)


def test_languages_and_mixed_spans(spark):
    draw = random.Random(3)
    make = {"xx": "ka ri to mu ne sa".split(), "yy": "sch pf ung eit ber lich".split(), "ru": "да не ко мо ри ст".split()}
    word = lambda lang: "".join(draw.choice(make[lang]) for _ in range(3))
    text = lambda lang, n=60: " ".join(word(lang) for _ in range(n))
    rows = [(i, text(lang), lang) for i, lang in enumerate(itertools.islice(itertools.cycle(make), 90))]
    model = language_spans.train(spark.createDataFrame(rows, "id long, text string, lang string"))
    tests = [(i, text(lang)) for i, lang in enumerate(itertools.islice(itertools.cycle(make), 30))]
    tests += [(100, text("xx", 30) + " " + text("yy", 50)), (101, None), (102, "123 !"), (103, "γειά")]
    found = {r["doc_id"]: r for r in language_spans.identify(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert all(found[i]["lang_pred"] == lang for i, lang in enumerate(itertools.islice(itertools.cycle(make), 30)))
    assert [(s["lang"], s["n_words"]) for s in found[100]["spans"]] == [("xx", 30), ("yy", 50)] and found[100]["lang_pred"] == "yy"
    assert found[101]["lang_pred"] == found[102]["lang_pred"] == "und" and found[103]["lang_pred"] in make


def test_best_path_equals_all_paths():
    draws = np.random.default_rng(1)
    for _ in range(200):
        scores = draws.normal(size=(6, 3)) * 4
        price = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 3.0 * sum(a != b for a, b in zip(path, path[1:]))
        assert price(language_spans.best_path(scores, 3.0)) == pytest.approx(max(map(price, itertools.product(range(3), repeat=6))))


def test_pseudonyms_keep_formats_and_links(spark, documents):
    # Personal values made up for the test.
    text = "mail joe.b7@mail.example.com card 4111 1111 1111 1111 ip 10.0.0.7, +1 (489) 555-0950 born 1980-02-29, not 02/30/2001"
    rows = spark.createDataFrame([(1, text), (2, "again 4111 1111 1111 1111."), (3, None), (4, "")], "doc_id long, text string")
    one, two, none, empty = (r for r in pseudonyms.pseudonymize(rows, "key").orderBy("doc_id").collect())
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) ", one["text"])[1]
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) in range(0, 200, 10)
    assert two["text"] == f"again {card}." and card != "4111 1111 1111 1111"
    assert not any(old in one["text"] for old in ("joe.b7", "10.0.0.7", "555-0950", "1980-02-29")) and one["text"].endswith("not 02/30/2001")
    assert (none["text"], none["n_pseudonyms"], empty["text"]) == (None, 0, "")
    days = spark.range(36525).select(F.date_format(F.date_add(F.lit("1901-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert pseudonyms.pseudonymize(days, "key").agg(F.count_distinct("text"), F.min("text"), F.max("text")).first()[:] == (36525, "1901-01-01", "2000-12-31")


def _pseudonyms(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonyms.pseudonymize(rows, "key").orderBy("doc_id").collect()]


def test_pseudonyms_inside_parentheses(spark):
    # Personal values made up for the test.
    values = [
        "joe@example.com", "192.168.0.12", "1980-02-29", "29.02.1980", "02/29/1980", "123-45-6789", "4111 1111 1111 1111", "+1 489 555 0950",
        "(489) 555-0950", "489-555-0950", "DE89 3704 0044 0532 0130 00",
    ]
    found = _pseudonyms(spark, values + [f"({value})" for value in values])
    plain, inside = found[: len(values)], found[len(values) :]
    assert not set(plain) & set(values) and inside == [f"({value})" for value in plain]


def test_pseudonyms_of_cards_beside_other_numbers(spark):
    # Personal values made up for the test.
    visa, amex = "4111 1111 1111 1111", "3782 822463 10005"
    new_visa, new_amex, ssn, date = _pseudonyms(spark, [visa, amex, "123-45-6789", "12/31/2027"])
    assert new_visa != visa and new_amex != amex
    found = _pseudonyms(spark, [f"{visa} 123", f"{visa} 12/27", f"12 {visa} 123", f"{amex} 1234", f"{amex} {amex}", f"{visa} {visa}", f"{visa} 123-45-6789", f"{visa} 12/31/2027"])
    assert found == [
        f"{new_visa} 123", f"{new_visa} 12/27", f"12 {new_visa} 123", f"{new_amex} 1234", f"{new_amex} {new_amex}", f"{new_visa} {new_visa}", f"{new_visa} {ssn}", f"{new_visa} {date}",
    ]
    assert _pseudonyms(spark, ["1234567890123"]) == ["1234567890123"]


def test_pseudonyms_of_account_numbers_are_valid(spark):
    # Personal values made up for the test.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "BE68 5390 0754 7034", "NO93 8601 1117 947"]
    valid = lambda code: int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1
    found = _pseudonyms(spark, accounts)
    for old, new in zip(accounts, found):
        assert new != old and new[:2] == old[:2] and valid(new.replace(" ", "")) and [c == " " for c in new] == [c == " " for c in old]
    card = _pseudonyms(spark, ["4111 1111 1111 1111"])[0]
    assert _pseudonyms(spark, [f"{accounts[2]} EUR", f"{accounts[2]} 4111 1111 1111 1111", f"AB12 {accounts[0]}", "AB12 4111 1111 1111 1111"]) == [
        f"{found[2]} EUR", f"{found[2]} {card}", f"AB12 {found[0]}", f"AB12 {card}",
    ]
    clean = ["AB12CDEF3456", "GB81WEST12345698765432"]
    assert _pseudonyms(spark, clean) == clean


def test_near_duplicates_by_shingles(spark, documents):
    found = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["kept"]) for r in lsh_forest.near_duplicates(documents, 3, 85).collect()}
    by_id = {k[0]: v for k, v in found.items()}
    assert by_id[1] == (1, True) and by_id[2] == by_id[3] == (1, False) and by_id[None] == (None, True)
    assert by_id[4] == (4, True) and by_id[5] == (5, True) and by_id[6] == (6, True)
    assert by_id[7] == (7, True) and by_id[8] == (7, False) and by_id[9] == (9, True)


def test_repeated_lines_go(spark):
    line = "a long enough line about nothing in particular, number one of the kind"
    rows = [(2, f"{line}\nown words here\n\n{line}!"), (1, f"first\n{line}"), (3, None), (4, "own words here"), (None, line), (5, "")]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in fuzzy_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {2: ("own words here\n", 3, 2), 1: (f"first\n{line}", 2, 0), 3: (None, 0, 0), 4: ("", 1, 1), None: (line, 1, 0), 5: ("", 0, 0)}


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "CELL_SIZE", 16)
    draws = np.random.default_rng(2)
    centres = draws.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + draws.normal(size=8) * 0.12).tolist(), i % 2) for i in range(300)]
    vectors += [(300, vectors[0][1], 0), (301, None, 0), (302, [0.0] * 8, 0), (303, [float("nan")] * 8, 0), (304, vectors[0][1], None), (305, [None] * 8, 1)]
    good = [(i, np.array(v), label) for i, v, label in vectors if i < 301]
    links = [(a, b) for (a, x, k), (b, y, m) in itertools.combinations(good, 2) if k == m and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98]
    least = _groups(links, [i for i, *_ in vectors])
    found = metric_join.link_similar(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()
    assert len(links) > 100 and {r["vec_id"]: r["component_id"] for r in found} == least
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: sum(i in link for link in links) for i, *_ in vectors}


def test_packed_pieces_hold_every_id_once(spark, documents, texts):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    pieces = window_packing.pack(documents, window_packing.read_ranks(_tokenizer("byte_bpe_50k.tiktoken")), 256).collect()
    ids = {i: exact.encode(t or "", add_special_tokens=False).ids + [0] for i, t, *_ in texts}
    for i in (1, 2, 3, 4, 5, 6, 9, None):
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == i)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids[i]
    for _, held in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), key=lambda p: p["sequence_id"]):
        end = 0
        for p in held:
            assert p["offset"] == end and len(p["ids"]) == 4 * p["length"]
            end += p["length"]
        assert end <= 256


def test_added_tokens_stay_whole(spark, monkeypatch):
    from tokenizers import Tokenizer

    from ferry.llm import queries

    texts = ["one<|endoftext|>two", "a  <|endoftext|>\n\n b <|endoftext|>", "<|endoftext|><|endoftext|", "x <|endoftext|> y"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    exact = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    pieces = window_packing.pack(table, queries.bpe_ranks(), added=queries.bpe_added_tokens()).collect()
    found = {p["doc_id"]: np.frombuffer(p["ids"], "<u4").tolist() for p in pieces}
    assert found == {i: exact.encode(text, add_special_tokens=False).ids + [0] for i, text in enumerate(texts)}
    monkeypatch.setattr(queries, "_documents", lambda spark, sf_dir: table)
    assert {r["doc_id"]: r["doc_tokens"] for r in queries.packed_sequences(spark, "").collect()} == {i: len(ids) for i, ids in found.items()}


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(4).integers(1, 1000, 400).tolist()
    sums = [sum(sizes[i] for i in window) for window in window_packing.difference(sizes, 20)]
    assert sum(sums) == sum(sizes) and max(sums) - min(sums) < 20


def test_passages_equal_brute_force(spark):
    draw = random.Random(6)
    passage = ["".join(draw.choice("ab é") for _ in range(n)) for n in (60, 80, 200)]
    rows = [(i, "".join(draw.choice("abc \n") for _ in range(draw.randint(0, 90))) + draw.choice(passage)[draw.randint(0, 20) :] + "a" * draw.randint(0, 70)) for i in range(60)]
    rows += [(70, rows[0][1]), (71, None), (72, "a" * 49), (73, "ab" * 300)]
    first = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i, b in sorted(data.items()):
        for k in range(len(b) - 49):
            first.setdefault(b[k : k + 50], i)
    for r in suffix_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        b = data[r["doc_id"]]
        gone = {x for k in range(len(b) - 49) if first[b[k : k + 50]] < r["doc_id"] for x in range(k, k + 50)}
        assert bytes(r["kept"]) == bytes(c for k, c in enumerate(b) if k not in gone)
        assert (r["n_removed"], r["n_spans"]) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_suffix_order_equals_sorting():
    draws = np.random.default_rng(7)
    for size in (1, 2, 50, 400):
        symbols = np.append(draws.integers(0, 4, size), 0)
        order, _ = suffix_dedup.suffix_order(symbols, 50)
        key = lambda i: symbols[i : i + 50].tolist()
        assert sorted(order.tolist()) == list(range(size + 1)) and [key(i) for i in order] == sorted(map(key, range(size + 1)))


def test_mix_reaches_its_targets(spark, documents):
    draw = random.Random(8)
    rows = [(i, "w " * draw.randint(1, 40), "abc"[i % 3] if i % 7 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix_report(table).toPandas()
    again = source_mix.mix_report(table).toPandas()
    assert found.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert (found["taken"] <= 3 * found["size"]).all() and len(found) == 3000
    by_source = found.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 40).all()
    mixed = source_mix.mix_sources(table)
    assert mixed.columns == table.columns and mixed.count() == found["copies"].sum()
    assert source_mix.mix_report(documents).count() == documents.count()


def test_targets_and_quotas():
    assert source_mix.targets([10, 100, 100], [1, 2, 3]) == pytest.approx([30, 72, 108])
    quotas = source_mix.split_quotas(np.array([5, 0, 90]), 7, 1)
    assert quotas.sum(axis=0).tolist() == [5, 0, 90] and set(quotas.sum(axis=1)) <= {12, 13, 14}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    ranks = {bytes([i]): i for i in range(256)}
    for found in (
        token_counts.count_tokens(none, [("a", 0.0)]), robust_outliers.reject_outliers(none), language_spans.identify(none, None), pseudonyms.pseudonymize(none, "k"),
        lsh_forest.near_duplicates(none), fuzzy_lines.remove_repeated_lines(none), window_packing.pack(none, ranks), suffix_dedup.remove_repeated_passages(none), source_mix.mix_report(none),
        metric_join.link_similar(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
    ):
        assert found.count() == 0


def test_pipeline_keeps_one_of_each_group(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = WorkTables(spark, "test").write(stage(spark, docs, small_dir))
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
