"""Column names and texts that operators could stumble over; all rows are made up for the tests."""

import os

from pyspark.sql import functions as F

from ferry.llm import window_packing
from ferry.llm.fuzzy_lines import remove_repeated_lines
from ferry.llm.source_mix import mix_sources


def test_columns_named_like_working_ones_come_through(spark):
    names = ["passes", "last", "copies", "shards", "mix_shard", "gone", "gone_from", "lines_gone", "id", "document", "block", "size"]
    rows = [(i, f"line {i} of its own\nthe line that all documents have in common", "ab"[i % 2]) for i in range(20)]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    extra = plain.select("*", *(F.col("doc_id").alias(name) for name in names))
    for operator in (mix_sources, remove_repeated_lines):
        found, expected = operator(extra), operator(plain)
        assert found.where(" OR ".join(f"{name} <> doc_id" for name in names)).count() == 0
        assert sorted(map(tuple, found.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_white_space_of_any_length_is_packed(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    bpe = window_packing.ByteBpe(
        window_packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken"), window_packing.read_added_tokens(f"{folder}/byte_bpe_50k.json")
    )
    texts = ["start" + space * 150_000 + end for space in (" ", "\n", "\t ") for end in (" word", "x", "", "<|endoftext|> y", "\n!")]
    apart = [bpe.ids(text) for text in texts]
    assert len(bpe.ids("a" + " " * 2_000_000 + "b")) > 4
    monkeypatch.setattr(window_packing, "_LONG_SPACE", window_packing.re.compile("(?!)"))
    assert apart == [bpe.ids(text) for text in texts]
