"""Ready-to-run jobs of the training-data operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.credential_links import find_credentials
from ferry.llm.fuzzy_lines import remove_repeated_lines
from ferry.llm.language_spans import identify, train
from ferry.llm.lsh_forest import near_duplicates
from ferry.llm.metric_join import link_similar
from ferry.llm.pseudonyms import pseudonymize
from ferry.llm.robust_outliers import reject_outliers
from ferry.llm.source_divergence import compare_sources
from ferry.llm.source_mix import mix_report
from ferry.llm.suffix_dedup import remove_repeated_passages
from ferry.llm.target_resampling import resample
from ferry.llm.token_counts import count_tokens, ranked_vocabulary
from ferry.llm.window_packing import pack, read_added_tokens, read_ranks


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_ranks() -> dict[bytes, int]:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))


def bpe_added_tokens() -> dict[str, int]:
    """The tokens that the same vocabulary never splits."""
    return read_added_tokens(_tokenizer("byte_bpe_50k.json"))


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, to budget a training run before anything is tokenized."""
    return count_tokens(_documents(spark, sf_dir), ranked_vocabulary(_tokenizer("piece_bpe_32k.model")))


def quality_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics of every document, and which ones stand out in their language and source."""
    return reject_outliers(_documents(spark, sf_dir))


def language_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = documents.where(~held_out & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "text", "lang")
    found = identify(documents.select("doc_id", "text"), train(labelled))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def private_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses under pseudonyms.

    The key comes from PSEUDONYM_KEY; without it, a fixed key makes results repeatable.
    """
    return pseudonymize(_documents(spark, sf_dir), os.environ.get("PSEUDONYM_KEY", "not a secret"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 3-word shingles."""
    return near_duplicates(_documents(spark, sf_dir), width=3, percent=85)


def fuzzy_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere, exactly or nearly."""
    return remove_repeated_lines(_documents(spark, sf_dir)).select("doc_id", "text", "n_lines", "n_removed")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.98."""
    return link_similar(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    pieces = pack(_documents(spark, sf_dir), bpe_ranks(), added=bpe_added_tokens())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes or more from earlier ones."""
    cut = remove_repeated_passages(_documents(spark, sf_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    return mix_report(_documents(spark, sf_dir))


def source_vocabularies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the words of every source are from those of its language's other sources, and which words set it apart."""
    return compare_sources(_documents(spark, sf_dir))


def target_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the rank of the twentieth that is drawn for it."""
    found = resample(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def linked_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets, and a digest of those that can be told without their surroundings."""
    found = find_credentials(_documents(spark, sf_dir))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    counts = (F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex"))
    base = F.filter("spans", lambda span: ~span.linked)
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
