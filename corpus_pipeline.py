"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept. Every stage's rows are
written and read again, so a failure repeats one stage, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.fuzzy_lines import remove_repeated_lines
from ferry.llm.language_spans import keep_identified, train
from ferry.llm.lsh_forest import near_duplicates
from ferry.llm.queries import bpe_added_tokens, bpe_ranks
from ferry.llm.source_mix import mix_sources
from ferry.llm.storage import WorkTables
from ferry.llm.window_packing import pack


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in which no language holds half of the letters."""
    return keep_identified(docs, train(docs.select(F.col("doc_id").alias("id"), "text", "lang")))


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all equal or nearly equal lines; documents that lose every line go."""
    cut = remove_repeated_lines(docs).where("n_removed < n_lines OR n_lines = 0")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles."""
    gone = near_duplicates(docs, width=5, percent=80).where("NOT kept").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    return left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).union(left.where("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights, in shuffled order."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack(docs, bpe_ranks(), added=bpe_added_tokens())


STAGES = [
    ("language ID", identify_language),
    ("line dedup", dedupe_lines),
    ("MinHash near-dedup", dedupe_documents),
    ("mixing to target weights", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    work = WorkTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        before, docs = docs, work.write(stage(spark, docs, sf_dir))
        if at:
            work.drop(before)
    return docs
