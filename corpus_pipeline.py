"""From raw documents to training tokens: the stages of a text corpus, one after the other.

Every stage takes the documents that the stage before it kept.  All but the
last return the columns of ``documents``; rows without an id pass the filters.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.byte_bpe import decode, encode, load_ranks
from ledgerstar.llm.decontamination import find_benchmark_items
from ledgerstar.llm.groups import written
from ledgerstar.llm.jaccard_join import similar_groups
from ledgerstar.llm.substring_dedup import remove_repeated_passages
from ledgerstar.llm.tables import read_table
from ledgerstar.llm.toxicity import fit, keep_clean
from ledgerstar.session import run_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that count as toxic."""
    return keep_clean(docs, fit(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of similar ones."""
    later = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents without any stay as they are."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    left = remove_repeated_passages(docs, carry=rest)
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("rest.n_chars")) if "n_chars" in rest else None
    return left.select(*(size.alias(c) if c == "n_chars" else F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c)
                         for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; items of fewer than five words may stand anywhere by chance and drop none."""
    leaks = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).where("item_words >= 5").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with whether decoding them gives the text again.

    The ids are written before they are decoded, so that no task holds both vocabularies at once.
    """
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode(written(encode(docs, ranks, carry_digest=True), "ids"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        (F.crc32("decoded") == F.col("text_crc32")).alias("decodes"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing what each one keeps."""
    folder = run_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for nth, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{nth}")
        docs = spark.read.parquet(f"{folder}/{nth}")
    return docs
