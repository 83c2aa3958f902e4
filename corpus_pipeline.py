"""From raw documents to packed training sequences, in five stages.

Junk goes first, then near copies, passages that repeat across documents, and documents that hold
benchmark items. What is left is tokenized and packed. Each stage is written before the next one starts, so a
lost executor or a failed stage costs no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.llm import decontaminate, jaccard_join, packing, quality, repeated_text
from aquaspark.llm.queries import tokenizer_file
from aquaspark.llm.tables import read_table, written


#: A passage of so many words is cut if it occurs more than once; so is one of 400 bytes, for text without spaces.
REPEATED_WORDS = 51


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that the quality classifier accepts."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies only the document with the smallest id, once. Null ids come last.

    Rows are told apart by id and text, since ids can be null or shared. Rows equal in both are one document.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = jaccard_join.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    counts = groups.groupBy(F.col("doc_id").alias("__row")).agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("first"))
    # Only these few rows are looked at again; the others stay where they are.
    marked = written(counts.where("n > 1 or __row != first").select("__row", (F.col("__row") == F.col("first")).alias("__stays")), "copies")
    keyed = docs.withColumn("__row", row)
    repeated = keyed.join(marked.where("__stays").select("__row"), "__row").dropDuplicates(["__row"])
    return keyed.join(marked, "__row", "left_anti").unionByName(repeated).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words that occur more than once."""
    return repeated_text.without_repeats(docs, words=REPEATED_WORDS).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, with their sequence and place in it."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents in ``sf_dir`` that pass all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
