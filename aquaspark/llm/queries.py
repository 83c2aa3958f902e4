"""Jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.llm import decontaminate, jaccard_join, packing, quality, repeated_text, secret_scan, sharding, token_counts, url_filter, vector_search, warc
from aquaspark.llm.tables import read_table

#: Host and path of the sites that a crawl leaves out, and of the parts of them that it keeps.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a web archive and read back: payload length and digest, and which page holds it."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the ten others of highest integer inner product."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 24 and its place there."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of 4096."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return repeated_text.remove_repeats(read_table(spark, folder, "documents")).drop("key", "kept")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has secrets, by form and by models learnt from the documents' own words."""
    documents = read_table(spark, folder, "documents")
    return secret_scan.count_secrets(documents, secret_scan.train(secret_scan.labelled_samples(documents)))
