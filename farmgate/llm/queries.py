"""Predefined corpus queries that run each operator on a full table with production settings.

Each query takes a SparkSession and a directory containing the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from farmgate.llm.chat import format_conversations
from farmgate.llm.corpus import read_table
from farmgate.llm.decontamination import find_contamination
from farmgate.llm.line_index import LineIndex
from farmgate.llm.line_rules import clean_lines
from farmgate.llm.main_text import extract_main_text
from farmgate.llm.mixing import cyclic_weights, plan_mix
from farmgate.llm.near_duplicates import near_duplicate_classes
from farmgate.llm.neighbours import NeighbourIndex
from farmgate.llm.quality import score_quality
from farmgate.llm.substrings import remove_repeated_passages
from farmgate.llm.text_model import TextModel, train_text_model
from farmgate.llm.token_store import read_tokens, tokenizer_file, write_tokens
from farmgate.scaling.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
N_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, given its text and host and path priors."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, quality_model(spark, data_dir), *site_levels()).select(
        "doc_id", "kept", "score", "text_score", "host_prior", "path_prior"
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove menus, notices and junk lines from each document, and flag whether enough remains."""
    return clean_lines(read_table(spark, data_dir, "documents"))


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping any contained in a longer log."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, matched items and spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents into a token store and return each document's offset and checksum."""
    return encode_and_audit(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "tokens")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is the one kept."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    return _with_digest(
        remove_repeated_passages(read_table(spark, data_dir, "documents"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove frequent lines from each document; return line counts and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents")
    return _with_digest(LineIndex.build(docs).deduplicate(docs))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return NeighbourIndex.build(embeddings).search(query_vectors, N_NEIGHBOURS)


def quality_model(spark: SparkSession, data_dir: str) -> TextModel:
    """Train the text model on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_text_model(docs, labels)


def site_levels() -> tuple[Column, Column]:
    """Return source and language as proxies for host and path, since ``documents`` has no URL."""
    return col("source"), col("lang")


def encode_and_audit(docs: DataFrame, store_dir: str) -> DataFrame:
    """Write a token store, and read back each document's doc_id, start, n_tokens and ids_crc32."""
    write_tokens(docs, store_dir, tokenizer_file(TOKENIZER), EOS_TOKEN_ID)
    stored = read_tokens(docs.sparkSession, store_dir)
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("kept_sha256", sha2("text", 256)).drop("text")
