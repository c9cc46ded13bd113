"""Ready-made jobs that apply the text operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicbayes.llm import (fingerprints, near_duplicates, packing, page_text, repeated_passages, sampled_pieces,
                            text_search, token_alignment, token_store, toxicity, vector_search, web_archive)
from topicbayes.llm.storage import table
from topicbayes.plans.storage import run_folder


def vocabulary(name: str) -> str:
    """A file of the folder of public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token shards, read them back and report
    each document's place, length and checksum."""
    target = run_folder(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), target,
                             vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, target).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_pieces(table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(docs, vocabulary("word_bpe_49k.json"), end_id=1, length=2048)
    return pieces.select(F.col("key").alias("doc_id"), "start", "length",
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose five-word shingles are 75% alike or more; the
    one with the least id of each group is kept."""
    found = near_duplicates.group_near_duplicates(table(spark, folder, "documents"), percent=75)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        F.col("key").eqNullSafe(F.col("component")).alias("kept"))


def remove_repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from all documents the 50-word passages that an earlier one has,
    and report counts and a checksum of the words left."""
    left = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), window=50)
    return left.select(F.col("key").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learnt from the labelled ones."""
    found = toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select(F.col("key").alias("doc_id"), "held_out", "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    found = page_text.extract_main_text(table(spark, folder, "pages"))
    return found.select(F.col("key").alias("page_id"), "url", "text",
                        F.length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to archives, read these back and report each record.
    The pages carry no time of capture, so all get the same."""
    captures = web_archive.write_archives(table(spark, folder, "pages"), date="2024-01-01T00:00:00Z", least_bytes=0)
    return web_archive.read_archives(captures).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others of largest inner product found."""
    vectors = table(spark, folder, "embeddings")
    found = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def sample_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a segmentation of every document, decode it again and report the
    ids and whether the text came back unchanged."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = sampled_pieces.encode_pieces(table(spark, folder, "documents"), model)
    return sampled_pieces.decode_pieces(encoded, model).select(
        F.col("key").alias("doc_id"), F.size("ids").cast("long").alias("n_pieces"), "ids",
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth document, the 10 others that answer its text best."""
    docs = table(spark, folder, "documents")
    found = text_search.search_text(docs, docs.where("doc_id % 50 = 0"), k=10)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("doc_id"), "score")


def group_documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints differ in at most three bits."""
    found = fingerprints.group_by_fingerprint(table(spark, folder, "documents"), distance=3)
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two public vocabularies over all documents; the groups are
    reported as a checksum."""
    found = token_alignment.align_tokens(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                                         vocabulary("piece_bpe_32k.model"))
    return found.select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
