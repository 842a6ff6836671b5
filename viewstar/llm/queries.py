"""The operators applied to a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstar.llm import (alignment, chat, discriminant, divergence, kneser_ney, mixing, neighbours, packing,
                          page_text, phrases, repeats, shards, simhash)
from viewstar.llm.columns import id_fold, saved
from viewstar.session import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each: sources weigh 1, 2, 3 in
    turn, and none is repeated more than three times."""
    mix = mixing.mix_sources(read(spark, tables_dir, "documents"), "doc_id", "source",
                             mixing.word_count("text"), mixing.repeating_weights((1, 2, 3)), max_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = read(spark, tables_dir, "documents")
    references = divergence.language_references(documents, "text", "lang")
    return divergence.apply_rules(documents, "text", references, keep=["doc_id"])


def quality_model(documents: DataFrame, labels: DataFrame) -> discriminant.Discriminant:
    """The classifier learned from all labelled documents outside the held-out fifth.

    Texts are turned into short vectors before they meet their labels, so the join
    moves no text."""
    vectors = discriminant.with_vectors(documents, "text", keep=["doc_id"])
    learnt = labels.where(id_fold("doc_id") != 0).select("doc_id", "quality")
    return discriminant.discriminant_of_vectors(vectors.join(learnt, "doc_id"), "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    documents = read(spark, tables_dir, "documents")
    model = quality_model(documents, read(spark, tables_dir, "labels"))
    return (discriminant.score_texts(documents, "text", model, keep=["doc_id"])
            .select("doc_id", (id_fold("doc_id") == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash")), "document-sizes")
    placed = shards.balanced_shards(rows, 24, F.col("text_hash"), F.col("size"), ["doc_id", "text_hash"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read(spark, tables_dir, "documents"), "doc_id", "text", shingle=4, most=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a word model learned from four fifths of them."""
    documents = read(spark, tables_dir, "documents")
    model = kneser_ney.train(documents.where(id_fold("doc_id") != 1), "text", order=3)
    return (kneser_ney.score_texts(documents, "text", model, keep=["doc_id"])
            .select("doc_id", (id_fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
                    F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation for training and sum up what reads back from the output."""
    segments = chat.format_chats(conversations, "conv_id", "turn", "role", "text")
    return chat.read_back(segments, "conv_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of at most 2048 tokens, packed into sequences of that size."""
    return pack_texts(read(spark, tables_dir, "documents"))


def pack_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces and places of documents; the tokenizer folder defaults to TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(documents, "text", tokenizer, capacity=2048, keep=["doc_id"])
    return packing.pack(pieces, "length", capacity=2048)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, exactly."""
    found = neighbours.nearest(read(spark, tables_dir, "embeddings"), "vec_id", "embedding",
                               F.col("vec_id") % 100 == 0, k=10, relax=1.0)
    return found.select("query_id", "rank", F.col("neighbour_id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract_text(read(spark, tables_dir, "pages"), "page_id", "url", "html")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that stick together most."""
    return phrases.top_phrases(read(spark, tables_dir, "documents"), "text", "lang")


def document_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = alignment.aligned_tokens(read(spark, tables_dir, "documents"), "text", os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"), keep=["doc_id"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that stand in the documents before."""
    found = repeats.without_repeats(read(spark, tables_dir, "documents"), "doc_id", "text", length=100)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
