"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgrid.llm import (bpe, credentials, fingerprints, language_model, near_copies, packing,
                          pieces, quality, repeats, search, shards, toxicity, whitening)
from climgrid.llm.texts import cut_lineage
from climgrid.session import require_checkpoint_dir
from climgrid.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of lines and sentences that occurred before."""
    return repeats.remove_repeated_lines(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of at most 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"),
                                  tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token shards written by this job."""
    path = f"{require_checkpoint_dir(spark)}/token-shards-{uuid.uuid4().hex}"
    shards.write_shards(read_table(spark, folder, "documents"), path,
                        tokenizer_file("byte_bpe_50k.json"))
    return shards.read_shards(spark, path)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document, with a digest of those that need no context."""
    found = credentials.scan(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether to keep it."""
    return quality.assess(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how many others are near.

    ``n_near`` counts the other documents within three bits; it is searched for
    the documents whose id is divisible by 100 and null for the others.
    """
    rows = cut_lineage(fingerprints.edit_with_next(read_table(spark, folder, "documents")))
    asked = F.col("doc_id") % 100 == 0
    near = fingerprints.count_near(rows.select("fingerprint"), rows.where(asked)).select(
        F.col("fingerprint").alias("query"), F.col("n_near").alias("n_equal_or_near"))
    return (rows.join(near, asked & (F.col("fingerprint") == F.col("query")), "left")
            .select("doc_id", "n_chars", "edited_sha256",
                    *[F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
                      for c in ("fingerprint", "edited_fingerprint")],
                    "near_edited", "near_next", (F.col("n_equal_or_near") - 1).alias("n_near")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return near_copies.group_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of held-out ones are never used."""
    docs = read_table(spark, folder, "documents")
    unseen = language_model.held_out("doc_id", 5)
    net = toxicity.fit(docs, read_table(spark, folder, "labels").where(~unseen))
    return toxicity.score(docs, net).select(
        "doc_id", unseen.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of those not held out."""
    scored = language_model.score(read_table(spark, folder, "documents"),
                                  ~language_model.held_out("doc_id"))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def sentencepiece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.round_trip_digests(read_table(spark, folder, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank(read_table(spark, folder, "documents"),
                       read_table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on up to 16 uncorrelated components of unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
