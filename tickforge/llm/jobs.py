"""The corpus operators applied to whole tables; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import (
    byte_bpe,
    context_mixing,
    exact_dedup,
    language_id,
    line_windows,
    near_duplicates,
    packing,
    passages,
    quality,
    repeated_bytes,
    token_alignment,
    top_k,
    whitening,
)
from tickforge.sources.tables import materialize, read_table


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and identify both results by their digests."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    encoded = byte_bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode(encoded.drop("text"), ranks)
    return decoded.select("doc_id", *byte_bpe.digests(decoded))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines copied in runs of three or more."""
    return line_windows.drop_repeated_lines(read_table(spark, tables_dir, "documents"), removed="removed_lines")


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines and sentences that an earlier document holds."""
    return passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences of one length."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    pieces = packing.cut_pieces(read_table(spark, tables_dir, "documents"), ranks)
    return packing.pack(materialize(pieces, "pieces"))


def fold(id_col: str, folds: int):
    """The fold of a row, from a checksum of its id; fold 1 is held out."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(documents.where(fold("doc_id", 3) != 1))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def grade_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and whether to select it.

    The labels give three grades: 0 for toxic, 1 for clean but poor, 2 for good.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where("quality is not null and toxic is not null")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    model = quality.train(documents.join(labels.select("doc_id", grade.alias("grade")), "doc_id"))
    return quality.grade_documents(documents, model).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return top_k.search(embeddings, F.col("vec_id") % 100 == 0)


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document by a model of four fifths of them."""
    return context_mixing.score_texts(read_table(spark, tables_dir, "documents"), fold("doc_id", 5) == 1)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public tokenizers cut every document, and how usual the links between their tokens are."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    pieces = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_alignment.count_links(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks, pieces)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight main components of every embedding at unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def cut_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    found = repeated_bytes.cut_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
