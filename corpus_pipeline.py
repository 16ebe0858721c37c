"""Turns a table of raw documents into packed token sequences for language-model training.

Each stage is a function of ``(spark, docs, sf_dir)`` on the documents that the stage
before it kept.  All but the last return documents with the columns they came with; a
document that loses its whole text to an earlier copy goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import byte_bpe, language_id, line_windows, near_duplicates, packing, passages
from tickforge.llm.names import free_names
from tickforge.sources.tables import materialize, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those between two languages.

    Without any labelled text there are no languages to tell apart, and all documents with a letter stay.
    """
    columns, model = docs.columns, language_id.train(docs)
    if not model.languages:
        return language_id.with_letters(docs)
    language, score, ambiguous = free_names(docs, "found_language", "found_score", "ambiguous")
    found = language_id.identify(docs, model, language=language, score=score, ambiguous=ambiguous)
    return found.where((F.col(language) != language_id.UNKNOWN) & ~F.col(ambiguous)).select(columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat in runs of three or more."""
    (removed,) = free_names(docs, "removed_lines")
    cut = line_windows.drop_repeated_lines(docs, removed=removed)
    return _changed(cut, F.col(removed) > 0, docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id from each class of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    removed, kept = free_names(docs, "removed_spans", "kept_spans")
    cut = passages.drop_repeated_passages(docs, removed=removed, kept=kept)
    return _changed(cut, F.size(removed) > 0, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    return packing.pack(materialize(packing.cut_pieces(docs, ranks), "pieces"))


def _changed(cut: DataFrame, changed, columns: list[str]) -> DataFrame:
    """Drop the documents that a cut left without words; renew the length of the others."""
    cut = cut.where(~changed | F.col("text").rlike(r"\S"))
    if "n_chars" in columns:
        length = F.length("text").cast(cut.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return cut.select(columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("passage_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
