"""Clean a text corpus and pack it for training, stage by stage.

Every stage gets the documents that the one before it kept and returns the
documents it keeps, with the same columns; the last one returns packed pieces.
Stages are written as Parquet between one another, so a lost executor costs
only the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.llm import contamination, packing, repeated_lines, simhash, tables, tokens, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic once disguised words are restored."""
    return toxicity.without_toxic(docs, tables.read(spark, source_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; a document that loses all its text goes."""
    kept = repeated_lines.without_repeated_lines(docs).where("n_removed = 0 or text rlike '\\\\S'")
    return kept.selectExpr(*[f"`{c}`" if c != "n_chars" else "cast(length(text) as int) as n_chars" for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return contamination.without_passages(docs, tables.read(spark, source_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows, token ids included."""
    return packing.pack(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = tables.read(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
