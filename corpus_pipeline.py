"""Clean a corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with their texts as it leaves them; the result is written as Parquet and
read again as the next stage's input:

1. toxicity: documents that score as toxic go;
2. line_dedup: lines that many documents repeat stay in one of them;
3. near_duplicates: one document of each SimHash group stays;
4. decontamination: benchmark passages are cut out of the texts;
5. mixing: documents are repeated, or left out, to meet the source weights.

All stages but the last return the columns of ``docs``; a text that a stage cuts
may end up empty, and its row stays.  An empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.llm import decontaminate, line_dedup, mixing, simhash
from careloom.llm import toxicity as toxic_text
from careloom.session import scratch_path
from careloom.sources.tables import read_table


def _as_before(cut: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, with the character count of the text as it is now."""
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxic_text.without_toxic(docs, read_table(spark, tables_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents repeat, except in one."""
    return _as_before(line_dedup.without_repeated_lines(docs), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _as_before(decontaminate.without_benchmark(docs, read_table(spark, tables_dir, "benchmark")), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents to meet the source weights."""
    return mixing.mixed(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", dedup_lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
