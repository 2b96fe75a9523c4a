"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents it keeps, with the
columns it was given; the last returns the packed sequences. ``run`` writes what a stage
returns as Parquet and reads it again for the next one, so a failure costs one stage.

Documents are told apart by ``doc_id``, which must be unique. A row without one is judged by its
text like any other, but the two stages that remove documents by id keep it. Null and empty texts
pass all stages that do not reject them for their quality, and hold nothing to pack. Each stage
gives an empty table for an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import checkpoint_dir
from pricelake.llm.decontamination import build_index, search_index
from pricelake.llm.jaccard_join import similar_documents
from pricelake.llm.line_dedup import remove_repeated_lines
from pricelake.llm.packing import pack_documents
from pricelake.llm.quality import fit_quality_model, quality_score
from pricelake.sources.landed import read_landed

LEAST_QUALITY = 0.7


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, rates 0.7 or more."""
    model = fit_quality_model(docs, read_landed(spark, source_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing else to say go."""
    cleaned = remove_repeated_lines(docs).where("n_removed_lines = 0 OR trim(BOTH ' \n' FROM text) != ''")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group linked by 80 percent common five-word sequences, the document with the smallest id."""
    others = similar_documents(docs, width=5, percent=80).where("id != component").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no ten-word run of a benchmark item."""
    leaks = search_index(build_index(docs), read_landed(spark, source_dir, "benchmark")).where(F.size("item_ids") > 0)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The remaining documents in sequences of 8192 characters."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the stages' results go under the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_landed(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
