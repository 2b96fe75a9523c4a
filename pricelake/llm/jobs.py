"""The corpus jobs: each applies one operator to the landed tables of a folder.

Every job takes ``(spark, source_dir)`` and returns a DataFrame over all rows of its table.
Where a model is learned, a fixed part of the documents is held out by the checksum of the
document id, so that the model can be judged on texts it has not seen.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.config import warehouse_dir
from pricelake.llm.decontamination import build_index, search_index
from pricelake.llm.html_text import extract_main_text
from pricelake.llm.jaccard_join import similar_documents
from pricelake.llm.language import fit_language_model, predict_language
from pricelake.llm.line_dedup import remove_repeated_lines
from pricelake.llm.packing import pack_documents
from pricelake.llm.passages import remove_repeated_passages
from pricelake.llm.quality import fit_quality_model, quality_score
from pricelake.llm.token_files import read_token_files, write_token_files
from pricelake.llm.toxicity import fit_toxicity_model, toxicity_score
from pricelake.llm.vector_dedup import similar_vectors
from pricelake.sources.landed import read_landed


def _held_out(parts: int, part: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, with a calibrated score."""
    docs = read_landed(spark, source_dir, "documents")
    held_out = _held_out(3, 1)
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each document is abusive; 0.5 or more is marked."""
    docs, labels = (read_landed(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = _held_out(5, 0)
    model = fit_toxicity_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each document is good text; 0.7 or more is marked."""
    docs, labels = (read_landed(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = _held_out(4, 2)
    model = fit_quality_model(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of three or more sentences that an earlier one holds."""
    return remove_repeated_lines(read_landed(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, in words and by item.

    ``n_hit`` counts the words inside runs of ten words that an item also has (all of a
    shorter item). ``starts`` and ``ends`` give these words as ranges; ``near_item_ids`` are
    the items whose rarest words stand close together.
    """
    docs, items = (read_landed(spark, source_dir, name) for name in ("documents", "benchmark"))
    found = search_index(build_index(docs), items)
    n_hit = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, x: n + x["ends"] - x["starts"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"), (F.size("item_ids") > 0).alias("contaminated"),
        "item_ids", "near_item_ids", "starts", "ends")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 8192 characters."""
    return pack_documents(read_landed(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page, and its length in characters."""
    return extract_main_text(read_landed(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word sequences, named by the smallest id."""
    found = similar_documents(read_landed(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more; the smallest id of each is kept."""
    found = similar_vectors(read_landed(spark, source_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    found = remove_repeated_passages(read_landed(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files to the warehouse; where each starts, its length and a checksum of its ids.

    Each document ends with id 0. The vocabulary is ``byte_bpe_50k.json`` of the folder that
    TOKENIZER_DIR names, unless another file is given.
    """
    path = f"{warehouse_dir(spark)}/token_files/{uuid.uuid4().hex}"
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_landed(spark, source_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
