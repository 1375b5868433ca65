"""Turn raw documents into token sequences for training, in five stages.

Each stage takes the documents its predecessor kept and returns the same
columns, but for the last one, which returns piece ids. ``run`` writes every
stage's result as Parquet, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.llm import decontamination, line_dedup, pieces, quality, similarity


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and boilerplate lines of the others."""
    rows = _keyed(docs)
    return _without_lines(rows, quality.judge_documents(_texts(rows)).where("kept"), "inner")


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete blocks of lines that an earlier document has; a document of which nothing is left goes.

    Documents without an id of their own count as earlier than the others.
    """
    rows = _keyed(docs)
    blocks = line_dedup.common_blocks(_texts(rows)).where(F.size("removed_lines") > 0)
    return _without_lines(rows, blocks, "left").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of identical rows."""
    rows = _keyed(docs)
    rows = rows.where("own_id").unionByName(rows.where("not own_id").dropDuplicates(["key"]))
    copies = similarity.similar_documents(_texts(rows)).where("component_id != doc_id")
    return rows.join(copies.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows = _keyed(docs)
    benchmark = spark.read.parquet(storage.join_path(sf_dir, "benchmark.parquet"))
    leaks = decontamination.contaminated_documents(_texts(rows), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts as vocabulary pieces, and check that they decode to the same text."""
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(docs, vocabulary)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(storage.join_path(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = storage.write_table(stage(spark, docs, sf_dir), storage.fresh_dir(spark, f"stage-{name}"))
    return docs


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as ``row`` with a ``key`` by which a stage's decisions find it again.

    The key is the document's id. Where that is null or repeats (``own_id`` is
    false), it is a negative hash of the row, which only identical rows share.
    """
    spark = docs.sparkSession
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("shared_id"), "n")
    shared = storage.write_table(shared, storage.fresh_dir(spark, "shared-ids"))  # mostly empty, so the join needs no shuffle
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.join(shared, F.col("row.doc_id").eqNullSafe(F.col("shared_id")), "left")
    own, row_hash = F.col("n").isNull(), F.xxhash64("row")
    return rows.select("row", own.alias("own_id"), F.when(own, F.col("row.doc_id")).otherwise(-1 - F.shiftrightunsigned(row_hash, 1)).alias("key"))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("key").alias("doc_id"), "row.text", "row.source")


def _without_lines(rows: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Delete the ``removed_lines`` that ``decisions`` list for a document.

    Documents without a decision stay as they are if ``how`` is ``left``, and
    go if it is ``inner``.
    """
    removed = decisions.groupBy(F.col("doc_id").alias("key")).agg(F.first("removed_lines").alias("removed"))
    columns = rows.select("row.*").columns
    rows = rows.select("row", "key").join(removed, "key", how)
    left = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.size("removed") > 0, F.array_join(left, "\n")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in columns))
