"""Training-text jobs over the tables of one folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.llm import (
    classifier, decontamination, infilling, language_model, line_dedup, measures, mixing, passages, pieces, quality, secrets,
    similarity, urls,
)

URL_RULES = (
    urls.UrlRule("com/", "allow"),
    urls.UrlRule("example.com/en/", "block"),
    urls.UrlRule("www.example.com/en/", "allow"),
    urls.UrlRule("net/es/", "block"),
    urls.UrlRule("net/fr/", "block"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.join_path(sf_dir, f"{name}.parquet"))


def _fold(doc_id: str = "doc_id") -> Column:
    """Which of five folds a document is in, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts per base kind, and all spans."""
    versions = _table(spark, sf_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secrets.scan_versions(versions, storage.fresh_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda f: f["kind"].isin([r.kind for r in secrets.BASE_RULES]))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        F.col("path").alias("doc_id"),
        *(count(r.kind).alias(f"n_{r.kind}") for r in secrets.BASE_RULES),
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("findings")).alias("spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and the line-frequency verdict of every document."""
    return quality.judge_documents(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_lines"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return urls.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from four of five folds of the labels."""
    counts = measures.measure_texts(_table(spark, sf_dir, "documents")).select("doc_id", *measures.COUNTS)
    counts = storage.write_table(counts, storage.fresh_dir(spark, "text-counts"))
    described = counts.select("doc_id", *(F.expr(sql).alias(name) for name, sql in classifier.STATISTICS.items()))
    labels = _table(spark, sf_dir, "labels").where(_fold() != 0).select("doc_id", F.col("quality").alias("label"))
    model = classifier.fit_rules(described.join(labels, "doc_id"), list(classifier.STATISTICS))
    scored = described.select("doc_id", (_fold() == 0).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: five-word shingles, similarity 0.75 or more."""
    return similarity.similar_documents(_table(spark, sf_dir, "documents"))


def document_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from four of five folds."""
    docs = _table(spark, sf_dir, "documents")
    model = language_model.train(docs.where(_fold() != 1))
    return language_model.score(docs, model).select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, and whether they restore its text."""
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_documents(_table(spark, sf_dir, "documents"), vocabulary)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that start earlier."""
    kept = passages.repeated_words(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_line_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document in blocks that an earlier document has too."""
    return line_dedup.common_blocks(_table(spark, sf_dir, "documents"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into a mix in which sources weigh 5, 2, 1 and so on by name."""
    docs = _table(spark, sf_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # one row per source
    weight = F.element_at(F.array(*map(F.lit, (5, 2, 1))), (place - 1) % 3 + 1)
    return mixing.mix_documents(docs, docs.select("source").distinct().select("source", weight.alias("weight")))


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and the text restored from that."""
    made = infilling.rearrange(_table(spark, sf_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
