"""Remove lines that many documents of a host share, and reject what is left too thin.

Menus, notices and other boilerplate stand in many otherwise different
documents of one host. A line is counted once per different document, and
documents are told apart by what they hold besides the host's common lines, so
a long menu does not make its pages look alike. Copies and near-copies mostly
count as one, so a line that is frequent only because its document was copied
stays, and copies of a page do not protect its menu.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.llm.measures import measure_texts


def judge_documents(
    docs: DataFrame, max_documents: int = 100, least_words: int = 10, least_share: float = 0.2, max_repeat_percent: int = 20
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, source, text``) with its counts and verdict.

    A line is boilerplate on its host (``source``) if more than
    ``max_documents`` different documents hold it. ``removed_lines`` lists such lines of a document by
    number from 0. ``kept`` is false for a document with fewer than
    ``least_words`` words, with over ``max_repeat_percent`` percent of its
    words in repeated five-word runs (both: ``base_failed``), or with less than
    ``least_share`` of its words outside boilerplate.

    A null text has no words and fails. Null hosts count as one host. Rows
    with a null or repeated ``doc_id`` are judged by their own lines, like all
    others. Other columns are ignored.
    """
    spark = docs.sparkSession
    measured = measure_texts(docs, line_sketches=True).withColumn("row", F.monotonically_increasing_id())
    measured = storage.write_table(measured, storage.fresh_dir(spark, "text-measures"))
    measured = measured.withColumn("source", F.coalesce("source", F.lit("")))
    common = _common_lines(measured, max_documents)
    removed = (
        common.join(_boilerplate(measured, common, max_documents), ["source", "line"]).select("row", "at", "words")
        .groupBy("row").agg(F.sort_array(F.collect_list("at")).alias("removed_lines"), F.sum("words").alias("removed_words"))
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return measured.join(removed, "row", "left").select(
        *(c for c in measured.columns if c not in ("line_hashes", "line_words", "sketch", "line_sketches", "row")),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        failed.alias("base_failed"),
        (~failed & (left >= least_share * F.col("n_words"))).alias("kept"),
    )


def _common_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """``row, source, at, line, words`` of the lines that more than ``max_documents`` documents of a host hold, copies included."""
    spark = measured.sparkSession
    held = measured.select("source", F.explode(F.array_distinct("line_hashes")).alias("line")).where("line != 0")
    common = held.groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    common = storage.write_table(common, storage.fresh_dir(spark, "common-lines"))
    lines = measured.select(
        "row", "source", F.posexplode(F.arrays_zip("line_hashes", "line_words")).alias("at", "x")
    ).select("row", "source", "at", F.col("x.line_hashes").alias("line"), F.col("x.line_words").alias("words"))
    return storage.write_table(lines.join(common.select("source", "line"), ["source", "line"]), storage.fresh_dir(spark, "common-line-places"))


def _boilerplate(measured: DataFrame, common: DataFrame, max_documents: int) -> DataFrame:
    """``source, line`` of the ``common`` lines that more than ``max_documents`` different documents of a host hold.

    Few lines resemble common ones. They are stored before they are joined, so
    that Spark knows their size and need not shuffle all other lines.
    """
    spark = measured.sparkSession
    holders = common.groupBy("row").agg(F.collect_set("line").alias("common"))
    both = F.arrays_zip(F.col("line_hashes").alias("line"), F.col("line_sketches").alias("parts"))
    holders = measured.select("row", "source", "sketch", both.alias("lines")).join(holders, "row")
    holders = storage.write_table(holders, storage.fresh_dir(spark, "common-line-holders"))

    # A common line with a few changed words tells near-copies apart no more than the line itself.
    is_common = lambda x: F.array_contains("common", x["line"])
    parts = holders.select("source", F.explode(F.flatten(F.filter("lines", is_common)["parts"])).alias("part")).distinct()
    parts = storage.write_table(parts, storage.fresh_dir(spark, "common-line-parts"))
    own = holders.select("row", "source", F.explode(F.filter("lines", lambda x: (x["line"] != 0) & ~is_common(x))).alias("x"))
    own = own.select("row", "source", "x.*")
    changed = own.select("source", "line", F.explode("parts").alias("part")).join(parts, ["source", "part"], "left_semi")
    changed = storage.write_table(changed.select("source", "line").distinct(), storage.fresh_dir(spark, "changed-lines"))
    own = own.join(changed, ["source", "line"], "left_anti")
    own = own.groupBy("row").agg(F.xxhash64(*(F.min(F.col("parts")[k]) for k in range(2))).alias("own"))
    return (
        holders.join(own, "row", "left").select("source", F.coalesce("own", "sketch").alias("identity"), F.explode("common").alias("line"))
        .distinct().groupBy("source", "line").agg(F.count("*").alias("different")).where(F.col("different") > max_documents)
        .select("source", "line")
    )
