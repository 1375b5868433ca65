"""Find benchmark questions in documents, also with other numbers, names or units.

Numbers, units and names become typed placeholders. Documents and benchmark
items whose templates share a run of words are joined on its hash; such a pair
counts if the document holds most of the item's template and fills each of its
slots consistently, as a whole or in any one place. Only built-in Spark expressions touch the texts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet import storage

_NUMBER, _UNIT, _NAME = "\x01n", "\x01u", "\x01p"
_SPACES = r"[\x20\x09-\x0D]+"
#: Words that follow a number as its unit.
UNITS = (
    "mm|cm|m|km|in|inch|inches|ft|feet|yards|miles|mg|g|kg|t|tons|oz|lb|lbs|pounds|ml|l|litres|liters|gallons|"
    "s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|km/h|mph|%|percent|dollars|cents|euros|usd|eur|gbp"
)
#: The parts of a template that stand for a capitalised word inside a sentence, a unit and a number.
_STEPS = (
    (r"(?<=[\p{Ll},;][\x20\x09-\x0D])\p{Lu}[\p{L}'-]*", _NAME),
    (rf"(?i)(?<=\d[\x20\x09-\x0D])(?:{UNITS})(?![\p{{L}}\d/%])", _UNIT),
    (r"[$€£]?\d[\d.,:/]*(?:(?<=\d)%)?", _NUMBER),
)


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, size: int = 5, least_share: float = 0.5, least_consistent: float = 0.5
) -> DataFrame:
    """``doc_id, item_id, share, slots, consistent`` of every pair that counts.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. The
    template of a text is its words in lower case, without punctuation around
    them and with placeholders. A pair counts if the document holds at least
    ``least_share`` of the item's runs of ``size`` template words, and at least
    ``least_consistent`` of the item's distinct slot values each stand for one
    value in the document. Both are judged over the whole document and over
    each place where the item occurs, and one that passes is enough: further
    variants of a question do not hide it. The row describes the one with the
    largest share. Runs of placeholders only are not compared; any
    other run of ``size`` unchanged template words is always found.
    Items shorter than ``size`` words, and null or empty texts, match nothing;
    so do rows with a null id. Repeated rows count once. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").select("item_id", *_aligned("text"))
    items = items.select("item_id", F.posexplode(_runs("words", size)).alias("at", "hash"), "words", "raw")
    items = items.where("hash is not null").select("item_id", "hash", "at", F.size("words").alias("length"), _slots("at", size).alias("item_slots"))
    items = storage.write_table(items, storage.fresh_dir(spark, "benchmark-runs"))

    # A benchmark does not grow with the documents, so its hashes go to every task and no text is shuffled.
    known = F.broadcast(items.select("hash").distinct())
    documents = docs.where("doc_id is not null").select("doc_id", *_aligned("text")).withColumn("runs", _runs("words", size))
    # An inner explode would add a filter on the runs, which cuts every text again for each of them.
    runs = documents.select("doc_id", F.posexplode_outer("runs").alias("at", "hash"), "words", "raw").join(known, "hash", "left_semi")
    runs = runs.select("doc_id", "hash", F.col("at").alias("doc_at"), _slots("at", size).alias("doc_slots")).distinct()
    runs = storage.write_table(runs, storage.fresh_dir(spark, "benchmark-matches"))

    matched = runs.join(items, "hash")
    slots = F.filter(F.arrays_zip("item_slots", "doc_slots"), lambda s: s["item_slots"].isNotNull())
    found = matched.withColumn("place", F.explode(_places())).groupBy("doc_id", "item_id", "place").agg(
        F.count_distinct("at").alias("runs"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("filled")
    )
    values = F.array_distinct(F.transform("filled", lambda s: s["item_slots"]))
    clear = F.filter(values, lambda v: F.size(F.filter("filled", lambda s: s["item_slots"] == v)) == 1)
    total = items.groupBy("item_id").agg(F.count_distinct("at").alias("total"))
    judged = found.join(total, "item_id").select(
        "doc_id", "item_id", (F.col("runs") / F.col("total")).alias("share"), F.size(values).alias("slots"),
        F.when(F.size(values) > 0, F.size(clear) / F.size(values)).otherwise(1.0).alias("consistent"),
    ).where((F.col("share") >= least_share) & (F.col("consistent") >= least_consistent))
    best = judged.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "consistent", "slots")).alias("best"))
    return best.select("doc_id", "item_id", "best.share", "best.slots", "best.consistent")


def _places() -> Column:
    """Where in the document the item would start: null for anywhere, and two overlapping ranges.

    A range is at most as long as the item, so that one occurrence, also with
    some words more or less, lies in one of them and the next one does not.
    """
    half = F.greatest(F.floor(F.col("length") / 2), F.lit(1))
    at = F.floor((F.col("doc_at") - F.col("at")) / half)
    return F.array(F.lit(None).cast("bigint"), at, at - 1)


def template(text: Column) -> Column:
    """``text`` with placeholders for names, units and numbers; every word stays one word."""
    for pattern, placeholder in _STEPS:
        text = F.regexp_replace(text, pattern, placeholder)
    return text


def _words(text: Column) -> Column:
    """Words of a text or template in lower case, without ASCII punctuation."""
    plain = F.translate(F.lower(text), ".,;:!?\"'()[]{}*_", "")
    return F.array_remove(F.split(plain, _SPACES), "")


def _aligned(text: str) -> list[Column]:
    """Template words, and the words they stand for at the same places.

    No placeholder stands for punctuation alone, so both lists are equally long.
    """
    return [_words(template(F.col(text))).alias("words"), _words(F.col(text)).alias("raw")]


def _runs(words: str, size: int) -> Column:
    """Hashes of every run of words; null for a run of placeholders only."""
    last = F.size(words) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def run(i: Column) -> Column:
        part = [F.get(words, i + k) for k in range(size)]
        only_placeholders = reduce(and_, (p.startswith("\x01") for p in part))  # mostly settled by the first word
        return F.when(~only_placeholders, F.xxhash64(*part))

    return F.transform(starts, run)


def _slots(at: str, size: int) -> Column:
    """What stands at the placeholders of a run; null at its other words."""
    places = [F.col(at) + k for k in range(size)]
    return F.array(*(F.when(F.get("words", i).startswith("\x01"), F.get("raw", i)) for i in places))
