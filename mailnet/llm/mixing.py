"""Mix sources to target weights with the Sainte-Laguë method.

The mix is a number of equal blocks of words. Blocks go to the sources by
highest quotients, and those of a source to its shards in the same way. Within
a shard, documents stand in a seeded order, and its quota takes the blocks of
that order from the front, starting over when it comes to the end. Only sizes
are shuffled, and no step lists single blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailnet import storage

_WORD_BREAKS = r"[\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as none."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _WORD_BREAKS, " "))
    gaps = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "", 0).otherwise(gaps + 1).cast("long")


def mix_documents(
    docs: DataFrame, weights: DataFrame, keep: tuple[str, ...] = ("doc_id",), most_repeats: int = 3, block_words: int = 16, seed: int = 7
) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` (``doc_id, source, text``) with ``size, source_size, target, taken``.

    ``weights`` has one row per ``source`` with an integer ``weight``. The mix
    has as many words as ``docs`` (``size`` counts those of a row) and shares
    them by weight. A source's ``target`` stops at ``most_repeats`` times its
    words (``source_size``), and the others share what is left. ``taken`` says
    how many words of a row the mix takes: whole repeats, and for one row per
    shard its first words too.

    Sources without a weight get nothing, and a null source is a source of its
    own. Null and empty texts have no words. Rows with null or repeated ids are
    rows like others. The result depends only on the rows, the weights and ``seed``.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct(*keep).alias("row"), _origin().alias("origin"), count_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
    )
    rows = storage.write_table(rows, storage.fresh_dir(spark, "mix-sizes"))
    sources = rows.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights.select(_origin().alias("origin"), F.col("weight").cast("long").alias("weight")), "origin", "left")
    sources = storage.write_table(sources.fillna(0, ["weight"]), storage.fresh_dir(spark, "mix-sources"))
    sources = _with_targets(sources, most_repeats)

    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    quotas = apportion(sources.select(F.lit(0).alias("group"), F.col("origin").alias("party"), F.col("target").alias("claim"), blocks.alias("seats")))
    sources = sources.join(quotas.select(F.col("party").alias("origin"), F.col("won").alias("quota")), "origin", "left")
    # Shards grow with the square root of a source, as does their number.
    sources = sources.withColumn("shards", F.ceil(F.sqrt("source_size") / 16 + 1).cast("long"))
    sources = storage.write_table(sources, storage.fresh_dir(spark, "mix-quotas"))

    rows = rows.join(sources, "origin").withColumn("shard", F.pmod("place", "shards"))
    shards = rows.groupBy("origin", "shard").agg(F.sum("size").alias("claim"), F.max("quota").alias("seats"))
    quotas = apportion(shards.select(F.col("origin").alias("group"), F.col("shard").alias("party"), "claim", "seats"))
    quotas = quotas.select(F.col("group").alias("origin"), F.col("party").alias("shard"), "won", F.col("claim").alias("shard_size"))

    before = Window.partitionBy("origin", "shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).join(quotas, ["origin", "shard"], "left")
    words = F.least(F.col("won") * block_words, F.col("shard_size") * most_repeats)
    rest = F.greatest(F.lit(0), F.least("size", words % F.col("shard_size") - F.col("start")))
    taken = F.when(F.col("won") > 0, F.floor(words / F.col("shard_size")) * F.col("size") + rest).otherwise(0)
    return rows.select("row.*", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix, one row per repeat: the columns of ``mixed`` with ``copy`` from 0, and ``text`` cut where the mix ends.

    ``mixed`` comes from :func:`mix_documents` with ``text`` among the columns kept.
    """
    whole = F.floor(F.col("taken") / F.greatest("size", F.lit(1)))
    part = (F.col("taken") - whole * F.col("size")).cast("int")
    copies = F.sequence(F.lit(0), whole - F.when(part > 0, 0).otherwise(1))
    rows = mixed.where("taken > 0").withColumn("copy", F.explode(copies))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return rows.withColumn("text", F.when(F.col("copy") < whole, F.col("text")).otherwise(F.array_join(F.slice(words, 1, part), "")))


def apportion(parties: DataFrame) -> DataFrame:
    """``group, party, claim, won``: the ``seats`` of each group, dealt to its parties by highest quotients.

    ``parties`` has ``group, party, claim, seats``, the latter the same for a
    whole group. A party with s seats bids its claim divided by 2 s + 1 for the
    next one; of equal bids the smaller party's wins. Parties without a claim
    are left out. Seats that a party wins in any case are given at once, so
    about three bids per party are compared, however many seats there are.
    """
    group = Window.partitionBy("group")
    n = F.count(F.lit(1)).over(group)
    share = F.col("claim") / F.sum("claim").over(group)
    sure = F.floor(share * F.greatest(F.col("seats") - n / 2 - 1, F.lit(0)) + 0.5)
    parties = parties.where("claim > 0").select("*", sure.alias("sure"), F.floor(share * (n + 1) + 1).alias("more"))
    parties = parties.withColumn("open", F.col("seats") - F.sum("sure").over(group))
    bids = parties.withColumn("held", F.explode(F.sequence("sure", F.col("sure") + F.col("more"))))
    best = Window.partitionBy("group").orderBy((F.col("claim") / (2 * F.col("held") + 1)).desc(), "party")
    bids = bids.withColumn("won", (F.row_number().over(best) <= F.col("open")).cast("long"))
    return bids.groupBy("group", "party", "claim").agg((F.max("sure") + F.sum("won")).alias("won"))


def _origin() -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _with_targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """Share all words by weight; what is above a source's limit is shared again until none is."""
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit, full, open_weight = F.col("source_size") * most_repeats, 0, None
    is_full = F.col("weight") < 0
    while True:
        sums = sources.agg(F.sum(F.when(is_full, limit)).alias("full"), F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if (sums["full"] or 0, sums["open"] or 0) == (full, open_weight):
            break
        full, open_weight = sums["full"] or 0, sums["open"] or 0
        is_full = is_full | (exact("weight") * F.lit(total - full).cast("decimal(19,0)") > exact("source_size") * most_repeats * F.lit(open_weight).cast("decimal(10,0)"))
        is_full = F.when(F.col("weight") > 0, is_full).otherwise(False)
    shared = F.col("weight") * F.lit(float(total - full)) / max(open_weight, 1)
    return sources.withColumn("target", F.when(is_full, limit.cast("double")).otherwise(shared))
