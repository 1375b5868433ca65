"""Find addresses that probably belong to one person.

Local parts that are one typing slip apart share a key: the text around a
replaced character, the text with two neighbours in order, or one of them is
the other without a character. All local parts with one key are alike, so it is
enough to link each to the first, and candidates are never compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet.operators.graph import checkpoint, weakly_connected_components


def alias_groups(nodes: DataFrame, least_chars: int = 6) -> DataFrame:
    """``node, alias_group`` of every address in ``nodes`` (``node``) that is like another one.

    Two addresses are alike if their local parts are equal but for case, or if
    both have at least ``least_chars`` characters and one slip apart: one
    character added, dropped or replaced, or two neighbours swapped. Slips with
    a digit do not count, since numbered accounts differ on purpose. Likeness
    carries over, and a group is named by its smallest address.
    """
    named = checkpoint(nodes.select("node", F.lower(F.substring_index("node", "@", 1)).alias("local")).distinct())
    locals_ = named.select("local").distinct()
    long = locals_.where(F.char_length("local") >= least_chars)

    size = F.char_length("local")
    char = lambda i: F.substring(F.col("local"), i, F.lit(1))
    before, after = (lambda i: F.substring(F.col("local"), F.lit(1), i - 1)), (lambda i, n: F.substring(F.col("local"), i + n, size))
    spots = long.select("local", F.explode(F.sequence(F.lit(1), size)).alias("i"))
    a, b = char(F.col("i")), char(F.col("i") + 1)
    spots = spots.where(~_is_digit(a)).select(
        "local", "i", F.concat(before(F.col("i")), after(F.col("i"), 1)).alias("rest"),
        F.when((b != "") & ~_is_digit(b), F.concat(before(F.col("i")), F.least(a, b), F.greatest(a, b), after(F.col("i"), 2))).alias("swapped"),
    )
    shorter = spots.join(long.select(F.col("local").alias("rest")), "rest").select(F.col("local").alias("src"), F.col("rest").alias("dst"))
    made = lambda slip, key: F.struct(F.lit(slip).alias("slip"), F.col(key).alias("key"))
    keys = spots.select("local", "i", F.inline(F.array(made("replaced", "rest"), made("swapped", "swapped")))).where("key is not null")
    first = keys.groupBy("slip", "i", "key").agg(F.min("local").alias("dst"), F.max("local").alias("last")).where("dst != last")
    linked = keys.join(first, ["slip", "i", "key"]).where("local != dst").select(F.col("local").alias("src"), "dst")

    groups = weakly_connected_components(linked.unionByName(shorter).distinct())
    named = named.join(groups.withColumnRenamed("node", "local"), "local", "left").withColumn("group", F.coalesce("component", "local"))
    sizes = named.groupBy("group").agg(F.min("node").alias("alias_group"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(sizes, "group").select("node", "alias_group")


def _is_digit(char: Column) -> Column:
    return char.between("0", "9")
