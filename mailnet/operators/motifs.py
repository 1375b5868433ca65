"""How mail follows on mail: counts of ordered pairs of transmissions close in time.

Pairs are never formed. For every address and every pair of addresses, running
counters tell how many earlier transmissions are still recent whenever another
follows. Time is cut into blocks as long as the window, and a transmission is
recent in two blocks at most, so each counter starts anew in every block and a
busy address is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SPOT = ["a", "b", "block", "at"]


def follow_up_counts(transmissions: DataFrame, window: timedelta = timedelta(hours=1)) -> DataFrame:
    """``motif, n``: pairs in which one transmission follows another within ``window``, by how they share addresses.

    If the first runs from a to b, and c is any third address, the second is a
    ``repeat`` (a to b), ``return`` (b to a), ``chain`` (b to c), ``fork`` (a to
    c), ``gather`` (c to b) or ``feed`` (c to a). The second is sent later than
    the first, not at the same instant. There is always one row per motif.
    ``transmissions`` has ``src, dst, sent_at`` without self-sends; rows without
    an instant do not count.
    """
    width = round(window.total_seconds() * 1_000_000)
    t, block = F.col("t"), F.col("block")
    # An address sees mail leave (way 0) and arrive (way 1), a pair sees it go either way.
    view = lambda a, b, way: F.struct(a.alias("a"), b.alias("b"), way.alias("way"))
    src, dst, no_one = F.col("src"), F.col("dst"), F.lit(None).cast("string")
    views = F.array(
        view(src, no_one, F.lit(0)), view(dst, no_one, F.lit(1)), view(F.least(src, dst), F.greatest(src, dst), (src > dst).cast("int")))
    own_block = t - F.pmod(t, F.lit(width))
    seen = transmissions.where("sent_at is not null").select("src", "dst", F.unix_micros("sent_at").alias("t"))
    seen = seen.select("src", "dst", "t", F.explode(F.array(own_block, own_block + width)).alias("block"))
    # Everything below happens within a block of an address or pair, so rows are dealt out once, before they multiply.
    seen = seen.select("t", "block", F.inline(views)).repartition("a", "b", "block")

    # A counter tells what changed before an instant: mail of the last block is there from the start and leaves later.
    event = lambda at, change, asked: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(asked).alias("asked"))
    events = F.when(t >= block, F.array(event(t, 1, 1))).otherwise(F.array(event(block - 1, 1, 0), event(t + width, -1, 0)))
    events = seen.select("a", "b", "way", "block", F.inline(events))
    of = lambda column, way: F.sum(F.when(F.col("way") == way, F.col(column)).otherwise(0))
    events = events.groupBy(_SPOT).agg(*(of(c, way).alias(f"{c}{way}") for c in ("change", "asked") for way in (0, 1)))

    before = Window.partitionBy("a", "b", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    events = events.select("b", "asked0", "asked1", *(F.sum(f"change{way}").over(before).alias(f"recent{way}") for way in (0, 1)))
    found = lambda is_pair, later, earlier: F.coalesce(F.sum(
        F.when(F.col("b").isNotNull() == is_pair, F.col(f"asked{later}") * F.col(f"recent{earlier}"))), F.lit(0))
    repeat, back = found(True, 0, 0) + found(True, 1, 1), found(True, 0, 1) + found(True, 1, 0)
    counts = {
        "repeat": repeat, "return": back, "chain": found(False, 0, 1) - back, "fork": found(False, 0, 0) - repeat,
        "gather": found(False, 1, 1) - repeat, "feed": found(False, 1, 0) - back,
    }
    totals = events.agg(*(n.alias(motif) for motif, n in counts.items()))
    return totals.select(F.inline(F.array(*(F.struct(F.lit(m).alias("motif"), F.col(m).alias("n")) for m in counts))))
