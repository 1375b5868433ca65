"""Group documents whose word n-gram sets overlap, by blocked sparse matrix products.

Rows of the matrix are documents and columns are n-grams. Documents meet in a
block if they share one of 40 keys, each made of two min-hashes; two sets with
a Jaccard similarity of 0.75 share none with a probability below 1e-14. Within
a block, rows are multiplied with the columns of their rarest n-grams only:
a partner must have one of those to reach the overlap that the set sizes ask
for. Equal sets count as one row, so copies are never compared.

A block with many n-grams is cut into tiles, so one task never holds a whole
group. Every tile also gets a few documents of the block, its hubs. Documents
that reach the same hub are connected already; only the others meet the
remaining tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.llm.words import Words, mix, ranges, seen_before, slices, span_hashes, split_words, window_hashes
from mailnet.operators.graph import weakly_connected_components

KEYS = 40
#: N-grams of one tile of a block.
TILE_NGRAMS = 1_000_000
#: Expected number of hubs in a block of several tiles.
HUBS = 32
_LINKED = "block bigint, tile int, tiles int, doc_id bigint, root bigint, hub bigint, n bigint"
_SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"
_FACTORS = mix(np.arange(1, 2 * KEYS + 1, dtype=np.uint64)) | np.uint64(1)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    The set of a document holds its runs of ``size`` words, with A-Z in lower
    case; a shorter text gives its whole sequence, and one without words (or a
    null text) nothing. Documents link when their intersection has at least
    ``percent`` percent of their union, and ``component_id`` is the smallest
    id that links reach. A document without links, or with an empty set,
    gets its own id. ``percent`` must be 75 or more for the blocks to hold all
    links. Rows that repeat an id are compared like others and share a
    component; a row with a null id gets the component of the documents with
    its very set, if any. Other columns are ignored.
    """
    if percent < 75:
        raise ValueError("percent must be at least 75")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sketch = storage.write_table(
        docs.mapInArrow(lambda batches: _sketches(batches, size), _SKETCH), storage.fresh_dir(spark, "set-sketches")
    )
    sets = sketch.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("row"), F.first("keys").alias("keys"))
    keyed = sets.where("row is not null").select("row", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keyed.groupBy("key").agg(F.min("row").alias("block"), F.count("*").alias("rows")).where("rows > 1").select("key", "block")
    members = keyed.join(shared, "key").select("block", F.col("row").alias("doc_id")).distinct()
    sizes = sketch.groupBy("doc_id").agg(F.max("n_shingles").alias("n"))
    members = storage.write_table(members.join(sizes, "doc_id"), storage.fresh_dir(spark, "set-blocks"))
    linked = _linked(docs, _first_tiles(members), size, percent)
    linked = storage.write_table(linked, storage.fresh_dir(spark, "set-links"))
    links = linked.where("root != doc_id").select(F.col("doc_id").alias("src"), F.col("root").alias("dst"))
    rest = storage.write_table(_other_tiles(linked), storage.fresh_dir(spark, "set-tiles"))
    if not rest.isEmpty():
        across = _linked(docs, rest, size, percent).where("root != doc_id")
        links = links.unionByName(across.select(F.col("doc_id").alias("src"), F.col("root").alias("dst")))
    groups = weakly_connected_components(links).select(F.col("node").alias("row"), "component")
    found = sets.select("set_a", "set_b", "row").join(groups, "row", "left")
    found = found.select("set_a", "set_b", F.coalesce("component", "row").alias("component_id"))
    return sketch.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _first_tiles(members: DataFrame) -> DataFrame:
    """``block, tile, tiles, doc_id, marked``: the tile of every member, and each hub (``marked``) in all tiles."""
    large = members.groupBy("block").agg(F.ceil(F.sum("n") / TILE_NGRAMS).cast("int").alias("tiles"), F.count("*").alias("rows"))
    placed = members.join(large.where("tiles > 1"), "block", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    hub = (F.col("tiles") > 1) & (F.pmod(F.xxhash64("doc_id", "block"), F.col("rows")) < HUBS)
    placed = placed.select("block", "tiles", "doc_id", F.coalesce(hub, F.lit(False)).alias("marked"))
    tiles = F.when(F.col("marked"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(_own_tile()))
    return placed.select("block", F.explode(tiles).alias("tile"), "tiles", "doc_id", "marked")


def _own_tile() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")


def _other_tiles(linked: DataFrame) -> DataFrame:
    """Tiles in which documents apart from their block's main hub meet all others of the block.

    Here ``marked`` are the documents that reach the main hub.
    """
    spread = linked.where("tiles > 1").where(F.col("tile") == _own_tile())
    main = spread.where("hub is not null").groupBy("block", "hub").count()
    main = main.groupBy("block").agg(F.max_by("hub", F.struct("count", "hub")).alias("main"))
    spread = spread.join(main, "block", "left").select(
        "block", "tile", "tiles", "doc_id", "n", F.coalesce(F.col("hub") == F.col("main"), F.lit(False)).alias("marked")
    )
    apart = spread.where("not marked")
    groups = apart.groupBy("block").agg(F.ceil(F.sum("n") / TILE_NGRAMS).cast("int").alias("groups"))
    spread, apart = spread.join(groups, "block"), apart.join(groups, "block")
    group = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("groups")).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    met = spread.select("block", "tiles", "doc_id", "marked", "tile", every("groups").alias("group")).unionByName(
        apart.select("block", "tiles", "doc_id", "marked", every("tiles").alias("tile"), group.alias("group"))
    ).distinct()
    return met.select("block", (F.col("tile") + F.col("tiles") * F.col("group")).alias("tile"), F.lit(0).alias("tiles"), "doc_id", "marked")


def _linked(docs: DataFrame, tiles: DataFrame, size: int, percent: int) -> DataFrame:
    """Multiply every tile: each document with the first one of its component there."""
    # By hash, so that whole texts are not sorted.
    rows = docs.join(tiles.hint("shuffle_hash"), "doc_id").repartition("block", "tile").sortWithinPartitions("block", "tile", "doc_id")
    return rows.select("block", "tile", "tiles", "doc_id", "marked", "text").mapInArrow(lambda batches: _links(batches, size, percent), _LINKED)


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct n-gram hashes of some texts, by text, with the text each is from."""
    words: Words = split_words(texts, lower=True)
    hashes, owner, n = words.hashes(), words.text_of_word(), len(texts)
    starts, runs = window_hashes(words, hashes, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = span_hashes(hashes, words.first[:-1][short], words.first[1:][short])
    runs, owner = np.concatenate((runs, whole)), np.concatenate((owner[starts], short))
    order = np.argsort(owner, kind="stable")
    runs, owner = runs[order], owner[order]
    new = ~seen_before(runs, owner)
    return runs[new], owner[new], n


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            runs, owner, n = _shingles(part.column("text"), size)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.bincount(owner, minlength=n)
            sums, keys = np.zeros((2, n), np.uint64), np.zeros((n, KEYS), np.uint64)
            if len(runs):
                at = owner[first]
                for i in range(2):
                    sums[i, at] = np.add.reduceat(mix(runs + _FACTORS[i]), first)
                for i in range(KEYS):
                    low = [np.minimum.reduceat(runs * f, first) for f in _FACTORS[2 * i : 2 * i + 2]]
                    keys[at, i] = mix(low[0] + mix(low[1] + np.uint64(i)))
            bounds = pa.array(np.arange(0, KEYS * n + 1, KEYS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(counts.astype(np.int64)), *(pa.array(s.view(np.int64)) for s in sums),
                pa.ListArray.from_arrays(bounds, pa.array(keys.ravel().view(np.int64))),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def _links(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each tile; of a block's first tiles, if several, all rows with the least hub each one reaches."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for part in slices(batch):
                runs, owner, n = _shingles(part.column("text"), size)
                sets = np.split(runs, np.searchsorted(owner, np.arange(1, n)))
                yield from zip(*(part.column(c).to_pylist() for c in ("block", "tile", "tiles", "doc_id", "marked")), sets)

    for (block, tile, tiles), members in groupby(rows(), key=lambda row: row[:3]):
        ids, marked, sets = zip(*(row[3:] for row in members))
        ids, marked, sizes = np.array(ids, np.int64), np.array(marked), np.array([len(s) for s in sets])
        joined = marked if tiles == 0 else np.zeros(len(ids), bool)
        roots = link_block(list(sets), percent, joined)
        hub = np.full(len(ids), -1)
        if tiles > 1:
            hubs = np.flatnonzero(marked)[::-1]
            hub[roots[hubs]] = hubs  # of several hubs, the first one stays
            told = np.ones(len(ids), bool)
        else:
            told = (roots != np.arange(len(ids))) & np.isin(roots, roots[~joined])
        hub = hub[roots]
        if not told.any():
            continue
        yield pa.RecordBatch.from_arrays([
            *(pa.array(np.full(told.sum(), x), t) for x, t in ((block, pa.int64()), (tile, pa.int32()), (tiles, pa.int32()))),
            pa.array(ids[told]), pa.array(ids[roots[told]]), pa.array(ids[hub[told]], mask=hub[told] < 0), pa.array(sizes[told]),
        ], ["block", "tile", "tiles", "doc_id", "root", "hub", "n"])


def link_block(sets: list[np.ndarray], percent: int, joined: np.ndarray) -> np.ndarray:
    """For each set of a block, the first set of its component; ``joined`` ones are connected from the start.

    Sets are taken as rows of the product one after another. A row is left out
    while it lies in the largest component, since every pair of rows left out
    is then connected already; a large group of near-copies costs one row.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(sizes)))
    _, column, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    order = np.lexsort((column, frequency[column], owner))
    column = column[order]  # within each row, rare columns first
    by_column = np.argsort(column, kind="stable")
    members, heads = owner[by_column], np.concatenate(([0], np.cumsum(frequency)))
    marked = np.zeros(len(frequency), bool)
    root = np.arange(n)
    root[joined] = np.argmax(joined)

    def product(row: int) -> None:
        own = column[first[row] : first[row + 1]]
        rare = own[: len(own) - -(-len(own) * percent // 100) + 1]
        near = np.unique(members[ranges(heads[rare], frequency[rare])])
        near = near[(100 * sizes[near] >= percent * len(own)) & (percent * sizes[near] <= 100 * len(own)) & (root[near] != root[row])]
        if len(near):
            marked[own] = True
            hits = marked[column[ranges(first[near], sizes[near])]]
            common = np.add.reduceat(hits, np.concatenate(([0], np.cumsum(sizes[near])[:-1])), dtype=np.int64)
            marked[own] = False
            linked = near[100 * common >= percent * (sizes[near] + len(own) - common)]
            joined = np.unique(root[np.append(linked, row)])
            root[np.isin(root, joined)] = joined[0]

    todo, done = np.arange(n), 0
    while len(todo):
        left, largest = [], np.bincount(root[todo]).argmax() if done else -1
        fixed = done > 0
        for row in todo:
            if largest >= 0 and root[row] == root[largest]:
                left.append(row)
                continue
            product(row)
            done += 1
            if not fixed and done & (done - 1) == 0:
                largest = np.bincount(root).argmax()
        if fixed or not left:
            break
        todo = np.array(left)
    return root
