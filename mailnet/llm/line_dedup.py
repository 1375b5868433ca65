"""Delete passages of whole lines that an earlier document already has.

Each short run of lines points to the first document that holds it, so
overlapping documents are found without listing all pairs, however many share a
run. The later document is aligned with the earlier one by patience diff, and
the blocks of lines that both have in the same order are deleted from the later
one. What is left of both is aligned again, until no block is found, so blocks
that moved are deleted too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.llm.measures import list_lines
from mailnet.llm.words import seen_before, span_hashes


def common_blocks(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``doc_id, n_lines, removed_lines`` for every distinct id of ``docs`` (``doc_id, text``).

    ``removed_lines`` numbers, from 0, the lines of blocks that an earlier
    document (smaller id) has as well. A block is a run of lines, equal but for
    letter case, digits and spacing, that has at least ``least_words`` words;
    lines without words may lie between them and stay. Partners of a document are the first
    holders of its shortest runs of lines with ``least_words`` words, so every
    line of a block has a partner that holds it within such a run. Lines
    repeated within one document stay. Null or empty texts have no blocks, rows
    with a null id are left out, and of rows that repeat an id the one whose
    lines sort first counts. Other columns are ignored.
    """
    spark = docs.sparkSession
    measured = list_lines(docs.where("doc_id is not null"))
    lines = measured.groupBy("doc_id").agg(F.min(F.struct("line_hashes", "line_words")).alias("l")).select("doc_id", "l.*")
    lines = storage.write_table(lines, storage.fresh_dir(spark, "document-lines"))
    runs = lines.mapInArrow(lambda batches: _runs(batches, least_words), "doc_id bigint, run bigint")
    runs = storage.write_table(runs, storage.fresh_dir(spark, "line-runs"))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.count("*").alias("n")).where("n > 1").select("run", "earlier")
    pairs = runs.join(first, "run").where("earlier < doc_id").select("doc_id", "earlier").distinct()
    partners = lines.select(F.col("doc_id").alias("earlier"), F.col("line_hashes").alias("earlier_lines"))
    found = pairs.join(partners, "earlier").join(lines, "doc_id").select("doc_id", "line_hashes", "line_words", "earlier_lines")
    removed = found.mapInArrow(lambda batches: _aligned(batches, least_words), "doc_id bigint, removed array<int>")
    removed = removed.groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed_lines"))
    return lines.select("doc_id", F.size("line_hashes").alias("n_lines")).join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")
    )


def _runs(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The shortest run with ``least_words`` words from each line on, and up to each line; lines without words aside.

    Runs from a line on miss the last lines of a block, and runs up to a line
    its first ones; together they cover it. Of equal runs in one document the
    first counts.
    """
    for batch in batches:
        lists = batch.column("line_hashes")
        counts = lists.value_lengths().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(counts)), counts)
        hashes, words = lists.flatten().to_numpy(), batch.column("line_words").flatten().to_numpy()
        filled = hashes != 0
        hashes, words, owner = hashes[filled].view(np.uint64), words[filled], owner[filled]
        total, n = np.concatenate(([0], np.cumsum(words, dtype=np.int64))), len(owner)
        start = np.concatenate((np.arange(n), np.searchsorted(total, total[1:] - least_words, "right") - 1))
        stop = np.concatenate((np.searchsorted(total, total[:-1] + least_words), np.arange(1, n + 1)))
        inside = (start >= 0) & (stop <= n)
        start, stop = start[inside], stop[inside]
        inside = owner[start] == owner[stop - 1]
        start, stop = np.divmod(np.unique(start[inside] * (n + 1) + stop[inside]), n + 1)
        run = span_hashes(hashes, start, stop)
        new = ~seen_before(run, owner[start])
        ids = batch.column("doc_id").to_numpy()[owner[start[new]]]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(run[new].view(np.int64))], ["doc_id", "run"])


def _aligned(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, removed = [], []
        for doc_id, lines, words, earlier in zip(*(c.to_pylist() for c in batch.columns)):
            ids.append(doc_id)
            removed.append(shared_lines(lines, words, earlier, least_words))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(removed, pa.list_(pa.int32()))], ["doc_id", "removed"])


def shared_lines(later: list[int], words: list[int], earlier: list[int], least_words: int) -> list[int]:
    """Lines of ``later``, blank ones aside, in blocks that a patience diff aligns with ``earlier``.

    Both texts are aligned anew without the blocks found so far, until none of
    ``least_words`` words is left. A line of ``earlier`` is matched only once.
    """
    at = [i for i, line in enumerate(later) if line]
    a: list = [later[i] for i in at]
    b: list = [line for line in earlier if line]
    found: list[int] = []
    while True:
        blocks: list[list[tuple[int, int]]] = []
        for i, j in patience(a, b):
            if not blocks or blocks[-1][-1] != (i - 1, j - 1):
                blocks.append([])
            blocks[-1].append((i, j))
        blocks = [block for block in blocks if sum(words[at[i]] for i, _ in block) >= least_words]
        if not blocks:
            return sorted(found)
        for i, j in (pair for block in blocks for pair in block):
            found.append(at[i])
            a[i], b[j] = ("later", i), ("earlier", j)  # equal to nothing


def patience(a: list, b: list) -> list[tuple[int, int]]:
    """Index pairs of equal items, in order in both lists.

    Items that both ranges hold once are lined up by their longest increasing
    run, and matches are extended both ways. The gaps between them are aligned
    alike. In a gap without such items, equal items are lined up by the order
    in which they recur.
    """
    pairs: list[tuple[int, int]] = []
    ranges = [(0, len(a), 0, len(b))]
    while ranges:
        a0, a1, b0, b1 = ranges.pop()
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: j for j, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        anchors = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place]
        if not anchors:
            place = {x: j for j, x in enumerate(_numbered(b[b0:b1]), b0)}
            anchors = [(i, place[x]) for i, x in enumerate(_numbered(a[a0:a1]), a0) if x in place]
        if not anchors:
            continue
        for i, j in _increasing(anchors):
            if i < a0 or j < b0:  # the last match reached beyond it
                continue
            first, other = i, j
            while first > a0 and other > b0 and a[first - 1] == b[other - 1]:
                first, other = first - 1, other - 1
            ranges.append((a0, first, b0, other))
            while i < a1 and j < b1 and a[i] == b[j]:
                i, j = i + 1, j + 1
            pairs += zip(range(first, i), range(other, j))
            a0, b0 = i, j
        ranges.append((a0, a1, b0, b1))
    return sorted(pairs)


def _numbered(items: list) -> list[tuple]:
    """Every item with the number of times it came before."""
    seen: Counter = Counter()
    return [(x, (seen.update((x,)), seen[x])[1]) for x in items]


def _increasing(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs that rises in both places."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(anchors):
        at = bisect_left(tops, j)
        tops[at : at + 1], ends[at : at + 1] = [j], [n]
        before.append(ends[at - 1] if at else -1)
    run, n = [], ends[-1] if ends else -1
    while n >= 0:
        run.append(anchors[n])
        n = before[n]
    return run[::-1]
