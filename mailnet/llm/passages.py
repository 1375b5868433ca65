"""Find word sequences that start earlier in the corpus, with sharded FM-indexes.

The least hash of any six words within a window is its anchor, so equal windows
have equal anchors wherever they stand. Stretches of text whose anchor occurs
more than once go to the shard of that anchor. Each shard holds a compressed
FM-index of its different stretches and searches every stretch backward in it.
A text is thus compared only with texts that share an anchor with it, and the
work grows with the corpus and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailnet import storage
from mailnet.llm.fm_index import FMIndex
from mailnet.llm.words import Words, mix, ranges, slices, span_hashes, split_words, window_hashes

ANCHOR_WORDS = 6
#: Words of one shard; an anchor with more stretches gets a larger shard.
SHARD_WORDS = 1_000_000
#: Anchors that occur more often are split further, by the windows around them.
COMMON_ANCHOR = 10_000


def repeated_words(docs: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for every row of ``docs`` (``doc_id, text``).

    ``text`` keeps, joined by one space, the words that lie in no window of
    ``size`` words whose sequence starts earlier too: in a document with a
    smaller id, or before in the same one. All windows are judged on the texts
    as given. A null text has no words. Rows with a null id keep all words and
    count as no earlier place; rows that repeat an id are taken as further
    copies of one document, of which none is earlier than another. Other
    columns are ignored.
    """
    if size < ANCHOR_WORDS:
        raise ValueError(f"windows need at least {ANCHOR_WORDS} words")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    anchors = docs.where("doc_id is not null").mapInArrow(lambda b: _anchors(b, size), "anchor bigint, doc_id bigint, n int")
    anchors = storage.write_table(anchors, storage.fresh_dir(spark, "anchors"))
    shared = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    shared = shared.select("anchor", (F.col("n") > COMMON_ANCHOR).alias("common"))
    listed = anchors.select("anchor", "doc_id").join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("common"), F.col("anchor"))).alias("rare"),
        F.collect_list(F.when(F.col("common"), F.col("anchor"))).alias("common"),
    )
    # Both joins keep all texts, so that Spark shuffles them once for the two.
    stretches = docs.join(listed, "doc_id", "left").select("doc_id", "text", "rare", "common").mapInArrow(
        lambda b: _stretches(b, size), "shard bigint, doc_id bigint, start int, n int, words binary"
    )
    found = stretches.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        lambda b: _search(b, size), "doc_id bigint, start int, n int"
    )
    found = found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("lengths"))
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "starts", "lengths").mapInArrow(
        lambda b: _kept(b, size), "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def _runs(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Anchor, first window and number of windows of each run of windows with one anchor; word hashes."""
    hashes = words.hashes()
    starts, grams = window_hashes(words, hashes, ANCHOR_WORDS)
    least = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    least[starts] = grams
    span, width = size - ANCHOR_WORDS + 1, 1
    while 2 * width <= span:
        least[: len(least) - width] = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least[: len(least) - span + width] = np.minimum(least[: len(least) - span + width], least[span - width :])
    owner, last = words.text_of_word(), np.repeat(words.first[1:], words.counts)
    windows = np.flatnonzero(np.arange(len(hashes)) + size <= last)
    anchor, text = least[windows], owner[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return anchor[first], windows[first], np.diff(np.append(first, len(windows))), hashes


def _anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            anchor, start, n, hashes = _runs(words, size)
            # A run in which six words recur may hold the same window twice.
            recurs = np.zeros(len(hashes) + size, bool)
            _, grams = window_hashes(Words(words.data, words.offsets, words.starts, words.ends, np.array([0, len(hashes)])), hashes, ANCHOR_WORDS)
            for back in range(1, size - ANCHOR_WORDS + 2):
                recurs[back : len(grams)] |= grams[back:] == grams[:-back]
            before = np.concatenate(([0], np.cumsum(recurs)))
            times = 1 + (before[start + n + size - ANCHOR_WORDS] > before[start])
            ids = part.column("doc_id").to_numpy()[words.text_of_word()[start]]
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(ids), pa.array(times.astype(np.int32))], ["anchor", "doc_id", "n"])


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Words of each run whose anchor occurs elsewhere, by shard.

    Of equal stretches in a batch only the earliest is searched; the others
    are known to start later, and are sent on without words.
    """
    for batch in batches:
        for part in slices(batch.filter(batch.column("rare").is_valid()), limit=4 << 20):
            words = split_words(part.column("text"))
            anchor, start, n, hashes = _runs(words, size)
            text = words.text_of_word()[start]
            key = mix(anchor + mix(text.astype(np.uint64)))
            listed = []
            for name in ("rare", "common"):
                lists = part.column(name)
                at = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                listed.append(np.isin(key, mix(lists.flatten().to_numpy().view(np.uint64) + mix(at.astype(np.uint64)))))
            rare, common = listed
            # Windows of a common anchor go to shards of their own.
            single = ranges(start[common], n[common])
            start, n = np.concatenate((start[rare], single)), np.concatenate((n[rare], np.ones(len(single), np.int64)))
            shard = np.concatenate((anchor[rare], span_hashes(hashes, single, single + size)))
            ids = part.column("doc_id").to_numpy()[words.text_of_word()[start]]
            place = start - words.first[words.text_of_word()[start]]

            content = span_hashes(hashes, start, start + n + size - 1)
            order = np.lexsort((place, ids, content))
            again = np.zeros(len(order), bool)
            again[order[1:]] = (content[order][1:] == content[order][:-1]) & ((ids[order][1:] != ids[order][:-1]) | (place[order][1:] != place[order][:-1]))
            lengths = np.where(again, 0, n + size - 1)
            packed = (hashes >> np.uint64(32)).astype(np.uint32)[ranges(start, lengths)]
            bounds = np.concatenate(([0], 4 * np.cumsum(lengths))).astype(np.int32)
            body = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard.view(np.int64)), pa.array(ids), pa.array(place.astype(np.int32)), pa.array(n.astype(np.int32)), body],
                ["shard", "doc_id", "start", "n", "words"],
            )


def _search(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Windows that start earlier, shard after shard."""
    names, held, n_words = ["doc_id", "start", "n"], [], 0
    for batch in batches:
        known = batch.filter(pc.equal(pc.binary_length(batch.column("words")), 0))
        if len(known):
            yield known.select(names)
        batch = batch.filter(pc.greater(pc.binary_length(batch.column("words")), 0))
        if not len(batch):
            continue
        if n_words > SHARD_WORDS:
            # Close the shard where the anchor changes.
            shard = batch.column("shard").to_numpy()
            change = np.flatnonzero(shard != held[-1].column("shard")[-1].as_py())
            cut = int(change[0]) if len(change) else len(shard)
            held.append(batch.slice(0, cut))
            if cut == len(shard):
                continue
            yield _earlier_windows(held, size)
            held, n_words, batch = [], 0, batch.slice(cut)
        held.append(batch)
        n_words += batch.column("words").nbytes // 4
    if held:
        yield _earlier_windows(held, size)


def _earlier_windows(held: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held)
    ids, start, n = (rows.column(c).to_numpy() for c in ("doc_id", "start", "n"))
    symbols = np.concatenate([np.frombuffer(b"".join(c.to_pylist()), np.uint32) for c in rows.column("words").chunks])
    lengths = n.astype(np.int64) + size - 1
    first = np.cumsum(lengths) - lengths
    order = np.lexsort((start, ids))
    ids, start, lengths, first = ids[order], start[order].astype(np.int64), lengths[order], first[order]

    # Equal stretches stand in the index once, at their earliest place. Places
    # in the index are in the order of documents and of words within them.
    content = span_hashes(mix(symbols.astype(np.uint64)), first, first + lengths)
    _, earliest, which = np.unique(content, return_index=True, return_inverse=True)
    model = earliest[which]
    copies = (ids[model] != ids) | (start[model] != start)
    kept = np.sort(earliest)
    index = FMIndex(symbols[ranges(first[kept], lengths[kept])], lengths[kept], size)
    n = lengths[kept] - size + 1
    windows, stretch = ranges(index.starts, n), np.repeat(np.arange(len(kept)), n)
    before = index.first_places(windows, size)
    other = np.searchsorted(index.starts, before, "right") - 1
    place = start[kept][stretch] + windows - index.starts[stretch]
    place_before = start[kept][other] + before - index.starts[other]
    owner, owner_before = ids[kept][stretch], ids[kept][other]
    hit = (owner_before < owner) | ((owner_before == owner) & (place_before < place))
    columns = (
        np.concatenate((owner[hit], ids[copies])),
        np.concatenate((place[hit], start[copies])).astype(np.int32),
        np.concatenate((np.ones(hit.sum(), np.int64), lengths[copies] - size + 1)).astype(np.int32),
    )
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n"])


def _kept(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut the covered words out of each text."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            lists = part.column("starts")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            start = lists.flatten().to_numpy() + np.repeat(words.first[:-1], counts)
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + part.column("lengths").flatten().to_numpy() + size - 1, -1)
            left = np.flatnonzero(np.cumsum(change[:-1]) == 0)

            owner = words.text_of_word()
            spaced = np.ones(len(left), bool)  # all but the last word left of a text are followed by a space
            spaced[:-1] = owner[left][1:] == owner[left][:-1]
            spaced[-1:] = False
            data = np.append(words.data, np.uint8(32))
            data[words.ends[left][spaced]] = 32
            lengths = words.ends[left] - words.starts[left] + spaced
            per_text = np.bincount(owner[left], minlength=len(part))
            bounds = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(per_text)))]
            text = pa.StringArray.from_buffers(
                len(part), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[ranges(words.starts[left], lengths)])
            )
            removed = words.counts - per_text
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)), text],
                ["doc_id", "n_words", "n_removed", "text"],
            )
