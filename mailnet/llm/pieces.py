"""Encode texts as vocabulary pieces by Unigram Viterbi, and decode them.

The vocabulary of a SentencePiece model becomes a double-array trie over
bytes. Each distinct word of a batch is segmented once; all of them advance
through the trie and through the Viterbi table together. Characters without a
piece fall back to the byte pieces, so every text can be restored exactly.

A vocabulary of merges has no probabilities, only the order in which its pieces
were merged, the most frequent first. By Zipf's law a piece's frequency falls in
proportion to its rank, which gives the log scores that Unigram needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from mailnet.llm.words import Words, ranges, slices

_MARK = "▁"  # stands for a space inside pieces
_SPACE = 32
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in a double-array trie: from node ``s``, byte ``b`` leads to ``base[s] + b`` if ``check`` there is ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends at a node, or -1
    scores: np.ndarray
    byte_ids: np.ndarray
    alone: np.ndarray  # bytes that no longer piece holds, so that words end around them
    data: np.ndarray  # the bytes of all pieces, one after another
    offsets: np.ndarray


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read pieces and log scores of a SentencePiece model with byte fallback; see :func:`log_scores`."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    byte_ids = np.full(256, -1, np.int32)
    texts, pieces = [b""] * len(ids), {}
    for i in ids:
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[1:-1], 16)
            byte_ids[value], texts[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = model.id_to_piece(i).replace(_MARK, " ").encode()
            pieces[texts[i]] = i
    return build_vocabulary(pieces, texts, log_scores(np.array([model.get_score(i) for i in ids])), byte_ids)


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities as they are; merge ranks, which are whole numbers from 0 down, by Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    return -np.log(1 - scores) - np.log(np.sum(1 / np.arange(1, len(scores) + 1)))


def build_vocabulary(pieces: dict[bytes, int], texts: list[bytes], scores: np.ndarray, byte_ids: np.ndarray) -> Vocabulary:
    """Lay out a trie of ``pieces``; ``texts`` has the bytes of every id."""
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary needs a piece for every byte")
    if spanning := [t for t in pieces if b" " in t.lstrip(b" ")]:
        raise ValueError(f"pieces span words: {spanning[:3]}")
    keys = sorted(pieces)
    size = 512 + 2 * sum(map(len, keys))
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used, free = bytearray(size), 1
    used[0] = 1
    todo = [(0, 0, len(keys), 0)] if keys else []
    while todo:
        node, low, high, depth = todo.pop()
        if len(keys[low]) == depth:
            piece[node] = pieces[keys[low]]
            low += 1
        children: dict[int, list[int]] = {}
        for i in range(low, high):
            children.setdefault(keys[i][depth], [i, i])[1] = i + 1
        if not children:
            continue
        codes = list(children)
        free = used.find(0, free)
        at = used.find(0, max(free, codes[0]))
        while any(used[at - codes[0] + c] for c in codes):
            at = used.find(0, at + 1)
        base[node] = at - codes[0]
        for code, (first, last) in children.items():
            child = base[node] + code
            used[child], check[child] = 1, node
            todo.append((int(child), first, last, depth + 1))
    alone = np.ones(256, bool)
    alone[list({b for key in keys if len(key) > 1 for b in key})] = False
    alone[128:] = alone[_SPACE] = False
    end = len(used.rstrip(b"\0")) + 256
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    return Vocabulary(base[:end], check[:end], piece[:end], scores, byte_ids, alone, np.frombuffer(b"".join(texts), np.uint8), offsets)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, pieces, restored`` for every row of ``docs`` (``doc_id, text``).

    ``pieces`` holds the ids with the highest total score; of equal ones, the
    first piece in which they differ is the longer one's. ``restored`` tells
    whether decoding gives the text back. A null or empty text has no pieces.
    Ids may be null or repeat. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                texts = pc.fill_null(part.column("text"), "")
                ids = encode(texts, shared.value)
                same = pc.equal(decode(ids, shared.value), texts.cast(pa.large_binary()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, same], ["doc_id", "pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, pieces array<int>, restored boolean")


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, text`` from ``doc_id, pieces``; bytes that are not UTF-8 become U+FFFD, and null pieces an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.decode("utf-8", "replace") for t in decode(batch.column("pieces"), shared.value).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return docs.select("doc_id", "pieces").mapInArrow(decoded, "doc_id bigint, text string")


def encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Piece ids of each text, which starts with an added space unless it is empty."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    filled = np.diff(offsets) > 0
    data = np.insert(data, (offsets[:-1] - offsets[0])[filled], _SPACE)
    offsets = offsets - offsets[0] + np.concatenate(([0], np.cumsum(filled)))

    # A word takes the spaces before it along, since pieces may hold both.
    starting = (data == _SPACE) | vocabulary.alone[data]
    starting[1:] &= (data[:-1] != _SPACE) | vocabulary.alone[data[1:]]
    starting[1:] |= vocabulary.alone[data[:-1]]
    starting[offsets[:-1][filled]] = True
    starts = np.flatnonzero(starting)
    ends = np.append(starts[1:], len(data))
    hashes = Words(data, offsets, starts, ends, starts).hashes()
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)

    lengths = (ends - starts)[first]
    ids, at = best_pieces(data[ranges(starts[first], lengths)], np.concatenate(([0], np.cumsum(lengths))), vocabulary)
    sizes = np.diff(at)
    chosen = ids[ranges(at[:-1][which], sizes[which])]
    bounds = np.concatenate(([0], np.cumsum(sizes[which])))[np.searchsorted(starts, offsets)]
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(chosen))


def best_pieces(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best piece ids of many words at once, and where each word's ids begin."""
    v, n = vocabulary, len(data)
    offsets = offsets.astype(np.int32 if n < 1 << 30 else np.int64)
    word_end = np.repeat(offsets[1:], np.diff(offsets))
    begin = np.flatnonzero((data & 0xC0) != 0x80).astype(offsets.dtype)  # first bytes of characters
    width = np.diff(np.append(begin, begin.dtype.type(n)))

    found = []  # (start, end, piece) of every piece that occurs
    start, node, depth = begin, np.zeros(len(begin), np.int32), 0
    single = np.zeros(n, bool)
    widths = np.zeros(n, offsets.dtype)
    widths[begin] = width
    while len(start):
        step = v.base[node] + data[start + depth]
        alive = v.check[step] == node
        if depth == 0:
            alive &= step != 0
        start, node, depth = start[alive], step[alive], depth + 1
        ending = v.piece[node] >= 0
        found.append((start[ending], start[ending] + depth, v.piece[node[ending]]))
        if depth <= 4:  # the longest character
            single[found[-1][0][widths[found[-1][0]] == depth]] = True
        inside = start + depth < word_end[start]
        start, node = start[inside], node[inside]
    missing = begin[~single[begin]]
    found.append((missing, missing + widths[missing], np.full(len(missing), -1, np.int32)))
    start, end, piece = (np.concatenate(x) for x in zip(*found))

    # A word's edges are taken by their distance from its start, in all words at once.
    distance = start - np.repeat(offsets[:-1], np.diff(offsets))[start]
    if len(distance) and distance.max() < 1 << 16:
        distance = distance.astype(np.uint16)  # sorted much faster
    order = np.argsort(distance, kind="stable")
    start, end, piece = start[order], end[order], piece[order]
    score = np.where(piece >= 0, v.scores[piece], v.scores.min() - _UNKNOWN_PENALTY)
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    best = np.full(n + len(offsets), -np.inf)  # by position; each word has one more than bytes
    best[offsets[:-1] + np.arange(len(offsets) - 1)] = 0
    back = np.zeros(len(best), np.int64)
    source, target = start + word[start], end + word[start]
    cuts = np.concatenate(([0], np.cumsum(np.bincount(distance)))) if len(distance) else [0]
    for a, b in zip(cuts, cuts[1:]):
        reached = best[source[a:b]] + score[a:b]
        better = np.flatnonzero(reached > best[target[a:b]])
        best[target[a:b][better]] = reached[better]
        back[target[a:b][better]] = a + better

    ids = np.full(n, -1, np.int32)
    last = offsets[1:] + np.arange(len(offsets) - 1)
    last = last[np.diff(offsets) > 0]
    while len(last):
        edge = back[last]
        known = piece[edge] >= 0
        ids[start[edge[known]]] = piece[edge[known]]
        raw = edge[~known]
        spelled = ranges(start[raw], end[raw] - start[raw])
        ids[spelled] = v.byte_ids[data[spelled]]
        last = source[edge]
        last = last[start[edge] > offsets[:-1][word[start[edge]]]]
    used = np.flatnonzero(ids >= 0)
    return ids[used], np.searchsorted(used, offsets)


def decode(pieces: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes each list of ids stands for, without the space added in front."""
    v = vocabulary
    counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
    ids = pieces.flatten().to_numpy(zero_copy_only=False)
    sizes = v.offsets[ids + 1] - v.offsets[ids]
    data = v.data[ranges(v.offsets[ids], sizes)]
    bounds = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
    filled = np.flatnonzero(np.diff(bounds) > 0)
    added = bounds[filled][data[bounds[filled]] == _SPACE]
    data = np.delete(data, added)
    bounds = (bounds - np.searchsorted(added, bounds)).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
