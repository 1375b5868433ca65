"""Counts that describe each text, taken in one pass over the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailnet.llm.words import Words, mix, ranges, repeated, seen_before, slices, span_hashes, split_words, window_hashes

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_lines",
)
SCHEMA = "doc_id bigint, source string, " + "".join(f"{c} bigint, " for c in COUNTS) + (
    "sketch bigint, line_hashes array<bigint>, line_words array<int>"
)
#: Least hashes kept per line.
LINE_SKETCH = 4
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?.,;:'\"()[]{}-_=+/\\@^~`", np.uint8))
_NORMAL = np.arange(256, dtype=np.uint8)  # lower case, and 0 for every digit
_NORMAL[65:91] += 32
_NORMAL[48:58] = 48


def measure_texts(docs: DataFrame, line_sketches: bool = False) -> DataFrame:
    """One row of counts per row of ``docs`` (``doc_id, source, text``).

    A null text has no words and one empty line. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words
    inside five-word runs that the text holds more than once. ``line_hashes``
    has one hash per line, blind to letter case, digits and spacing (0: no
    word), and ``sketch`` is the least hash of all five-word runs, which
    near-copies mostly share. With ``line_sketches``, a column of that name has
    several least hashes per line, of its three-word runs; a line with few
    changed words mostly shares one of them with the original.
    """
    schema = SCHEMA + (", line_sketches array<array<bigint>>" if line_sketches else "")
    return docs.select("doc_id", "source", "text").mapInArrow(lambda b: _measured(b, line_sketches), schema)


def _measured(batches: Iterator[pa.RecordBatch], line_sketches: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            counts, sketch, lines = _counts(words)
            columns = [part.column("doc_id"), part.column("source")]
            columns += [pa.array(counts[c].astype(np.int64)) for c in COUNTS]
            columns += [pa.array(sketch.view(np.int64)), *lines]
            names = ["doc_id", "source", *COUNTS, "sketch", "line_hashes", "line_words"]
            if line_sketches:
                columns.append(pa.ListArray.from_arrays(lines[0].offsets, _line_sketches(words)))
                names.append("line_sketches")
            yield pa.RecordBatch.from_arrays(columns, names)


def _counts(words: Words) -> tuple[dict[str, np.ndarray], np.ndarray, list[pa.Array]]:
    data, offsets, n = words.data, words.offsets, len(words.first) - 1
    per_text = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])
    letters = np.ones(len(data), bool)
    letters[(data >= 0x80) & (data < 0xC0)] = False  # later bytes of a character
    letters[(data == 32) | ((data >= 9) & (data <= 13))] = False
    counts = {
        "n_words": words.counts, "word_chars": per_text(letters), "n_symbols": per_text(_SYMBOLS[data]),
        "n_upper": per_text((data >= 65) & (data <= 90)), "n_digits": per_text((data >= 48) & (data <= 57)),
        "n_marks": per_text(_MARKS[data]),
    }
    hashes, owner = words.hashes(), words.text_of_word()
    again = seen_before(hashes, owner)
    counts["n_distinct_words"] = words.counts - np.bincount(owner[again], minlength=n)

    starts, runs = window_hashes(words, hashes, 5)
    many = repeated(runs, owner[starts])
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, starts[many], 1)
    np.add.at(cover, starts[many] + 5, -1)
    counts["n_repeat_words"] = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n)
    sketch = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    if len(starts):
        groups = np.flatnonzero(np.diff(owner[starts], prepend=-1))
        sketch[owner[starts][groups]] = np.minimum.reduceat(runs, groups)

    owner, first, last, begin, end = _line_bounds(words)
    filled = last > first
    exact = Words(data, offsets, begin, end, words.first).hashes()
    dup = seen_before(exact[filled], owner[filled])
    counts["n_dup_lines"] = np.bincount(owner[filled][dup], minlength=n)
    counts["n_lines"] = np.bincount(owner, minlength=n)
    return counts, sketch, _line_lists(words, owner, first, last)


def list_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_hashes, line_words`` as in :func:`measure_texts`, without the counts."""
    return docs.select("doc_id", "text").mapInArrow(_listed, "doc_id bigint, line_hashes array<bigint>, line_words array<int>")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            lines = _line_lists(words, *_line_bounds(words)[:3])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lines], ["doc_id", "line_hashes", "line_words"])


def _line_bounds(words: Words) -> tuple[np.ndarray, ...]:
    """Text, first and last word, and first and last byte of every line."""
    feeds = np.flatnonzero(words.data == 10)
    begin = np.sort(np.concatenate((words.offsets[:-1], feeds + 1)))
    end = np.sort(np.concatenate((words.offsets[1:], feeds)))
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(np.searchsorted(feeds, words.offsets)) + 1)
    return owner, np.searchsorted(words.starts, begin), np.searchsorted(words.starts, end), begin, end


def _line_sketches(words: Words) -> pa.Array:
    """Least hashes of the three-word runs of every line with a word; a shorter line is one run."""
    _, first, last, _, _ = _line_bounds(words)
    filled = last > first
    bounds = np.concatenate(([0], np.cumsum(LINE_SKETCH * filled))).astype(np.int32)
    first, last = first[filled], last[filled]
    n = np.maximum(last - first - 2, 1)
    starts = ranges(first, n)
    runs = span_hashes(words.hashes(), starts, np.minimum(starts + 3, np.repeat(last, n)))
    least = np.zeros((len(first), LINE_SKETCH), np.uint64)
    for k in range(LINE_SKETCH if len(first) else 0):
        least[:, k] = np.minimum.reduceat(mix(runs + np.uint64(k)), np.cumsum(n) - n)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(least.ravel().view(np.int64)))


def _line_lists(words: Words, owner: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    normal = Words(_NORMAL[words.data], words.offsets, words.starts, words.ends, words.first).hashes()
    same = np.where(last > first, span_hashes(normal, first, last), np.uint64(0))
    bounds = pa.array(np.searchsorted(owner, np.arange(len(words.first))).astype(np.int32))
    return [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (same.view(np.int64), (last - first).astype(np.int32))]
