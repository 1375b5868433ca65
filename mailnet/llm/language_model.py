"""Score texts with an interpolated modified Kneser-Ney n-gram model.

Spark counts the longest runs of tokens first, combined within each task
before the shuffle. Merged runs then give the counts of the runs one token
shorter, down to single tokens. The model is a set of files in the shared
folder: sorted arrays of hashes with their counts. Workers map the files into
memory and never load the model as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailnet import storage
from mailnet.llm import hash_files
from mailnet.llm.words import mix, slices, sorted_order, split_words

#: Tokens of each run that the model counts.
ORDER = 3
#: Hashes that stand for the start and the end of a text. They differ in high bits, which sort fast.
START, END = np.uint64(2 << 40), np.uint64(1 << 40)
#: Runs that a task combines at once.
COMBINED_RUNS = 4_000_000
_SCHEMA = "part int, n_runs int, n_tokens int, runs binary, length int, run_file string, context_file string, kinds array<bigint>"
_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]


@dataclass(frozen=True)
class Level:
    """Counts of all runs of one length: files by part, and what holds for the corpus as a whole.

    A context is a run without its last token. Its file has how often it occurs
    and how many different tokens follow it once, twice and more often.
    """

    runs: dict[int, str]
    contexts: dict[int, str]
    discounts: tuple[float, ...]


@dataclass(frozen=True)
class Model:
    """``levels[n - 1]`` holds runs of n tokens; the other fields describe single tokens."""

    levels: tuple[Level, ...]
    parts: int
    train_tokens: int
    distinct_tokens: int
    token_kinds: int  # sum of the counts of single tokens: different tokens before each
    rest: float  # weight of the even distribution over all known tokens and one unknown


@dataclass
class Runs:
    """Runs of tokens by column, their counts at their own length, and how often each occurs in the corpus."""

    tokens: list[np.ndarray]
    counts: np.ndarray
    uses: np.ndarray

    def take(self, rows) -> Runs:
        return Runs([t[rows] for t in self.tokens], self.counts[rows], self.uses[rows])


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Chen and Goodman's discounts for counts 0, 1, 2 and above, from how many items have each count.

    Where a needed number is 0, a discount is half of its count.
    """
    y = n1 / (n1 + 2 * n2) if n1 else 0
    found = [k - (k + 1) * y * b / a if a and b and y else k / 2 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return (0.0, *(min(max(d, 0.01), k) for k, d in enumerate(found, 1)))


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """Count the runs of up to ``order`` tokens of ``texts`` (column ``text``; null counts as empty).

    Tokens are words with A-Z in lower case, and one end per text. Runs of full
    length count as often as they occur, and shorter ones once per different
    token before them; those at a text's start have none and keep their count.
    Without any text, the model knows no token and gives each the same probability.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = texts.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    folder = storage.fresh_dir(spark, "language-model")
    runs = texts.select("text").mapInArrow(lambda b: _count(b, order, parts), _SCHEMA)
    for length in range(order, 0, -1):
        runs = runs.repartitionById(parts, "part").mapInArrow(lambda b, n=length: _merge(b, n, parts, folder), _SCHEMA)
    stored = runs.select("part", "length", "run_file", "context_file", "kinds").collect()  # one row per part and length

    levels, sums = [], []
    for length in range(1, order + 1):
        own = [r for r in stored if r["length"] == length]
        sums.append([sum(r["kinds"][k] for r in own) for k in range(7)])
        levels.append(Level({r["part"]: r["run_file"] for r in own}, {r["part"]: r["context_file"] for r in own}, discounts(*sums[-1][:4])))
    once, twice, _, _, distinct, kinds, uses = sums[0]
    less = levels[0].discounts
    taken = less[1] * once + less[2] * twice + less[3] * (distinct - once - twice)
    return Model(tuple(levels), parts, uses, distinct, kinds, taken / kinds if kinds else 1.0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id, text``) under ``model``.

    ``n_tokens`` counts the words and one end, ``n_known`` those that training
    saw. ``base_score`` is the add-one-half unigram estimate and ``score`` that
    of the Kneser-Ney model. A null text is one end. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _score(b, model), "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    )


def _tokens(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Every token with the ``order - 1`` before it, by column, and where each text's tokens begin."""
    words = split_words(texts, lower=True)
    last = np.insert(words.hashes() >> np.uint64(16), words.first[1:], END)
    first = words.first[:-1] + np.arange(len(texts))
    place = np.arange(len(last)) - np.repeat(first, words.counts + 1)
    before = [np.where(place >= k, np.roll(last, k), START) for k in range(order - 1, 0, -1)]
    return [*before, last], first


def _keys(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run's context, which decides its part, and of the whole run. A single token is its own context."""
    context = mix(tokens[0])
    for column in tokens[1:-1]:
        context = mix(context * np.uint64(3) + mix(column))
    return context, mix(context * np.uint64(3) + mix(tokens[-1]))


def _part(contexts: np.ndarray, parts: int) -> np.ndarray:
    return ((contexts >> np.uint64(48)) * np.uint64(parts)) >> np.uint64(16)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1])))


def _combine(held: list[Runs]) -> Runs:
    """Sum the counts of equal runs."""
    runs = Runs(
        [np.concatenate(c) for c in zip(*(r.tokens for r in held))],
        np.concatenate([r.counts for r in held]), np.concatenate([r.uses for r in held]),
    )
    keys = _keys(runs.tokens)[1]
    order = sorted_order(keys)
    first = _starts(keys[order])
    if not len(first):
        return runs
    return Runs([t[order[first]] for t in runs.tokens], np.add.reduceat(runs.counts[order], first), np.add.reduceat(runs.uses[order], first))


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: high bytes are mostly 0 and compress well."""
    return np.ascontiguousarray(values, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _pack(runs: Runs) -> tuple[int, int, bytes]:
    """Runs as places in a sorted list of their different tokens, compressed; also how many runs and tokens."""
    n, values = len(runs.counts), np.concatenate(runs.tokens)
    order = sorted_order(values)
    ordered = values[order]
    first = _starts(ordered)
    places = np.empty(len(values), np.uint64)
    places[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(values))))
    columns = places.reshape(len(runs.tokens), n)
    by_first = sorted_order(columns[0])
    columns = columns[:, by_first]
    columns[0] = np.diff(columns[0], prepend=np.uint64(0))
    listed = np.diff(ordered[first], prepend=np.uint64(0))
    data = b"".join(map(_planes, (listed, *columns, runs.counts[by_first], (runs.uses - runs.counts)[by_first])))
    return n, len(first), pa.compress(data, "zstd", asbytes=True)


def _unpack(n: int, n_tokens: int, packed: bytes, length: int) -> Runs:
    data = np.frombuffer(pa.decompress(packed, 8 * (n_tokens + n * (length + 2)), "zstd"), np.uint8)
    values = lambda part, size: np.ascontiguousarray(part.reshape(8, size).T).view(np.uint64).ravel()
    listed = np.cumsum(values(data[: 8 * n_tokens], n_tokens), dtype=np.uint64)
    columns = [values(part, n) for part in data[8 * n_tokens :].reshape(length + 2, 8 * n)]
    columns[0] = np.cumsum(columns[0], dtype=np.uint64)
    counts = columns[-2].astype(np.int64)
    return Runs([listed[c.astype(np.int64)] for c in columns[:length]], counts, counts + columns[-1].astype(np.int64))


def _row(**values) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "n_runs": pa.int32(), "n_tokens": pa.int32(), "runs": pa.binary(), "length": pa.int32(), "kinds": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array([values.get(name)], kinds.get(name, pa.string())) for name in _NAMES], _NAMES)


def _dealt(runs: Runs, parts: int) -> Iterator[pa.RecordBatch]:
    """One row of packed runs per part."""
    part = _part(_keys(runs.tokens)[0], parts)
    order = sorted_order(part)
    for rows in np.split(order, _starts(part[order])[1:]):
        if len(rows):
            n, n_tokens, packed = _pack(runs.take(rows))
            yield _row(part=int(part[rows[0]]), n_runs=n, n_tokens=n_tokens, runs=packed)


def _count(batches: Iterator[pa.RecordBatch], order: int, parts: int) -> Iterator[pa.RecordBatch]:
    held: list[Runs] = []
    for batch in batches:
        for piece in slices(batch):
            tokens, _ = _tokens(piece.column("text"), order)
            ones = np.ones(len(tokens[0]), np.int64)
            held.append(Runs(tokens, ones, ones))
            if sum(len(r.counts) for r in held) >= COMBINED_RUNS:
                yield from _dealt(_combine(held), parts)
                held.clear()
    if held:
        yield from _dealt(_combine(held), parts)


def _merge(batches: Iterator[pa.RecordBatch], length: int, parts: int, folder: str) -> Iterator[pa.RecordBatch]:
    """Store all runs of one part, and pass on the runs without their first token.

    Rows about files stored earlier pass through. Runs are combined whenever
    they have doubled, so memory holds few more than the different ones.
    """
    held: list[Runs] = []
    limit = COMBINED_RUNS
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1)
            part, n, n_tokens, packed = (row.column(name)[0].as_py() for name in _NAMES[:4])
            if packed is None:
                yield row
                continue
            own = part
            held.append(_unpack(n, n_tokens, packed, length))
            if sum(len(r.counts) for r in held) >= limit:
                held = [_combine(held)]
                limit = max(COMBINED_RUNS, 2 * len(held[0].counts))
    if not held:
        return
    runs = _combine(held)
    held.clear()
    counts = runs.counts
    contexts, keys = _keys(runs.tokens)
    short = np.uint64(64 - hash_files.KEY_BITS)
    values = counts[:, None] if length > 1 else np.stack((counts, runs.uses), 1)
    stored = {"run_file": hash_files.store(folder, keys >> short, values)}
    if length > 1:
        order = sorted_order(contexts)
        first = _starts(contexts[order])
        kinds = [np.add.reduceat(x[order], first, dtype=np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)]
        stored["context_file"] = hash_files.store(folder, _context_keys(contexts[order][first]), _context_values(kinds))
    sums = [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [len(counts), int(counts.sum()), int(runs.uses.sum())]
    yield _row(part=own, length=length, kinds=sums, **stored)
    if length > 1:
        shorter = Runs(runs.tokens[1:], np.where(runs.tokens[1] == START, counts, 1), runs.uses)
        yield from _dealt(_combine([shorter]), parts)


def _context_keys(contexts: np.ndarray) -> np.ndarray:
    return contexts & np.uint64((1 << hash_files.KEY_BITS) - 1)


def _context_values(kinds: list[np.ndarray]) -> np.ndarray:
    """Occurrences and the numbers of tokens that follow once, twice and more often, the last two plus 1.

    A context seen once has only ones, which take no room in the file.
    """
    return np.stack(kinds, 1) + [0, 0, 1, 1]


def probabilities(tokens: list[np.ndarray], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """How often training saw each last token, and its Kneser-Ney probability after the tokens before it."""
    short = np.uint64(64 - hash_files.KEY_BITS)
    less = lambda counts, level: np.maximum(counts - np.array(level.discounts)[np.minimum(counts, 3).astype(int)], 0)
    for length, level in enumerate(model.levels, 1):
        contexts, keys = _keys(tokens[-length:])
        parts = _part(contexts, model.parts)
        counts = hash_files.find(level.runs, parts, keys >> short, 2 if length == 1 else 1)
        if length == 1:
            uses = counts[:, 1]
            chance = less(counts[:, 0], level) / max(model.token_kinds, 1) + model.rest / (model.distinct_tokens + 1)
            continue
        known = hash_files.find(level.contexts, parts, _context_keys(contexts), 4)
        total = np.maximum(known[:, 0], 1)
        spare = (known[:, 1:] - [0, 1, 1]) @ np.array(level.discounts[1:]) / total
        chance = np.where(known[:, 0] > 0, less(counts[:, 0], level) / total + spare * chance, chance)
    return uses, chance


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=4 << 20):
            tokens, first = _tokens(part.column("text"), len(model.levels))
            counts, chance = probabilities(tokens, model)
            base = (counts + 0.5) / (model.train_tokens + 0.5 * (model.distinct_tokens + 1))
            sums = [np.add.reduceat(x, first) if len(first) else x for x in ((counts > 0).astype(np.int64), np.log10(base), np.log10(chance))]
            sizes = np.diff(np.append(first, len(counts)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes.astype(np.int64)), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )
