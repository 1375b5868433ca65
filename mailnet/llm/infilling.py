"""Rearrange texts for fill-in-the-middle training.

A text is cut into lines, and two seeded cuts between lines make a prefix, a
middle and a suffix. Whole batches are cut, dealt and joined as Arrow arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailnet.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def rearrange(docs: DataFrame, percent: int = 100, spm_percent: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs`` (``doc_id, text``).

    ``n`` counts the lines of the text. ``percent`` of the texts are rearranged,
    ``spm_percent`` of these in the order suffix, prefix, middle (``spm``), the
    others in the order prefix, suffix, middle (``psm``). Each part follows its
    mark. The rest, empty texts and those that hold a mark stay as they are
    (``plain``). Which texts, and where they are cut, depends on ``seed`` and
    ``doc_id`` alone. A null text is empty, null ids share one draw, and other
    columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    form = F.when(draw(2) % 100 >= percent, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    return docs.select("doc_id", "text", draw(0).alias("cut"), draw(1).alias("other_cut"), form.alias("form")).mapInArrow(
        _rearranged, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which :func:`rearrange` made an output of the given form."""
    parts = F.split(output, _MARKS)  # nothing, and then the three parts
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(order)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, limit=4 << 20):
            texts = pc.fill_null(part.column("text"), "")
            units, parent, ordinal, n = _lines(texts)
            cuts = np.sort([part.column(c).to_numpy() % (n + 1) for c in ("cut", "other_cut")], axis=0)
            role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
            prefix, middle, suffix = (_joined(units, parent, role == r, len(part)) for r in range(3))

            form = pc.if_else(pc.or_(pc.equal(texts, ""), pc.match_substring_regex(texts, _MARKS)), "plain", part.column("form"))
            joined = lambda *pieces: pc.binary_join_element_wise(*pieces, "")
            plain = pc.equal(form, "plain")
            output = pc.if_else(
                plain, texts,
                pc.if_else(pc.equal(form, "psm"), joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)),
            )
            chars = lambda piece: pc.if_else(plain, None, pc.utf8_length(piece).cast(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n.astype(np.int64)), form, chars(prefix), chars(middle), output],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All lines with their line feeds, the text and place of each, and the number per text."""
    lists = pc.split_pattern(texts, "\n")
    parent = pc.list_parent_indices(lists).to_numpy()
    counts = pc.list_value_length(lists).to_numpy()
    ordinal = np.arange(len(parent)) - (np.cumsum(counts) - counts)[parent]
    last = ordinal == counts[parent] - 1
    units = pc.binary_join_element_wise(lists.flatten(), pc.if_else(pa.array(last), "", "\n"), "")
    filled = pc.not_equal(units, "")  # nothing follows a final line feed
    held = filled.to_numpy(zero_copy_only=False)
    return pc.filter(units, filled), parent[held], ordinal[held], np.bincount(parent[held], minlength=len(texts))


def _joined(units: pa.Array, parent: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """The chosen units of each text, joined."""
    bounds = np.concatenate(([0], np.cumsum(np.bincount(parent[chosen], minlength=n))))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pc.filter(units, pa.array(chosen))), "")
