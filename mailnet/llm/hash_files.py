"""Values by 48-bit key, in files that workers search without loading them.

A file holds sorted keys in buckets of equal highest bits and keeps 32 further
bits per key. It has three sections: keys whose values are all 1, mostly the
majority, store no values; those up to 255 take a byte each, and others eight.
An absent key is taken for a stored one with a probability of about 128 in 2**32;
from eight million keys per file on, it rises with their number.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs

from mailnet.llm.words import sorted_order

KEY_BITS = 48
_MOST_BUCKET_BITS = 16


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def store(folder: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Write distinct ``keys`` with their rows of ``values`` to a new file and return its path.

    A repeated task writes another file, and only the one it reports is used.
    """
    system, path = _locate(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.counts"
    most = values.max(axis=1, initial=0)
    plain = (values == 1).all(axis=1)
    sections = []
    for chosen in (plain, ~plain & (most < 256), most > 255):
        found = keys[chosen]
        order = sorted_order(found)
        bits = min(max(len(found).bit_length() - 7, 0), _MOST_BUCKET_BITS)
        bucket, low = _split(found[order], bits)
        starts = np.searchsorted(bucket, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.uint32)
        sections.append((bits, starts, low, values[chosen][order]))
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(np.array([(bits, len(low)) for bits, _, low, _ in sections], np.int64).tobytes())
        out.write(sections[2][3].astype(np.float64).tobytes())
        for _, starts, low, _ in sections:
            out.write(starts.tobytes())
            out.write(low.tobytes())
        out.write(sections[1][3].astype(np.uint8).tobytes())
    return f"{folder}/{name}"


def find(files: dict[int, str], parts: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """The values of each key in the file of its part, or zeros. Equal keys are searched once."""
    wanted = (parts << np.uint64(KEY_BITS)) | keys
    order = sorted_order(wanted)
    wanted = wanted[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(wanted), 1), bool), wanted[1:] != wanted[:-1])))
    at, sought = wanted[first] >> np.uint64(KEY_BITS), wanted[first] & np.uint64((1 << KEY_BITS) - 1)
    found = np.zeros((len(first), width))
    for run in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at)) + 1):
        file = files.get(int(at[run[0]])) if len(run) else None
        if file:
            for section, values in reversed(_open(file, width)):  # the largest comes last, for the keys still sought
                hit, place = _search(section, sought[run])
                found[run[hit]] = 1 if values is None else values[place[hit]]
                run = run[~hit]
    out = np.empty((len(keys), width))
    out[order] = np.repeat(found, np.diff(np.append(first, len(keys))), axis=0)
    return out


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's bucket and the 32 bits that follow."""
    return keys >> np.uint64(KEY_BITS - bits), (keys >> np.uint64(KEY_BITS - 32 - bits)).astype(np.uint32)


def _search(section: tuple[int, np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a section holds, and where: one binary search per key within its bucket, all at once."""
    bits, starts, lows = section
    if not len(lows):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    bucket, low = _split(keys, bits)
    bucket = bucket.astype(np.int64)
    begin, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
    stop = end
    for _ in range(int((end - begin).max(initial=0)).bit_length()):
        middle = (begin + end) >> 1
        less = (begin < end) & (lows[np.minimum(middle, len(lows) - 1)] < low)
        begin, end = np.where(less, middle + 1, begin), np.where(less, end, middle)
    return (begin < stop) & (lows[np.minimum(begin, len(lows) - 1)] == low), begin


@lru_cache(maxsize=1 << 14)
def _open(file: str, width: int) -> list[tuple]:
    """Map a file into memory, from a private copy if its store allows no mapping."""
    system, path = _locate(file)
    source = path
    if not isinstance(system, fs.LocalFileSystem):
        source = tempfile.TemporaryFile()  # has no name, so it goes with the process
        with system.open_input_stream(path) as stream:
            while block := stream.read(1 << 24):
                source.write(block)
        source.flush()
    data = np.asarray(np.memmap(source, np.uint8, "r"))  # plain arrays are faster to index
    head = data[:48].view(np.int64).reshape(3, 2).tolist()
    at = 48 + head[2][1] * width * 8
    large = data[48:at].view(np.float64).reshape(-1, width)
    sections = []
    for bits, n in head:
        middle = at + 4 * ((1 << bits) + 1)
        sections.append((bits, data[at:middle].view(np.uint32), data[middle : middle + 4 * n].view(np.uint32)))
        at = middle + 4 * n
    return list(zip(sections, (None, data[at:].reshape(-1, width), large)))
