"""Sorted hash arrays with exact counts in about five bytes an entry, mapped into memory by workers.

A file holds one range of hashes.  A directory tells where the hashes with the
same first bits start, so only the next 32 bits of each are stored; an unseen
hash is taken for a stored one about once in 10^8 lookups.  The commonest rows
of counts are kept in a table and named by one byte; all others, however
large, stand in a list of their own.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np

from pubsift.llm.textbatch import mix

# Hashes that share a directory entry, on average.
BUCKET = 64
# The byte that names no row of the table.
LISTED = 255


def places(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``parts`` equal hash ranges holds each key, and how far into it (in 2^-64) the key lies."""
    low, high, n = keys & np.uint64(0xFFFFFFFF), keys >> np.uint64(32), np.uint64(parts)
    home = (high * n + (low * n >> np.uint64(32))) >> np.uint64(32)
    return home.astype(np.int64), keys * n


def row_hash(columns: np.ndarray) -> np.ndarray:
    """One hash per position over all ``columns`` (column x row)."""
    out = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        out = mix(out + column.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return out


def ascending(keys: np.ndarray) -> np.ndarray:
    """Positions in order of their keys.

    Sorting numbers is several times faster than sorting positions by them, so
    each position takes the place of its key's last bits; the few keys that
    differ only there are put in order afterwards.
    """
    bits = np.uint64(len(keys).bit_length())
    tagged = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    order = (tagged & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    found = keys[order]
    return order[np.argsort(found, kind="stable")] if (found[1:] < found[:-1]).any() else order


def save(path: str, place: np.ndarray, counts: np.ndarray, plain: np.ndarray | None = None) -> None:
    """Write entries in order of ``place``: ``counts`` (field x entry) and, if given, a number of its own for each.

    A repeated task replaces the file by an equal one.
    """
    bits = min((len(place) // BUCKET).bit_length(), 32)
    bucket = place >> np.uint64(32) >> np.uint64(32 - bits)
    directory = np.searchsorted(bucket, np.arange((1 << bits) + 1, dtype=np.uint64))
    _, example, kind, often = np.unique(row_hash(counts), return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-often, kind="stable")[:LISTED]
    names = np.full(len(often), LISTED, np.uint8)
    names[common] = np.arange(len(common))
    code = names[kind]
    listed = np.flatnonzero(code == LISTED)
    head = [len(place), bits, len(counts), len(common), len(listed), plain is not None]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    new = f"{path}.{uuid.uuid4().hex}"
    with open(new, "wb") as f:
        for numbers in (head, directory, counts[:, example[common]], listed, counts[:, listed], [] if plain is None else plain):
            f.write(np.ascontiguousarray(numbers, np.int64).tobytes())
        f.write(((place << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32).tobytes())
        f.write(code.tobytes())
    os.replace(new, path)


class CountArray:
    """One mapped file."""

    def __init__(self, path: str):
        data, at = np.memmap(path, np.uint8, "r"), 0

        def take(n: int, kind: type) -> np.ndarray:
            nonlocal at
            at += n * np.dtype(kind).itemsize
            return np.asarray(data[at - n * np.dtype(kind).itemsize : at]).view(kind)

        n, self.bits, fields, common, listed, numbered = take(6, np.int64).tolist()
        self.directory = take((1 << self.bits) + 1, np.int64)
        self.table = take(fields * common, np.int64).reshape(fields, common)
        self.listed = take(listed, np.int64)
        self.large = take(fields * listed, np.int64).reshape(fields, listed)
        self.plain = take(n, np.int64) if numbered else None
        self.rest, self.code = take(n, np.uint32), take(n, np.uint8)

    def at(self, entries: np.ndarray) -> np.ndarray:
        """Counts, and the own number where there is one, of entries by position."""
        code = self.code[entries]
        out = self.table.take(np.minimum(code, self.table.shape[1] - 1), axis=1)
        if len(rare := np.flatnonzero(code == LISTED)):
            out[:, rare] = self.large[:, np.searchsorted(self.listed, entries[rare])]
        return out if self.plain is None else np.vstack([out, self.plain[entries]])

    def find(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the places are held, and the positions of those."""
        bucket = (place >> np.uint64(32) >> np.uint64(32 - self.bits)).astype(np.int64)
        wanted = ((place << np.uint64(self.bits)) >> np.uint64(32)).astype(np.uint32)
        low, end = self.directory[bucket], self.directory[bucket + 1]
        high, last = end, len(self.rest) - 1
        for _ in range(int((end - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            less = (self.rest[np.minimum(middle, last)] < wanted) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        held = np.flatnonzero((low < end) & (self.rest[np.minimum(low, last)] == wanted))
        return held, low[held]

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Values of the first count, and how many entries have each; values may repeat."""
        often = np.bincount(self.code, minlength=256)[: self.table.shape[1]]
        return np.append(self.table[0], self.large[0]), np.append(often, np.ones(len(self.listed), np.int64))


@lru_cache(maxsize=4096)
def opened(path: str) -> CountArray | None:
    """The mapped file; None if no hash fell into its range."""
    return CountArray(path) if os.path.exists(path) else None


def lookup(folder: str, parts: int, fields: int, keys: np.ndarray) -> np.ndarray:
    """What is stored (field x key) for each key; zeros for keys that no file holds."""
    order = ascending(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[: len(keys)]
    distinct, back = ordered[new], np.empty(len(keys), np.int64)
    back[order] = np.cumsum(new) - 1
    home, place = places(distinct, parts)
    out = np.zeros((fields, len(distinct)), np.int64)
    cuts = np.searchsorted(home, np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        if array := opened(f"{folder}/{part}"):
            held, entries = array.find(place[cuts[part] : cuts[part + 1]])
            out[:, cuts[part] + held] = array.at(entries)
    return out.take(back, axis=1)
