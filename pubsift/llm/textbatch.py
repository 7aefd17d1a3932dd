"""Vectorised word handling over a batch of texts held as one byte buffer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# \x20 and \x09-\x0D separate words.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
# Text worked on together.  The arrays of a step take some 50 bytes per byte of text.
STEP_BYTES = 2 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of a fixed odd number, modulo 2**64."""
    out = np.full(max(n, 1), _STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)[:n]


@dataclass
class TextBatch:
    """UTF-8 bytes of all texts, and where each text starts (one more entry at the end)."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBatch":
        """From a string or binary array without nulls."""
        wide = texts.cast(pa.large_binary())
        if not len(wide):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = wide.buffers()
        offsets = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
        flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return cls(flat[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, max_bytes: int = STEP_BYTES) -> list["TextBatch"]:
        """Whole texts in runs of about ``max_bytes``, to bound the memory of a step."""
        out, first = [], 0
        while first < len(self):
            last = int(np.searchsorted(self.offsets, self.offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(self))
            at = self.offsets[first : last + 1]
            out.append(TextBatch(self.data[at[0] : at[-1]], at - at[0]))
            first = last
        return out

    def words(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and the index of its text."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return none, none, none
        inside = ~separators[self.data]
        first = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[first] = inside[first]
        ends[:-1] &= ~inside[1:]
        last = first[first > 0] - 1
        ends[last] = inside[last]
        at = np.flatnonzero(starts)
        return at, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, at, "right") - 1

    def word_hashes(self, starts: np.ndarray, skip: np.ndarray = SPACES) -> np.ndarray:
        """64-bit hash of each word with A-Z lower-cased, without the bytes in ``skip``.

        ``starts`` are the words' first bytes; a word of skipped bytes only
        hashes to 0.
        """
        if not len(starts):
            return np.zeros(0, np.uint64)
        kept = ~skip[self.data]
        place = np.cumsum(kept)
        lengths = np.diff(np.append(starts, len(self.data)))
        place -= 1
        head = np.zeros(len(self.data), np.int64)
        head[starts[0] :] = np.repeat(place[starts] + (~kept[starts]), lengths)
        place -= head
        np.clip(place, 0, None, out=place)
        codes = BYTE_CODES[LOWER[self.data]]
        codes[~kept] = 0
        codes *= powers(int(place.max()) + 1)[place]
        return mix(np.add.reduceat(codes, starts))
