"""Byte-level BPE encoding and decoding of text columns.

A batch's words that are not known yet are laid out as one symbol list, with
an index from each mergeable pair to all its positions.  Active pairs are
merged in ascending rank; a merge touches only the listed positions and adds
the neighbouring pairs it creates to their lists.  The vocabulary file is a
parameter; nothing is trained here.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# The split into words that the vocabulary was built with.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker forgets its encoded words beyond this many, which bounds its memory.
KNOWN_WORDS = 400_000
# Characters whose new words are merged together; bounds the pair index.
ENCODED_TOGETHER = 2_000_000


def printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBPE:
    """A vocabulary with its merges, and the words encoded so far."""

    def __init__(self, spec: dict):
        to_byte = printable_bytes()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        self.tokens = [b""] * self.size
        for token, i in vocab.items():
            self.tokens[i] = bytes(map(to_byte.__getitem__, token)) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, b in to_byte.items():
            self.byte_ids[b] = vocab[char]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.rank_of = {a * (self.size + 1) + b: rank for rank, (a, b, _) in enumerate(self.merges)}
        self.splitter = regex.compile(WORDS)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self._forget()

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as the bytes of 32-bit numbers."""
        if not words:
            return []
        rank_of, width, end = self.rank_of, self.size + 1, self.size
        coded = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        # All words in one list; after each stands a mark that no pair holds.
        laid = np.full(int(lengths.sum()) + len(words), end, np.int64)
        marks = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(laid), bool)
        inside[marks] = False
        laid[inside] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]

        # The index: positions by rank of the pair that starts there.
        pairs = laid[:-1] * width + laid[1:]
        order = np.argsort(pairs, kind="stable")
        distinct, first = np.unique(pairs[order], return_index=True)
        places: dict[int, list[int]] = {}
        for pair, a, b in zip(distinct.tolist(), first.tolist(), [*first[1:].tolist(), len(order)]):
            if (rank := rank_of.get(pair)) is not None:
                places[rank] = order[a:b].tolist()
        active = sorted(places)

        symbols = laid.tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            found = places.pop(rank)
            found.sort()
            for at in found:
                if symbols[at] != left or symbols[nxt := after[at]] != right:
                    continue  # an earlier merge took one of the two
                symbols[at], symbols[nxt] = merged, -1
                far = after[at] = after[nxt]
                before[far] = at
                near = before[at]
                if (new := rank_of.get(symbols[near] * width + merged)) is not None:
                    if new in places:
                        places[new].append(near)
                    else:
                        places[new] = [near]
                        heappush(active, new)
                if (new := rank_of.get(merged * width + symbols[far])) is not None:
                    if new in places:
                        places[new].append(at)
                    else:
                        places[new] = [at]
                        heappush(active, new)
        final = np.array(symbols)
        token = (final >= 0) & (final < end)
        ids, cuts = final[token].astype(np.int32).tobytes(), (4 * np.cumsum(token)[marks]).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; special tokens written in a text keep their own id."""
        out = []
        first = size = 0
        for last, text in enumerate(texts, 1):
            size += len(text)
            if size >= ENCODED_TOGETHER or last == len(texts):
                out += self._encode(texts[first:last])
                first, size = last, 0
        return out

    def _forget(self) -> None:
        self.known.clear()
        self.known.update((token, np.int32(i).tobytes()) for token, i in self.special.items())

    def _split(self, text: str) -> list[str]:
        if self.specials and any(s in text for s in self.special):
            parts = self.specials.split(text)
            return list(chain.from_iterable([p] if i % 2 else self.splitter.findall(p) for i, p in enumerate(parts)))
        return self.splitter.findall(text)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        known = self.known
        if len(known) > KNOWN_WORDS:
            self._forget()
        split = [self._split(text) for text in texts]
        new = list(set(chain.from_iterable(split)).difference(known))
        known.update(zip(new, self.merge(new)))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _load(name: str) -> ByteBPE:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return ByteBPE(json.load(f))


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


class BPECodec:
    """Columns that encode text to token ids and back with one vocabulary file.

    ``vocabulary`` is the path of a tokenizer JSON file with byte-level BPE,
    readable by the driver; Spark ships it to the executors.
    """

    def __init__(self, spark: SparkSession, vocabulary: str):
        spark.sparkContext.addFile(vocabulary)
        self._name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def encode(self, text: Column) -> Column:
        """``array<int>`` of token ids; a NULL or empty text has none."""
        name = self._name

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _lists(_load(name).encode([t or "" for t in texts.to_pylist()]))

        return encode.asNondeterministic()(text)

    def round_trip(self, text: Column) -> Column:
        """Struct of the token ``ids`` of a text and the text ``decoded`` from them, in one pass."""
        name = self._name

        @arrow_udf("struct<ids:array<int>,decoded:string>")
        def both(texts: pa.Array) -> pa.Array:
            bpe = _load(name)
            ids = bpe.encode([t or "" for t in texts.to_pylist()])
            decoded = pa.array((bpe.decode(x).decode("utf-8", "replace") for x in ids), pa.string())
            return pa.StructArray.from_arrays([_lists(ids), decoded], ["ids", "decoded"])

        return both.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The text of token ids; NULL ids give an empty text.

        Bytes that are no valid UTF-8 (ids cut inside a character) become
        the replacement character.
        """
        name = self._name

        @arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            bpe = _load(name)
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(lists.value_lengths()))
            return pa.array((bpe.decode(flat[a:b]).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])), pa.string())

        return decode(F.coalesce(ids, F.array().cast("array<int>")))
