"""Sorted hash arrays in a shared folder, one file per hash range, mapped into memory by workers."""

from __future__ import annotations

import os
import uuid
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np


def shared_path(folder: str) -> str:
    """The mounted path of a shared folder; files can only be memory-mapped there."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped arrays need a folder mounted on every machine, not {folder}")
    return unquote(parts.path) if parts.scheme else folder


def range_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal hash ranges holds each key."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def save(path: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Sorted keys, then each column of ``values``.  A repeated task replaces the file by an equal one."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    new = f"{path}.{uuid.uuid4().hex}"
    with open(new, "wb") as f:
        f.write(np.array([len(keys), values.shape[1]], np.int64).tobytes())
        f.write(keys.tobytes())
        f.write(np.ascontiguousarray(values.T.astype(np.uint32)).tobytes())
    os.replace(new, path)


def load(path: str, fields: int) -> tuple[np.ndarray, np.ndarray]:
    """The mapped keys and values (field x key); empty if no key fell into the range."""
    if not os.path.exists(path):
        return np.zeros(0, np.uint64), np.zeros((fields, 0), np.uint32)
    data = np.memmap(path, np.uint8, "r")
    n, fields = data[:16].view(np.int64).tolist()
    return data[16 : 16 + 8 * n].view(np.uint64), data[16 + 8 * n :].view(np.uint32).reshape(fields, n)


_mapped = lru_cache(maxsize=4096)(load)


def lookup(folder: str, parts: int, fields: int, keys: np.ndarray) -> np.ndarray:
    """Values (field x key) of each key; zeros for keys that no file holds."""
    distinct, back = np.unique(keys, return_inverse=True)
    out = np.zeros((fields, len(distinct)), np.uint32)
    cuts = np.searchsorted(range_of(distinct, parts), np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)):
        held, values = _mapped(f"{folder}/{part}", fields)
        if len(held):
            asked = distinct[cuts[part] : cuts[part + 1]]
            at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
            known = held[at] == asked
            out[:, cuts[part] : cuts[part + 1]][:, known] = values[:, at[known]]
    return out[:, back]
