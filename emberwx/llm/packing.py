"""Sends many small entries between tasks as arrays of bytes, one row for each receiving part."""

from __future__ import annotations

import numpy as np
import pandas as pd


def hash_range(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of parts equal ranges each 64-bit hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def pack(sets: np.ndarray, sizes: np.ndarray, counts: np.ndarray, grams: np.ndarray, parts: np.ndarray, others: np.ndarray | None = None) -> pd.DataFrame:
    """One row for each part, with the entries of its sets as arrays of bytes; sets must be whole within a part.

    Without sets there are no rows.
    """
    starts = np.concatenate([[0], np.cumsum(counts)])
    order = np.argsort(parts, kind="stable")
    found, at = np.unique(parts[order], return_index=True)
    rows = []
    for part, of in zip(found.tolist(), np.split(order, at)[1:], strict=True):
        entries = np.repeat(starts[of] - np.concatenate([[0], np.cumsum(counts[of])[:-1]]), counts[of]) + np.arange(counts[of].sum())
        more = others[entries].astype(np.uint32).tobytes() if others is not None else b""
        rows.append((part, sets[of].tobytes(), sizes[of].astype(np.int32).tobytes(), counts[of].astype(np.int32).tobytes(), grams[entries].tobytes(), more))
    return pd.DataFrame(rows, columns=["part", "sets", "sizes", "counts", "grams", "shared_by"])


PACKED = "part int, sets binary, sizes binary, counts binary, grams binary, shared_by binary"


def unpack(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)
