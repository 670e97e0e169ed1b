"""Fingerprints of texts that stay alike when parts of a text change.

Triplets of bytes that stand close together are hashed into buckets and
counted.  The fingerprint holds the quartile of each bucket's count, how the
quartiles relate and a logarithmic length.  Two fingerprints are compared by
summing the differences of these parts, up to a bound.
"""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
TRIPLETS = ((1, 2), (1, 3), (2, 3))  # distance of the second and third byte from the first
MULTIPLIER = np.uint32(2654435761)
BYTES_AT_ONCE = 1 << 20
HEADER = 3

LENGTH_BASE = 1.3
LENGTH_WEIGHT = 4
RATIO_WEIGHT = 1
#: Texts whose buckets have nothing to do with each other differ by about 1.25 a bucket.
BOUND = round(1.25 * BUCKETS)


def _counts(data: np.ndarray) -> np.ndarray:
    counts = np.zeros(BUCKETS, np.int64)
    reach = max(b for _, b in TRIPLETS)
    for start in range(0, max(1, len(data) - reach), BYTES_AT_ONCE):
        piece = data[start : start + BYTES_AT_ONCE + reach].astype(np.uint32)
        n = len(piece) - reach
        for kind, (a, b) in enumerate(TRIPLETS):
            triplets = piece[:n] | piece[a : a + n] << 8 | piece[b : b + n] << 16
            hashed = ((triplets | np.uint32(kind << 24)) * MULTIPLIER) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """Fingerprint of a text as hexadecimal digits; a null text counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    # A few zeros let even the shortest text have a triplet.
    counts = _counts(np.concatenate([data, np.zeros(3, np.uint8)])) if len(data) else np.zeros(BUCKETS, int)
    quartiles = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quartiles).sum(axis=1)
    packed = (codes.reshape(-1, 4) << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    length = round(log(len(data) + 1, LENGTH_BASE)) & 255
    ratios = [round(255 * int(q) / max(1, int(quartiles[2]))) for q in quartiles[:2]]
    return bytes([length, *ratios]).hex() + packed.tobytes().hex()


def _unpacked(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    codes = raw[:, HEADER:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3
    return raw[:, :HEADER].astype(int), codes.reshape(len(raw), -1).astype(np.int8)


def differences(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Difference of each pair of fingerprints, from 0 to ``BOUND``."""
    (header, codes), (other_header, other_codes) = _unpacked(a), _unpacked(b)
    apart = np.abs(header - other_header)
    total = np.abs(codes - other_codes).sum(axis=1, dtype=int)
    total += LENGTH_WEIGHT * np.maximum(apart[:, 0] - 1, 0) + RATIO_WEIGHT * (apart[:, 1:] // 16).sum(axis=1)
    return np.minimum(total, BOUND)


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; null and empty texts share one."""

    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([digest(t) for t in texts], dtype=object)

    return fingerprints(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one of them is null."""

    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        known = left.notna() & right.notna()
        result = pd.Series(np.nan, index=left.index)
        if known.any():
            result[known] = 1 - differences(left[known], right[known]) / BOUND
        return result.astype(object).where(known, None)

    return alike(a, b)
