"""Fingerprints of texts that stay alike when a text is edited in part.

Byte triplets are hashed into buckets and counted.  The digest holds, for each
bucket, in which quarter of all bucket counts its own count lies, and the
length of the text on a log scale.  Two digests are compared by the summed
difference of their buckets and lengths, against what unrelated texts differ
by; the likeness goes from 0 (as different as unrelated texts, or more) to 1.

A null text has the fingerprint of an empty one.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024
#: Offsets of the three bytes hashed together.  A wide triplet depends on the text; a narrow one mostly on its language.
TRIPLET = (0, 4, 9)
#: Difference that the length code adds per step, and steps to a doubling of the length.
LENGTH_WEIGHT, LENGTH_STEPS = 4, 4

#: A 32-bit value for each byte at each place of a triplet.
_MIX = (np.arange(1, 769, dtype=np.uint64) ** 5 * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32).reshape(3, 256)


def bucket_counts(data: bytes) -> np.ndarray:
    """How many hashed triplets of ``data``, read as a ring, fall into each bucket."""
    ring = np.resize(np.frombuffer(data, np.uint8), len(data) + TRIPLET[-1] if data else 0)
    a, b, c = (mix[ring[o:o + len(data)]] for mix, o in zip(_MIX, TRIPLET))
    return np.bincount((a + b + c) * np.uint32(0x9E3779B1) >> np.uint32(22), minlength=BUCKETS)


def digest(text: str | None) -> str:
    """Two hexadecimal digits for the length, then two bits per bucket."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = np.searchsorted(quartiles, counts, side="left").astype(np.uint8).reshape(-1, 4)
    length = round(LENGTH_STEPS * np.log2(len(data) + 1))
    return f"{length:02x}" + bytes(codes @ np.array((64, 16, 4, 1), np.uint8)).hex()


def _buckets(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), -1)
    codes = np.stack([raw[:, 1:] >> shift & 3 for shift in (6, 4, 2, 0)], axis=2)
    return raw[:, 0].astype(int), codes.reshape(len(digests), -1).astype(np.int8)


def likenesses(a: pd.Series, b: pd.Series) -> np.ndarray:
    """Likeness of digests pair by pair."""
    if not len(a):
        return np.zeros(0)
    (length_a, codes_a), (length_b, codes_b) = _buckets(a), _buckets(b)
    difference = np.abs(codes_a - codes_b).sum(axis=1) + LENGTH_WEIGHT * np.abs(length_a - length_b)
    # Independent quartile codes differ by 1.25 per bucket on average.
    return 1 - np.minimum(difference / (1.25 * BUCKETS), 1)


@F.pandas_udf(T.StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column form of :func:`digest`."""
    return text.map(digest)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column form of :func:`likenesses`."""
    return pd.Series(likenesses(a, b))
