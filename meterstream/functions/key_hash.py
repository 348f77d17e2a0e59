"""The hash by which producers choose the topic partition of a record key."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_FACTOR, _SEED = np.uint32(0x5BD1E995), np.uint32(0x9747B28C)


def hashed_keys(keys: pd.Series) -> pd.Series:
    """32-bit MurmurHash2 of each key, word by word over all keys at once; null for null keys."""
    known = keys.notna().to_numpy()
    data = [bytes(key) for key in keys[known]]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    whole, rest = sizes // 4, np.flatnonzero(sizes % 4)
    padded = b"".join(key + bytes(-len(key) % 4) for key in data)
    words = np.frombuffer(padded, "<u4")
    ends = np.cumsum((sizes + 3) // 4)
    starts = ends - (sizes + 3) // 4
    h = _SEED ^ sizes.astype(np.uint32)
    rows, at = np.flatnonzero(whole), 0
    while len(rows):
        k = words[starts[rows] + at] * _FACTOR
        h[rows] = (h[rows] * _FACTOR) ^ ((k ^ (k >> 24)) * _FACTOR)
        at += 1
        rows = rows[whole[rows] > at]
    h[rest] = (h[rest] ^ words[starts[rest] + whole[rest]]) * _FACTOR
    h = (h ^ (h >> 13)) * _FACTOR
    hashes = pd.Series(pd.NA, index=keys.index, dtype="Int64")
    hashes[known] = (h ^ (h >> 15)).astype(np.int64)
    return hashes


def murmur2(key: Column) -> Column:
    """32-bit MurmurHash2 of binary keys, as an unsigned number; null for null keys."""
    return F.pandas_udf(hashed_keys, "bigint")(key)


def key_partition(key: Column, partitions: int) -> Column:
    """Topic partition, out of ``partitions``, to which producers send a key; null for null keys."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")
