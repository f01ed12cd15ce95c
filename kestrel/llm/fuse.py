"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

A key that was put in is always found; another is found with a chance of 1 in 256. Each key owns
three slots in neighbouring segments, and its fingerprint is the exclusive or of the three. The
construction peels off keys that are alone in a slot and fills the slots in reverse order.
(Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters", 2022.)
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = struct.Struct("<QII")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64) + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    span, mask = np.uint64(segment * segments), np.uint64(segment - 1)
    first = ((h >> np.uint64(32)) * span) >> np.uint64(32)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third], axis=1).astype(np.int64)


def _fingerprints(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(32))) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """A filter of the keys, as bytes; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    segment = 1 << max(2, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    slots_needed = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(slots_needed / segment) - 2)
    seed = 0
    while True:
        seed += 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFF
        h = _mixed(keys, seed)
        slots = _slots(h, segment, segments)
        order = _peel(slots, segment * (segments + 2))
        if order is not None:
            break
        segments += 1
    table, wanted = np.zeros(segment * (segments + 2), np.uint8), _fingerprints(h)
    for own, slot in reversed(order):
        table[slot] = wanted[own] ^ np.bitwise_xor.reduce(table[slots[own]], axis=1)
    return _HEADER.pack(seed, segment, segments) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys and the slot in which each was alone, round by round; None if some keys never are."""
    count = np.bincount(slots.ravel(), minlength=size)
    owners = np.zeros(size, np.int64)  # the sum of the keys in a slot: the key itself once it is alone
    np.add.at(owners, slots, np.arange(len(slots))[:, None])
    order, left = [], len(slots)
    alone = np.flatnonzero(count == 1)
    while len(alone):
        own, at = np.unique(owners[alone], return_index=True)
        order.append((own, alone[at]))
        left -= len(own)
        touched = slots[own]
        np.subtract.at(count, touched, 1)
        np.subtract.at(owners, touched, own[:, None])
        alone = np.unique(touched[count[touched] == 1])
    return None if left else order


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the filter may hold it."""
    seed, segment, segments = _HEADER.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.size)
    h = _mixed(keys, seed)
    return np.bitwise_xor.reduce(table[_slots(h, segment, segments)], axis=1) == _fingerprints(h)
