"""Vectorised hashing of the words and bytes of Arrow text columns.

Texts are handled in blocks of about a megabyte, so memory stays bounded and
arrays stay in the processor's cache however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread function of 64-bit values; changes `x` in place."""
    x ^= x >> U(32)
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(29)
    x *= U(0xA24BAED4963EE407)
    x ^= x >> U(32)
    return x


class Texts(NamedTuple):
    """Some rows of a text column: their UTF-8 bytes and where each text begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, most: int = BLOCK) -> Iterator[Texts]:
    """The column's texts in order, null as empty; a longer text is a block of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    every = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield Texts(first, every[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


class Words(NamedTuple):
    """Hash, start and end of each word, and where each text's words begin in these arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


_powers = [np.ones(1, U), np.ones(1, U)]


def powers(n: int) -> list[np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK + 1), base, U)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def words(texts: Texts) -> Words:
    """Words of the texts: runs of bytes other than ASCII white space."""
    data, n = texts.data, len(texts.data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # Words of neighbouring texts that touch are parted.
    touch = texts.bounds[1:-1]
    touch = touch[inside[touch] & inside[touch + 1]]
    opens[touch] = closes[touch] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    power, inverse = powers(n + 1)
    sums = np.zeros(n + 1, U)
    np.cumsum((data.astype(U) + U(1)) * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.bounds))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` consecutive values."""
    if len(values) < size:
        return np.zeros(0, U)
    power, done, result, length = values, 0, None, 1
    while size:
        if size & 1:
            part = power[done:]
            result = part if result is None else mix(result[: len(part)] * U(_BASE) + part[: len(result)])
            done += length
        size >>= 1
        if size:
            power = mix(power[:-length] * U(0x9FB21C651E98DF25) + power[length:])
            length *= 2
    return result


def ranks(keys: np.ndarray) -> np.ndarray:
    """For each value of a sorted array, how many equal values stand before it."""
    if not len(keys):
        return np.zeros(0, np.int64)
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    first = np.flatnonzero(new)
    return np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
