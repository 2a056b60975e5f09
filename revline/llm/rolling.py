"""Hashes of many parts of a text at once, and tables of what such parts stand for."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_ODD = 0x9E3779B97F4A7C15


class RollingHash:
    """64-bit hashes of byte ranges: a range's hash is a difference of two running sums."""

    def __init__(self):
        self.letters = np.random.default_rng(5).integers(1, 1 << 63, 256, "uint64")
        self.powers = self.inverse = np.ones(1, "uint64")

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            size = max(size, 1 << 16, 2 * len(self.powers))
            for name, base in (("powers", _ODD), ("inverse", pow(_ODD, -1, 1 << 64))):
                steps = np.full(size, base, "uint64")
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum(self.letters[data] * self.powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits, one to one."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Ragged:
    """Rows of different lengths in one flat array."""

    def __init__(self, kind: str):
        self.flat, self.start, self.size = np.zeros(0, kind), np.zeros(0, "int64"), np.zeros(0, "int64")

    def add(self, rows: list[bytes]) -> None:
        new = np.frombuffer(b"".join(rows), self.flat.dtype)
        sizes = np.array([len(r) for r in rows], "int64") // self.flat.itemsize
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(sizes) - sizes])
        self.size, self.flat = np.concatenate([self.size, sizes]), np.concatenate([self.flat, new])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All items of ``rows`` in order, and where each row ends among them, from 0."""
        sizes = self.size[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.repeat(self.start[rows] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class PartTable:
    """What ``describe`` gives for each part of a text, computed once per distinct part.

    ``cuts[a, b]`` tells whether a part ends between the bytes a and b. ``describe`` takes a part's
    bytes and returns one bytes value per entry of ``kinds``. Past ``limit`` parts the table
    starts afresh, which changes speed only.
    """

    def __init__(self, cuts: np.ndarray, describe: Callable[[bytes], tuple[bytes, ...]], kinds: tuple[str, ...],
                 limit: int = 1_000_000):
        self.cuts, self.describe, self.kinds, self.limit = cuts.ravel(), describe, kinds, limit
        self.hash = RollingHash()
        self._clear()

    def _clear(self) -> None:
        self.known, self.row = np.zeros(0, "uint64"), np.zeros(0, "int64")
        self.columns = [Ragged(kind) for kind in self.kinds]

    def __call__(self, texts: list[bytes]) -> list[list[np.ndarray]]:
        """For each kind, the joined values of every text."""
        if len(self.known) > self.limit:
            self._clear()
        whole = b"".join(texts)
        data, borders = np.frombuffer(whole, np.uint8), np.cumsum([0, *map(len, texts)])
        new = np.zeros(len(data) + 1, bool)
        new[1:-1] = self.cuts[data[:-1].astype("uint16") * np.uint16(256) + data[1:]] if len(data) else False
        new[borders] = True
        edges = np.flatnonzero(new)
        starts, ends = edges[:-1], edges[1:]
        parts, first, which = np.unique(self.hash(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, parts)
        missing = np.append(self.known, np.uint64(0))[at] != parts
        missing |= at == len(self.known)
        if missing.any():
            rows = [self.describe(whole[a:b]) for a, b in zip(starts[first[missing]].tolist(), ends[first[missing]].tolist())]
            for column, values in zip(self.columns, zip(*rows)):
                column.add(values)
            self.row = np.insert(self.row, at[missing], len(self.row) + np.arange(len(rows)))
            self.known = np.insert(self.known, at[missing], parts[missing])
        rows = self.row[np.searchsorted(self.known, parts)][which]
        at = np.searchsorted(starts, borders)
        out = []
        for column in self.columns:
            items, ends = column.take(rows)
            out.append([items[a:b] for a, b in zip(ends[at[:-1]], ends[at[1:]])])
        return out


def in_slices(texts: list[bytes], size: int = 1 << 20):
    """Consecutive texts, about ``size`` bytes at a time: the tables need about 50 bytes for each byte of a slice."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held
