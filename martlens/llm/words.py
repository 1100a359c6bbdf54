"""Word hashes of texts, computed for all bytes at once in numpy."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once, unless one word is longer.
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHasher:
    """64-bit hashes of words: runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return, with A-Z in lower case."""

    def __init__(self, seed: int = 7):
        values = np.random.default_rng(seed).integers(1, 2 ** 63, 256, dtype=np.uint64)
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        values[65:91] = values[97:123]
        values[self.space] = 0
        self.values = values
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            base = 0x5851F42D4C957F2D
            for name, factor in (("powers", base), ("inverse", pow(base, -1, 2 ** 64))):
                steps = np.full(n, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words in order, and the number of words of each text."""
        raw = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        hashes, starts, at = [], [], 0
        while at < len(data):
            end = min(len(data), at + BLOCK)
            while end < len(data) and not self.space[data[end - 1]]:
                ahead = self.space[data[end:end + BLOCK]]
                end += int(ahead.argmax()) + 1 if ahead.any() else len(ahead)
            block = data[at:end]
            gap = self.space[block]
            first = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
            if len(first):
                self._grow(len(block))
                sums = np.add.reduceat(self.values[block] * self.powers[:len(block)], first)
                h = sums * self.inverse[first]
                h ^= h >> np.uint64(32)
                h *= MIX
                hashes.append(h ^ h >> np.uint64(29))
                starts.append(first + at)
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
        ends = np.cumsum([len(r) + 1 for r in raw])
        places = np.searchsorted(np.concatenate(starts), ends)
        return np.concatenate(hashes), np.diff(places, prepend=0)
