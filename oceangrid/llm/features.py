"""Whole texts as NumPy byte arrays, and hashed features of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
PRIME = 0x100000001B3
UNPRIME = pow(PRIME, -1, 1 << 64)
MIX = np.uint64(0x9E3779B97F4A7C15)

SPACE, LETTER, DIGIT, OTHER = 0, 1, 2, 3
#: Kind of each byte; bytes of multi-byte characters count as letters.
KINDS = np.array([SPACE if b in (9, 10, 11, 12, 13, 32) else LETTER if chr(b).isalpha() or b >= 128
                  else DIGIT if 48 <= b <= 57 else OTHER for b in range(256)], dtype=np.uint8)
#: Letters with A-Z lower-cased; everything else becomes a space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if KINDS[b] == LETTER else 32 for b in range(256)],
                   dtype=np.uint8)


def text_blocks(texts: pa.Array, most_bytes: int = BLOCK_BYTES,
                overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """All texts in blocks of at most `most_bytes`, so memory stays bounded.

    Gives the row of each text in the block, where it starts (and the end of
    the last), the bytes, and how much of the first text came before. A text
    longer than a block comes in several: by default cut at white space, if
    there is any near, and the next part repeats that space; with an
    `overlap`, each part repeats that many bytes.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, content = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1
        if last > first:
            yield np.arange(first, last), bounds[first:last + 1] - bounds[first], data[bounds[first]:bounds[last]], 0
            first = last
            continue
        at, end = int(bounds[first]), int(bounds[first + 1])
        while at < end:
            cut = min(at + most_bytes, end)
            if cut < end and not overlap:
                near = np.flatnonzero(KINDS[data[max(at, cut - 4096):cut]] == SPACE)
                cut = max(at, cut - 4096) + int(near[-1]) + 1 if len(near) else cut
            yield np.array([first]), np.array([0, cut - at]), data[at:cut], at - int(bounds[first])
            again = overlap or int(KINDS[data[cut - 1]] == SPACE and cut - at > 1)
            at = cut - again if cut < end else end
        first += 1


def runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text (its place in the block) of every run of one kind of byte, white space left out."""
    kinds = KINDS[data]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[starts] = True
    edges = np.flatnonzero(edge)
    begins, ends = edges[:-1], edges[1:]
    real = kinds[begins] != SPACE
    begins, ends = begins[real], ends[real]
    return begins, ends, np.searchsorted(starts, begins, "right") - 1


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Hasher:
    """Hashes of any stretches of a block, from one running sum over its bytes."""

    def __init__(self, most_bytes: int = BLOCK_BYTES):
        self.up, self.down = _powers(PRIME, most_bytes + 1), _powers(UNPRIME, most_bytes + 1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=total[1:])
        return total

    def stretches(self, sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of data[begins:ends], the same wherever the bytes stand."""
        return (sums[ends] - sums[begins]) * self.down[begins] * MIX


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)
