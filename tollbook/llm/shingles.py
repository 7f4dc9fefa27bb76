"""Hashed sets of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tollbook.llm.sharding import mix64

SHINGLE_WORDS = 5
#: Bytes of text that are hashed together.
CHUNK = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.where(SPACE, np.uint64(0), mix64(np.arange(256)))
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
#: Factors of the words of a shingle.
FACTORS = mix64(np.arange(1000, 1000 + SHINGLE_WORDS)) | np.uint64(1)


class Powers:
    """Powers of the base and of its inverse modulo 2 to the 64, as many as asked for so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK * 2)
            steps = np.ones((2, size), dtype=np.uint64)
            steps[0, 1:], steps[1, 1:] = np.uint64(BASE), np.uint64(INVERSE)
            self.up, self.down = np.cumprod(steps, axis=1)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin (with one more entry at the end)."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    begin, end = edges[::2], edges[1::2]
    up, down = POWERS.upto(len(data) + 1)
    sums = np.cumsum(BYTE_VALUES[data] * up[:-1])
    hashes = (sums[end - 1] - np.where(begin > 0, sums[begin - 1], np.uint64(0))) * down[begin]
    starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return mix64(hashes), np.searchsorted(begin, starts)


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A to Z count as a to z, and words end at ASCII white space.  A text of
    fewer words than a shingle has one element, its whole sequence of words; a
    null text or one without words has none.
    """
    some, size = [], 0
    for i, text in enumerate(texts):
        some.append((text or "").encode("utf-8", "replace").lower())
        size += len(some[-1])
        if size >= CHUNK or i + 1 == len(texts):
            words, starts = word_hashes(some)
            padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
            joined = np.zeros(len(words), dtype=np.uint64)
            for k, factor in enumerate(FACTORS):
                joined += padded[k : k + len(words)] * factor
            joined = mix64(joined)
            for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if end - begin >= SHINGLE_WORDS:
                    own = np.sort(joined[begin : end - SHINGLE_WORDS + 1])
                    yield own[np.concatenate([[True], own[1:] != own[:-1]])]
                else:
                    yield mix64((words[begin:end] * FACTORS[: end - begin]).sum(keepdims=True, dtype=np.uint64))[: end - begin]
            some, size = [], 0
