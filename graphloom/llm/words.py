"""Fast hashing of every word of a batch of texts with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased.  Each word becomes one 64-bit
code: the polynomial of its bytes at a fixed odd base, taken from running sums
over the whole batch, then mixed.  Two different words of a corpus share a code
with a chance of about 2^-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """The words of some texts in order: their codes, the text each is from, and where it starts in ``data``."""

    codes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    data: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        size = max(n, CHUNK_BYTES + 1)
        held = np.full(size, base, dtype=np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        if size <= 2 * CHUNK_BYTES:
            _POWERS[base] = held
    return held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes; a one-to-one mapping."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_groups(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Group texts, as lower-cased UTF-8, into runs of about ``CHUNK_BYTES``; gives each run's first index."""
    run: list[bytes] = []
    first, size, i = 0, 0, -1
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace").lower() if isinstance(text, str) else b""
        if run and size + len(raw) > CHUNK_BYTES:
            yield first, run
            run, first, size = [], i, 0
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield first, run


def text_runs(texts: Iterable[str | None], rewrite: bytes) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Texts as UTF-8 in runs of about ``CHUNK_BYTES``, each with the index of the text that every piece is from.

    ``rewrite`` gives the byte that replaces each byte; it must turn all separators of words into spaces.  Texts
    longer than a run are cut at spaces, so memory follows the longest word and not the longest text.
    """
    owners: list[int] = []
    run: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace").translate(rewrite) if isinstance(text, str) else b""
        at = 0
        while at < len(raw):
            end = raw.find(b" ", at + CHUNK_BYTES) if len(raw) - at > CHUNK_BYTES else -1
            end = len(raw) if end < 0 else end
            if run and size + end - at > CHUNK_BYTES:
                yield np.array(owners), run
                owners, run, size = [], [], 0
            owners.append(i)
            run.append(raw[at:end])
            size += end - at + 1
            at = end
    if run:
        yield np.array(owners), run


def hash_words(raws: list[bytes]) -> Words:
    """Hash every word of the given lower-cased texts."""
    data = np.frombuffer(b" ".join(raws) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    powers = _powers(_BASE, len(data))
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    codes = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start])
    ends = np.cumsum([len(r) + 1 for r in raws])
    return Words(codes, np.searchsorted(ends, start, side="right"), start, data)
