"""Find benchmark passages in documents by greedy string tiling, even where their parts are reordered."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.words import hash_words, text_groups

LEAST_TILE = 5
LEAST_COVERAGE = 0.5
BYTES_PER_BLOCK = 32 << 20
_FILTER_BITS = 22
_ROLL = np.uint64(0xD6E8FEB86659FD93)
_UNROLL = np.uint64(pow(int(_ROLL), -1, 1 << 64))
_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


class Items(NamedTuple):
    """Some benchmark items, and which of them have a given run of ``LEAST_TILE`` words."""

    ids: list
    words: list[np.ndarray]          # codes of each item's words
    runs: list[np.ndarray]           # hashes of each item's runs, sorted
    hashes: np.ndarray               # distinct pairs of run hash and item, sorted by hash
    item: np.ndarray                 # place of the item in ``ids``
    may_hold: np.ndarray             # by leading bits of a hash: whether some run has them
    short: dict[bytes, list[int]]    # items too short for a run, by their word codes


class Sums(NamedTuple):
    """Running sums of word codes times powers of an odd number, from which the hash of any window follows."""

    sums: np.ndarray
    inverse: np.ndarray

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        return (self.sums[starts + size] - self.sums[starts]) * self.inverse[starts]


def _sums(codes: np.ndarray) -> Sums:
    powers = np.ones((2, len(codes) + 1), dtype=np.uint64)
    powers[:, 1:] = np.array([[_ROLL], [_UNROLL]])
    np.multiply.accumulate(powers, axis=1, out=powers)
    return Sums(np.concatenate([[np.uint64(0)], np.cumsum(codes * powers[0, :-1])]), powers[1])


def _words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The place of each text and the codes of its words; punctuation and case do not count."""
    for first, raws in text_groups(texts):
        found = hash_words([r.translate(_PUNCTUATION) for r in raws])
        ends = np.cumsum(np.bincount(found.text, minlength=len(raws)))
        yield from enumerate(np.split(found.codes, ends[:-1]), first)


def _run_hashes(codes: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``LEAST_TILE`` words, in order."""
    n = max(len(codes) - LEAST_TILE + 1, 0)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(LEAST_TILE):
        hashes = hashes * _ROLL + codes[k:k + n]
    return hashes


def index_benchmark(ids: list, texts: list[str | None]) -> Items:
    """Index benchmark items; null texts and those without words are never found."""
    words = [np.empty(0, dtype=np.uint64)] * len(ids)
    short: dict[bytes, list[int]] = {}
    for i, codes in _words(texts):
        words[i] = codes
        if 0 < len(codes) < LEAST_TILE:
            short.setdefault(codes.tobytes(), []).append(i)
    runs = [np.unique(_run_hashes(w)) for w in words]
    hashes = np.concatenate([np.empty(0, dtype=np.uint64), *runs])
    item = np.repeat(np.arange(len(ids)), [len(r) for r in runs])
    order = np.argsort(hashes, kind="stable")
    may_hold = np.zeros(1 << _FILTER_BITS, dtype=bool)
    may_hold[hashes >> np.uint64(64 - _FILTER_BITS)] = True
    return Items(list(ids), words, runs, hashes[order], item[order], may_hold, short)


def _longest_shared(doc: tuple[Sums, np.ndarray], item: tuple[Sums, np.ndarray], most: int) -> tuple[int, int, int]:
    """The longest window of free words that both sides have, of at most ``most`` words: its size and first places.

    Each side is given with the number of free words from each place on.  If two sides share a window they share its
    shorter beginnings too, so the size is found by halving.
    """
    def shared(size: int) -> tuple[int, int, int] | None:
        starts = [np.flatnonzero(free >= size) for _, free in (doc, item)]
        hashes = [sums.hashes(at, size) for (sums, _), at in zip((doc, item), starts, strict=True)]
        both = np.isin(hashes[0], hashes[1])
        if not both.any():
            return None
        first = int(both.argmax())
        return size, int(starts[0][first]), int(starts[1][(hashes[1] == hashes[0][first]).argmax()])

    best, low, size = (0, 0, 0), LEAST_TILE, most
    while low <= most:
        found = shared(size)
        if found:
            best, low = found, size + 1
        else:
            most = size - 1
        size = (low + most + 1) // 2
    return best


def tile(doc: np.ndarray, item: np.ndarray, runs: np.ndarray) -> tuple[int, int]:
    """Greedy string tiling of a document and an item, both given as word codes.

    ``runs`` are the places in the document where a run of the item begins; other words cannot be part of a tile.  The
    longest window that is unmarked on both sides becomes a tile and marks its words, the first one of equals, until
    none of ``LEAST_TILE`` words is left.  Returns the item's words under tiles and the number of tiles.  Memory grows
    with the lengths of both sides, also where one word repeats all the time.
    """
    covered = np.zeros(len(doc) + 1, dtype=np.int64)
    np.add.at(covered, runs, 1)
    np.add.at(covered, runs + LEAST_TILE, -1)
    usable = np.flatnonzero(np.cumsum(covered)[:-1])
    gaps = np.flatnonzero(np.diff(usable) > 1) + 1
    doc = np.insert(doc[usable], gaps, 0)
    taken = [np.zeros(len(doc), dtype=bool), np.zeros(len(item), dtype=bool)]
    taken[0][gaps + np.arange(len(gaps))] = True
    sums = [_sums(doc), _sums(item)]
    size, tiles = len(item), 0
    while True:
        free = []
        for marks in taken:
            ends = np.append(np.flatnonzero(marks), len(marks))
            places = np.arange(len(marks))
            free.append(ends[np.searchsorted(ends, places)] - places)
        size, a, b = _longest_shared((sums[0], free[0]), (sums[1], free[1]),
                                     min(size, int(free[0].max(initial=0)), int(free[1].max(initial=0))))
        if not size:
            return int(taken[1].sum()), tiles
        taken[0][a:a + size] = True
        taken[1][b:b + size] = True
        tiles += 1


def find_items(texts: list[str | None], items: Items, least_coverage: float) -> list[list[tuple]]:
    """For each text, the benchmark items of which tiles cover at least a share: id, coverage, number of tiles.

    One text and one item are looked at together at any time.
    """
    found: list[list[tuple]] = [[] for _ in texts]
    for i, codes in _words(texts):
        if len(codes) < LEAST_TILE:
            found[i] = [(items.ids[k], 1.0, 1) for k in items.short.get(codes.tobytes(), ())]
            continue
        hashes = _run_hashes(codes)
        likely = np.unique(hashes[items.may_hold[hashes >> np.uint64(64 - _FILTER_BITS)]])
        low, high = (np.searchsorted(items.hashes, likely, side=side) for side in ("left", "right"))
        met = [items.item[a:b] for a, b in zip(low, high, strict=True) if a < b]
        for k in np.unique(np.concatenate(met)) if met else ():
            words = items.words[k]
            covered, tiles = tile(codes, words, np.flatnonzero(np.isin(hashes, items.runs[k])))
            if covered >= least_coverage * len(words):
                found[i].append((items.ids[k], covered / len(words), tiles))
    return found


def _finder(items: Broadcast, least_coverage: float) -> Callable[[str | Column], Column]:
    @F.pandas_udf("array<struct<item_id:long,coverage:double,tiles:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"item_id": i, "coverage": c, "tiles": n} for i, c, n in row]
                             for row in find_items(list(texts), items.value, least_coverage)], dtype=object)

    return find


def benchmark_items(benchmark: DataFrame, text: str | Column = "text",
                    least_coverage: float = LEAST_COVERAGE) -> Column:
    """A column with the items of ``benchmark`` found in a text: an array of ``item_id``, ``coverage``, ``tiles``.

    The benchmark is a stated set of queries against all documents.  It is taken in blocks of at most about 32 MB of
    text, each of which is sent to all tasks, so that its size is free.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BYTES_PER_BLOCK
    columns = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select(
            F.col("item_id").cast("long"), "text").collect()
        items = benchmark.sparkSession.sparkContext.broadcast(
            index_benchmark([r["item_id"] for r in rows], [r["text"] for r in rows]))
        columns.append(_finder(items, least_coverage)(text))
    return F.concat(*columns)


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The benchmark items that documents contain: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    One row for each document and item of which at least half the words lie in common runs of five words or more,
    in any order.  An item of fewer than five words is found only in texts that have exactly its words, as it would be
    met everywhere by chance.  Clean documents have no row.  Null and empty texts contain nothing; repeated rows are
    reported each.
    """
    return docs.select("doc_id", F.inline(benchmark_items(benchmark, "text", least_coverage)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The documents without benchmark items, all columns unchanged."""
    return docs.where(F.size(benchmark_items(benchmark, "text", least_coverage)) == 0)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
