"""Ranked word search: the documents that score highest for each of many queries, by Block-Max MaxScore.

An index holds, for shards of documents, the postings of the words sought in compressed blocks.  A search reads each
shard once for all queries.  Words are taken from the highest possible contribution to the lowest.  Once the words that
are left cannot lift a new document into the best ones, their lists only add to documents found before, and only where
the best of a block still matters; other blocks stay compressed.  At the end the best documents of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.arrays import sum_by_key, use_small_batches
from graphloom.llm.words import hash_words, text_runs
from graphloom.session import materialize

BLOCK = 128
SHARD_DOCS, SHARD_POSTINGS = 1 << 15, 1 << 21
QUERY_BYTES = 1 << 25
_NO_ID = np.iinfo(np.int64).max
#: Letters and digits of ASCII, in lower case, and all other characters make up words; the rest become spaces.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: One block of a posting list: its word, the documents it spans, how many it has, the most occurrences in one and the
#: shortest one's words, and where its bytes lie, with the bytes taken by each step and by each number of occurrences.
_BLOCK = np.dtype([("term", "<i4"), ("first", "<i4"), ("last", "<i4"), ("count", "<i4"), ("most", "<i8"),
                   ("shortest", "<i8"), ("at", "<i8"), ("step_bytes", "u1"), ("times_bytes", "u1")])


class Queries(NamedTuple):
    """Queries as lists of places in ``terms``, the sorted codes of all their words."""

    ids: list
    words: list[np.ndarray]
    terms: np.ndarray


class Statistics(NamedTuple):
    """Documents with words, all their words, and the weight of each term."""

    docs: int
    words: int
    weights: np.ndarray

    def contribution(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a document of ``length`` words where it occurs ``times`` times."""
        norm = 50 + 50 * length * self.docs // max(self.words, 1)
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm))


def parse_queries(ids: list, texts: list[str | None]) -> Queries:
    """Find the distinct words of each query; texts with the same id make one query, texts without words none."""
    found: dict = {}
    for owners, run in text_runs(texts, _WORD_BYTES):
        words = hash_words(run)
        first, used = np.flatnonzero(np.diff(words.text, prepend=-1)), np.unique(words.text)
        for i, codes in zip(owners[used], np.split(words.codes, first[1:]), strict=False):
            found.setdefault(ids[i], []).append(codes)
    codes = {i: np.unique(np.concatenate(parts)) for i, parts in found.items()}
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *codes.values()]))
    return Queries(list(codes), [np.searchsorted(terms, c) for c in codes.values()], terms)


def _least_bytes(largest: np.ndarray) -> np.ndarray:
    return np.select([largest < 1 << 8, largest < 1 << 16], [1, 2], 4).astype(np.uint8)


def _pack_shard(ids: np.ndarray, lengths: np.ndarray, keys: np.ndarray, times: np.ndarray, n_terms: int) -> dict:
    """One row of the index, from documents and the times that each (document, term) occurs.

    Documents are put in order of length, so that those of a block are alike and its bound is close.
    """
    order = np.argsort(lengths, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    term, doc = keys % n_terms, place[keys // n_terms]
    by_term = np.lexsort((doc, term))
    term, doc, times = term[by_term], doc[by_term], times[by_term]
    terms, begins, df = np.unique(term, return_index=True, return_counts=True)
    starts = np.concatenate([np.arange(b, b + n, BLOCK) for b, n in zip(begins, df, strict=True)] or [begins])
    ends = np.append(starts[1:], len(term))
    blocks = np.zeros(len(starts), dtype=_BLOCK)
    blocks["term"], blocks["count"] = term[starts], ends - starts
    body = []
    if len(starts):
        steps = np.diff(doc, prepend=0)
        steps[starts] = 0
        blocks["first"], blocks["last"] = doc[starts], doc[ends - 1]
        blocks["most"] = np.maximum.reduceat(times, starts)
        blocks["shortest"] = lengths[order][doc[starts]]
        blocks["step_bytes"] = _least_bytes(np.maximum.reduceat(steps, starts))
        blocks["times_bytes"] = _least_bytes(blocks["most"])
        sizes = blocks["count"] * (blocks["step_bytes"].astype(np.int64) + blocks["times_bytes"])
        blocks["at"] = np.cumsum(sizes) - sizes
        for s, e, a, b in zip(starts, ends, blocks["step_bytes"], blocks["times_bytes"], strict=True):
            body += [steps[s:e].astype(f"<u{a}").tobytes(), times[s:e].astype(f"<u{b}").tobytes()]
    return {"docs": len(ids), "words": int(lengths.sum()), "terms": terms, "df": df, "ids": ids[order].tobytes(),
            "lengths": lengths[order].tobytes(), "blocks": blocks.tobytes(), "body": b"".join(body)}


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Index the postings of ``terms`` in all documents that have any word, one row for each shard of documents."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, keys, times, held, postings = [], [], [], [], 0, 0
        for batch in batches:
            length = np.zeros(len(batch), dtype=np.int64)
            for owners, run in text_runs(batch["text"], _WORD_BYTES):
                words = hash_words(run)
                owner = owners[words.text]
                length += np.bincount(owner, minlength=len(length))
                at = np.minimum(np.searchsorted(terms, words.codes), max(len(terms) - 1, 0))
                sought = terms[at] == words.codes if len(terms) else np.zeros(len(at), dtype=bool)
                found = (held + owner[sought]) * max(len(terms), 1) + at[sought]
                found, n = sum_by_key(found, np.ones(len(found), dtype=np.int64))
                keys.append(found)
                times.append(n)
                postings += len(found)
            ids.append(batch["doc_id"].to_numpy())
            lengths.append(length)
            held += len(batch)
            if held >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                yield finish(ids, lengths, keys, times)
                ids, lengths, keys, times, held, postings = [], [], [], [], 0, 0
        if held:
            yield finish(ids, lengths, keys, times)

    def finish(ids: list, lengths: list, keys: list, times: list) -> pd.DataFrame:
        length = np.concatenate(lengths)
        some = np.flatnonzero(length)
        key, n = sum_by_key(*(np.concatenate([np.empty(0, np.int64), *x]) for x in (keys, times)))
        width = max(len(terms), 1)
        key = np.searchsorted(some, key // width) * width + key % width
        return pd.DataFrame([_pack_shard(np.concatenate(ids)[some], length[some], key, n, width)])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))).alias("doc_id"), "text").mapInPandas(
        build, "docs long, words long, terms array<int>, df array<long>, ids binary, lengths binary, blocks binary, "
               "body binary")


def weigh_terms(index: DataFrame, n_terms: int) -> Statistics:
    """Count documents, words and each term's documents over the whole index."""
    docs, words = index.agg(F.sum("docs"), F.sum("words")).first()
    docs, words = docs or 0, words or 0
    counts = (index.select(F.explode(F.arrays_zip("terms", "df")).alias("of"))
              .groupBy("of.terms").agg(F.sum("of.df").alias("df")).toPandas())
    weights = np.zeros(max(n_terms, 1), dtype=np.int64)
    weights[counts["terms"]] = [math.floor(1000 * math.log((2 * docs + 2) / (2 * df + 1))) for df in counts["df"]]
    return Statistics(docs, words, weights)


class _Shard:
    """The posting lists of one row of the index; blocks are unpacked when first needed."""

    def __init__(self, row: object, statistics: Statistics) -> None:
        self.ids, self.lengths = (np.frombuffer(x, dtype=np.int64) for x in (row.ids, row.lengths))
        self.blocks, self.body, self.statistics = np.frombuffer(row.blocks, dtype=_BLOCK), row.body, statistics
        self.bound = statistics.contribution(self.blocks["term"], self.blocks["most"], self.blocks["shortest"])
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def lists(self, terms: np.ndarray) -> list[tuple[int, int, int]]:
        """The first and last block of each term that the shard has, with the list's bound; highest bounds first."""
        begins, ends = (np.searchsorted(self.blocks["term"], terms, side=side) for side in ("left", "right"))
        found = [(int(self.bound[b:e].max()), int(b), int(e)) for b, e in zip(begins, ends, strict=True) if b < e]
        return sorted(found, reverse=True)

    def add(self, scores: np.ndarray, blocks: np.ndarray | range) -> None:
        """Add what the postings of some blocks contribute to their documents' scores."""
        for i in blocks:
            if i not in self.unpacked:
                block = self.blocks[i]
                n, at, step = int(block["count"]), int(block["at"]), int(block["step_bytes"])
                doc = np.cumsum(np.frombuffer(self.body, f"<u{step}", n, at), dtype=np.int64) + block["first"]
                times = np.frombuffer(self.body, f"<u{block['times_bytes']}", n, at + n * step).astype(np.int64)
                self.unpacked[i] = doc, self.statistics.contribution(block["term"], times, self.lengths[doc])
            doc, gain = self.unpacked[i]
            scores[doc] += gain

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the ``k`` best, given that ``least`` is needed."""
        scores = np.zeros(len(self.ids), dtype=np.int64)
        found = np.empty(0, dtype=np.int64)
        lists = self.lists(terms)
        left = sum(bound for bound, _, _ in lists)
        for bound, begin, end in lists:
            if left >= least:
                self.add(scores, range(begin, end))
                found = np.flatnonzero(scores)
            else:
                found = found[scores[found] + left >= least]
                block = begin + np.searchsorted(self.blocks["last"][begin:end], found)
                inside = block < end
                inside[inside] = self.blocks["first"][block[inside]] <= found[inside]
                most = np.where(inside, self.bound[np.minimum(block, end - 1)], 0)
                hopeful = scores[found] + left - bound + most >= least
                self.add(scores, np.unique(block[hopeful & inside]))
                found = found[hopeful]
            left -= bound
            if len(found) > k:
                least = max(least, int(np.partition(scores[found], len(found) - k)[len(found) - k]))
        return scores[found], self.ids[found]


def search_index(index: DataFrame, queries: Queries, statistics: Statistics, k: int, id_type: str) -> DataFrame:
    """The ``k`` best documents of each query that each task finds: ``item_id``, ``doc_id`` and ``score``."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries.ids)
        for batch in batches:
            for row in batch.itertuples():
                shard = _Shard(row, statistics)
                for i, terms in enumerate(queries.words):
                    scores, ids = best[i]
                    found, found_ids = shard.best(terms, k, int(scores[-1]) if len(scores) == k else 0)
                    scores, ids = np.concatenate([scores, found]), np.concatenate([ids, found_ids])
                    order = np.lexsort((ids, -scores))[:k]
                    best[i] = scores[order], ids[order]
        for i, (scores, ids) in zip(queries.ids, best, strict=True):
            yield pd.DataFrame({"item_id": pd.Series([i] * len(ids), dtype=object), "doc_id": ids, "score": scores})

    return index.select("ids", "lengths", "blocks", "body").mapInPandas(
        search, f"item_id {id_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """Rank all documents for every query and return the ``k`` best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``.  Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; only A-Z are lower-cased.  A word adds its rarity (in thousandths of a natural logarithm) times how often
    the document has it, a share that levels off and is lower in longer documents; all in whole numbers.  Equal scores
    rank by ascending ``doc_id``, null last.  Documents that score 0 are left out, so a query may have fewer rows or
    none; null texts have no words.  Repeated documents are ranked each; queries that share an id are one query.

    Queries are searched in blocks of about 32 MB, which bounds what the driver and the tasks hold of them.
    """
    use_small_batches(docs.sparkSession)
    kind = queries.schema["item_id"].dataType.simpleString()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES) or 1
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        parsed = parse_queries([r["item_id"] for r in rows], [r["text"] for r in rows])
        index = materialize(build_index(docs, parsed.terms), "word-index")
        part = search_index(index, parsed, weigh_terms(index, len(parsed.terms)), k, kind)
        found = part if found is None else found.union(part)
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.where("score > 0").withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"), "score"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that score highest for each item of ``benchmark``."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
