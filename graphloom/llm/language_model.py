"""A bigram language model with interpolated modified Kneser-Ney smoothing, counted and applied by Spark.

Counting runs in two passes over the training texts.  Tasks count words, then pairs of adjacent words, and send
packed arrays of distinct codes to parts by hash range, which are merged and written as sorted arrays into the
shared work folder.  Every part holds a bounded share of the input, however common a word is.  Scoring tasks
memory-map these arrays, so that the model takes no memory of its own and its size is bounded by disk only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.arrays import (count_keys, map_array, pack_small, pack_sorted, save_array, sum_by_key, unpack_small,
                                  unpack_sorted, use_small_batches)
from graphloom.llm.words import hash_words, mix, text_groups
from graphloom.session import new_run_dir

# Codes of the marks before and after a text; no word is hashed to them but by a chance of 2^-64.
START, END = np.uint64(0x5374617274), np.uint64(0x456E64)
# Parts of word pairs for each shuffle partition of the session, whose number sets how much a task holds.  Words have
# one part for each partition, since every part of pairs adds to the statistics of every part of words.
PAIR_PARTS_PER_PARTITION = 4
_HELD_KEYS = 3 << 19
_PACKED = "part int, keys binary, counts binary"


class NgramModel(NamedTuple):
    """Where a model's arrays lie, and its totals; parts are in ascending order of hash range."""

    words: tuple[str, ...]          # sorted word codes of each part
    word_counts: tuple[str, ...]    # how often each word occurs in training
    contexts: tuple[str, ...]       # by word: occurrences as a first word, followers seen once, twice, more often
    preceders: tuple[str, ...]      # by word: number of distinct words before it
    pairs: tuple[str, ...]          # sorted codes of word pairs of each part
    pair_counts: tuple[str, ...]
    sizes: tuple[int, ...]          # words in each part
    tokens: int
    vocabulary: int
    distinct_pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float                # share of the word distribution left to unseen words


def discounts(seen: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from the numbers of n-grams seen once, twice, three and four times.

    Where a number is zero, as in tiny corpora, the discounts are 0.5, 1 and 1.5.
    """
    n1, n2, n3, n4 = seen
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * more / less, 0.05 * k), k - 0.05)
                 for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Equal ranges of the upper half of a code."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _split(keys: np.ndarray, counts: np.ndarray, parts: int) -> pd.DataFrame:
    cuts = np.searchsorted(_part_of(keys, parts), np.arange(parts + 1))
    return pd.DataFrame([(i, pack_sorted(keys[a:b]), pack_small(counts[a:b].astype(np.int64)))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a],
                        columns=["part", "keys", "counts"])


def _token_runs(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: the first text's place, all their tokens, the token before each, and where each text begins."""
    for first, raws in text_groups(texts):
        found = hash_words(raws)
        tokens = np.full(len(found.codes) + len(raws), END)
        tokens[np.arange(len(found.codes)) + found.text] = found.codes
        begins = np.cumsum(np.bincount(found.text, minlength=len(raws)) + 1)
        begins = np.concatenate([[0], begins[:-1]])
        before = np.concatenate([[START], tokens[:-1]])
        before[begins] = START
        yield first, tokens, before, begins


def _counter(parts: int, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Callable:
    """A task that counts keys of all its texts, and sends what it holds whenever that grows too large."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, tokens, before, _ in _token_runs(batch["text"]):
                held.append(count_keys(keys_of(tokens, before)))
                if sum(len(k) for k, _ in held) > _HELD_KEYS:
                    held = [sum_by_key(*map(np.concatenate, zip(*held, strict=True)))]
                    if len(held[0][0]) > _HELD_KEYS // 2:
                        yield _split(*held.pop(), parts)
        if held:
            yield _split(*sum_by_key(*map(np.concatenate, zip(*held, strict=True))), parts)

    return count


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return sum_by_key(np.concatenate([unpack_sorted(x) for x in rows["keys"]]),
                      np.concatenate([unpack_small(x) for x in rows["counts"]]))


@lru_cache(maxsize=4096)
def _mapped(uri: str) -> np.ndarray:
    return map_array(uri) if uri else np.empty(0, dtype=np.uint64)


def _find(parts: tuple[str, ...], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Look keys up in sorted parts: their order, their places in that order (-1: absent), the span of each part."""
    order = np.argsort(keys)
    wanted = keys[order]
    place = np.full(len(keys), -1, dtype=np.int64)
    cuts = np.searchsorted(_part_of(wanted, len(parts)), np.arange(len(parts) + 1))
    spans = []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        there = _mapped(parts[i])
        if b > a and len(there):
            at = np.minimum(np.searchsorted(there, wanted[a:b]), len(there) - 1)
            place[a:b] = np.where(there[at] == wanted[a:b], at, -1)
            spans.append((i, a, b))
    return order, place, spans


def _word_ids(parts: tuple[str, ...], sizes: tuple[int, ...], codes: np.ndarray) -> np.ndarray:
    """The place of each word in the whole vocabulary; -1 if it is unknown."""
    order, place, spans = _find(parts, codes)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    for i, a, b in spans:
        place[a:b] += np.where(place[a:b] >= 0, offsets[i], 0)
    ids = np.empty(len(codes), dtype=np.int64)
    ids[order] = place
    return ids


def _values(parts: tuple[str, ...], sizes: tuple[int, ...], ids: np.ndarray, columns: int = 1) -> np.ndarray:
    """Values kept by word id; zero for unknown words."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros((len(ids), columns), dtype=np.int64)
    order = np.argsort(ids)
    ascending = ids[order]
    cuts = np.searchsorted(ascending, offsets)
    for i in np.flatnonzero(np.diff(cuts)):
        mine = slice(cuts[i], cuts[i + 1])
        out[order[mine]] = _mapped(parts[i]).reshape(-1, columns)[ascending[mine] - offsets[i]]
    return out if columns > 1 else out[:, 0]


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One code for each pair of word ids below 2^32; different pairs have different codes."""
    return mix((first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64))


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def _seen(counts: np.ndarray) -> list[int]:
    return [int(n) for n in np.bincount(np.clip(counts, 0, 5), minlength=6)[1:5]]


def train_ngram_model(texts: DataFrame) -> NgramModel:
    """Count the bigram model of a table's ``text`` column.

    Null texts count as empty; each text gives its words and one end mark.  Repeated texts count each time.
    Without any text the model knows no word and gives each token the same chance.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "ngram-model")
    texts = texts.select("text")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts, word_parts = PAIR_PARTS_PER_PARTITION * partitions, partitions

    def merge_words(rows: pd.DataFrame) -> pd.DataFrame:
        codes, counts = _merged(rows)
        counts[codes == START] = 0
        return pd.DataFrame([(rows["part"].iloc[0], save_array(folder, codes), save_array(folder, counts),
                              len(codes), int(counts.sum()), int((counts > 0).sum()))],
                            columns=["part", "keys", "counts", "size", "tokens", "known"])

    def words_and_start(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        return np.concatenate([tokens, before[before == START]])

    words = _by_part(texts.mapInPandas(_counter(word_parts, words_and_start), _PACKED).groupBy("part").applyInPandas(
        merge_words, "part int, keys string, counts string, size long, tokens long, known long"), word_parts)
    names, sizes = _column(words, "keys", ""), _column(words, "size", 0)
    if sum(sizes) >= 1 << 32:
        raise ValueError("the vocabulary has over 2^32 words")

    def pairs_of(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        ids = _word_ids(names, sizes, tokens)
        start = _word_ids(names, sizes, np.array([START]))[0]
        first = np.concatenate([[start], ids[:-1]])
        first[before == START] = start
        return _pair_codes(first, ids)

    offsets = np.concatenate([[0], np.cumsum(sizes)])

    def merge_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        codes, counts = _merged(rows)
        both = _unmix(codes)
        first, followed = sum_by_key(both >> np.uint64(32), np.stack(
            [counts, counts == 1, counts == 2, counts > 2], axis=1, dtype=np.int32, casting="unsafe"))
        second, before = count_keys(both & np.uint64(0xFFFFFFFF))
        ids, sums = sum_by_key(np.concatenate([first, second]), np.concatenate(
            [np.pad(followed, ((0, 0), (0, 1))), np.pad(before[:, None], ((0, 0), (4, 0)))]))
        cuts = np.searchsorted(ids, offsets.astype(np.uint64))
        files = save_array(folder, codes), save_array(folder, counts.astype(np.uint32))
        return pd.DataFrame(
            [(i, int(rows["part"].iloc[0]), pack_small(np.diff(ids[a:b].astype(np.int64), prepend=0)),
              pack_small(sums[a:b].astype(np.int64).ravel()),
              *files, len(codes), _seen(counts))
             for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a],
            columns=["part", "pairs_part", "ids", "sums", "keys", "counts", "size", "seen"])

    partial = texts.mapInPandas(_counter(parts, pairs_of), _PACKED).groupBy("part").applyInPandas(
        merge_pairs, "part int, pairs_part int, ids binary, sums binary, keys string, counts string, size long, "
                     "seen array<long>")
    partial_path = f"{folder}/word-statistics"
    partial.write.parquet(partial_path)
    partial = spark.read.parquet(partial_path)

    def merge_statistics(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        table = np.zeros((sizes[part], 5), dtype=np.int64)
        for ids, sums in zip(rows["ids"], rows["sums"], strict=True):
            table[np.cumsum(unpack_small(ids)) - offsets[part]] += unpack_small(sums).reshape(-1, 5)
        before = table[:, 4]
        return pd.DataFrame([(part, save_array(folder, table[:, :4].ravel()), save_array(folder, before),
                              _seen(before), int((before > 2).sum()))],
                            columns=["part", "keys", "counts", "seen", "often"])

    pairs = _by_part(partial.select(F.col("pairs_part").alias("part"), "keys", "counts", "size", "seen").distinct(),
                     parts)
    known = _by_part(partial.groupBy("part").applyInPandas(
        merge_statistics, "part int, keys string, counts string, seen array<long>, often long"), word_parts)
    distinct_pairs = sum(_column(pairs, "size", 0))
    word_seen = _sums(known)
    word_discounts = discounts(word_seen)
    taken = sum(d * n for d, n in zip(word_discounts, (*word_seen[:2], sum(_column(known, "often", 0))), strict=True))
    return NgramModel(
        words=names, word_counts=_column(words, "counts", ""), contexts=_column(known, "keys", ""),
        preceders=_column(known, "counts", ""), pairs=_column(pairs, "keys", ""),
        pair_counts=_column(pairs, "counts", ""), sizes=sizes, tokens=sum(_column(words, "tokens", 0)),
        vocabulary=sum(_column(words, "known", 0)), distinct_pairs=distinct_pairs,
        pair_discounts=discounts(_sums(pairs)), word_discounts=word_discounts,
        word_rest=taken / distinct_pairs if distinct_pairs else 1.0)


def _by_part(rows: DataFrame, parts: int) -> list[Row | None]:
    """The few rows that describe the parts, in order; None for a part that got no keys."""
    found = {r["part"]: r for r in rows.collect()}
    return [found.get(i) for i in range(parts)]


def _column(rows: list[Row | None], name: str, missing: str | int) -> tuple:
    return tuple(missing if r is None else r[name] for r in rows)


def _sums(rows: list[Row | None]) -> list[int]:
    return [sum(r["seen"][k] for r in rows if r) for k in range(4)]


def _discounted(counts: np.ndarray, cuts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *cuts])[np.minimum(counts, 3)], 0.0)


def token_log10(model: NgramModel, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each token after the one before it, and how often the token occurs in training."""
    ids = _word_ids(model.words, model.sizes, tokens)
    start = _word_ids(model.words, model.sizes, np.array([START]))[0]
    first = np.where(before == START, start, np.concatenate([[start], ids[:-1]]))
    chance = np.full(len(tokens), model.word_rest / (model.vocabulary + 1))
    if model.distinct_pairs:
        chance += _discounted(_values(model.preceders, model.sizes, ids), model.word_discounts) / model.distinct_pairs
        followers = _values(model.contexts, model.sizes, first, 4)
        total = np.maximum(followers[:, 0], 1)
        rest = np.where(followers[:, 0] > 0, followers[:, 1:] @ np.array(model.pair_discounts) / total, 1.0)
        order, place, spans = _find(model.pairs, _pair_codes(np.maximum(first, 0), np.maximum(ids, 0)))
        counts = np.zeros(len(tokens), dtype=np.int64)
        for i, a, b in spans:
            there = place[a:b] >= 0
            counts[order[a:b][there]] = _mapped(model.pair_counts[i])[place[a:b][there]]
        counts[(first < 0) | (ids < 0)] = 0
        chance = _discounted(counts, model.pair_discounts) / total + rest * chance
    return np.log10(chance), _values(model.word_counts, model.sizes, ids)


def score_texts(docs: DataFrame, model: NgramModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole text, one row for each row of ``docs``, with the columns named in ``keep``.

    Adds ``n_tokens`` (words and one end mark), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies), ``score`` (log10 probability by the model) and
    ``perplexity`` (10 to the power of minus the mean log10 probability of a token).  Null texts count as empty.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for _, tokens, before, begins in _token_runs(batch["text"]):
                chance, counts = token_log10(model, tokens, before)
                base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
                lengths = np.diff(begins, append=len(tokens))
                found.append(np.stack([lengths, *(np.add.reduceat(x, begins)
                                                  for x in ((counts > 0).astype(np.int64), base, chance))]))
            if found:
                n, known, base, chance = np.concatenate(found, axis=1)
                yield batch[list(keep)].assign(
                    n_tokens=n.astype(np.int64), n_known=known.astype(np.int64), train_tokens=model.tokens,
                    base_score=base, score=chance, perplexity=10 ** np.minimum(-chance / n, 300))

    kept = docs.select(*keep).schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"),
                       ("score", "double"), ("perplexity", "double")):
        kept = kept.add(name, kind)
    return docs.select(*keep, "text").mapInPandas(score, kept)


def score_held_out(docs: DataFrame, folds: int = 7, held_fold: int = 2) -> DataFrame:
    """Train on all folds but one, and score every document.

    A document's fold is the CRC-32 of its id, written as text, modulo ``folds``; a null id counts as empty text.
    """
    use_small_batches(docs.sparkSession)
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    model = train_ngram_model(docs.where(fold != held_fold))
    return score_texts(docs.select("doc_id", "text", (fold == held_fold).alias("held_out")), model,
                       ("doc_id", "held_out"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table, a seventh of which is held out of training."""
    return score_held_out(spark.read.parquet(f"{data_dir}/documents.parquet"))
