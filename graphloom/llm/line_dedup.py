"""Remove lines that nearly repeat an earlier line of any document, by an exact set-similarity join of their words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from graphloom.llm.arrays import pack, unpack
from graphloom.llm.words import hash_words, mix, text_groups
from graphloom.session import materialize

SIMILARITY = 0.8
_RARITY_BITS = 20
_REPEAT_BITS = 24
_SURVEY_PARTS = 64
_WANTED_BITS = 23
_SKETCH = ("sketch_0", "sketch_1", "sketch_2", "sketch_3")
_SKETCH_COLUMNS = ", ".join(f"{name} long" for name in _SKETCH)


class Lines(NamedTuple):
    """The non-blank lines of some texts, each as a set of words in one common order, the rarest first."""

    text: np.ndarray
    line_no: np.ndarray      # from 1, blank lines counted
    words: np.ndarray        # codes of all lines' words, line after line
    begins: np.ndarray       # where each line's words begin
    sizes: np.ndarray
    set_id: np.ndarray       # equal for equal sets, but for a chance of 2^-64
    bits: np.ndarray         # parity of the words at each of 64 places


def line_sets(raws: list[bytes], rarity: np.ndarray) -> Lines:
    """Split lower-cased texts into lines of distinct words, ordered by ``rarity`` (a level for each leading code bits)."""
    found = hash_words(raws)
    breaks = np.flatnonzero(found.data == 10)
    text_begins = np.cumsum([0, *(len(r) + 1 for r in raws)])[:-1]
    line = np.searchsorted(breaks, found.start)
    line_no = line - np.searchsorted(breaks, text_begins)[found.text] + 1
    group = np.cumsum(np.concatenate([[0], (np.diff(line) != 0) | (np.diff(found.text) != 0)])).astype(np.uint64)
    if not len(found.codes):
        none = np.empty(0, dtype=np.int64)
        return Lines(none, none, none.astype(np.uint64), none, none, none, none)
    level = rarity[found.codes >> np.uint64(64 - _RARITY_BITS)].astype(np.uint64)
    order = np.argsort((group << np.uint64(40)) | (level << np.uint64(32)) | (found.codes >> np.uint64(32)))
    group, codes = group[order], found.codes[order]
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (codes[1:] != codes[:-1])])
    order, group, codes = order[new], group[new], codes[new]
    begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    return Lines(found.text[order[begins]], line_no[order[begins]], codes, begins, np.diff(begins, append=len(codes)),
                 mix(np.add.reduceat(mix(codes), begins)).view(np.int64),
                 np.bitwise_xor.reduceat(np.uint64(1) << (codes & np.uint64(63)), begins).view(np.int64))


def _sketch(words: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Parity of each line's words at 256 places, which tells long lines apart where 64 places do not."""
    if not len(words):
        return [np.empty(0, dtype=np.int64)] * len(_SKETCH)
    place = np.uint64(1) << (words & np.uint64(63))
    part = (words >> np.uint64(6)) % np.uint64(len(_SKETCH))
    return [np.bitwise_xor.reduceat(np.where(part == np.uint64(k), place, np.uint64(0)), np.cumsum(sizes) - sizes)
            .view(np.int64) for k in range(len(_SKETCH))]


def _prefix(sizes: np.ndarray) -> np.ndarray:
    """How many of a set's rarest words must hold one of any similar set; none for sets too small to have one."""
    least = np.ceil(SIMILARITY * sizes - 1e-9).astype(np.int64)
    return np.where(sizes < SIMILARITY / (1 - SIMILARITY) - 1e-9, 0, sizes - least + 1)


def _short(words: np.ndarray) -> np.ndarray:
    """The upper 32 bits of word codes; two words of a pair of lines share them with a chance below one in a million."""
    return (words >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _first_words(lines: Lines, chosen: np.ndarray | slice, sizes: np.ndarray) -> np.ndarray:
    """The first ``sizes`` words of each chosen line, line after line."""
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(lines.begins[chosen] - ends + sizes, sizes)
    return lines.words[place]


def _lists(words: np.ndarray, sizes: np.ndarray, left_out: np.ndarray | None = None) -> pa.ListArray:
    """Lists of the given sizes; words that are ``left_out`` become null and keep their place."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                    pa.array(_short(words), mask=left_out))


class WordUse(NamedTuple):
    """What is known of all words: how common those of a range are, and which may occur more than once."""

    rarity: np.ndarray       # a level from 0 for each of 2^20 ranges of word codes
    repeated: np.ndarray     # one bit for each of 2^24 ranges

    def is_single(self, words: np.ndarray) -> np.ndarray:
        """True for words that occur once in all texts, so no two lines share them."""
        place = words >> np.uint64(64 - _REPEAT_BITS)
        return (self.repeated[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 0


def _survey_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _RARITY_BITS, dtype=np.int64)
    seen, again = np.zeros((2, 1 << _REPEAT_BITS), dtype=bool)
    last = np.zeros(1 << _REPEAT_BITS, dtype=np.int32)
    for batch in batches:
        for _, raws in text_groups(batch.column(0).to_pylist()):
            codes = hash_words(raws).codes
            np.add.at(counts, (codes >> np.uint64(64 - _RARITY_BITS)).astype(np.int64), 1)
            place = (codes >> np.uint64(64 - _REPEAT_BITS)).astype(np.int64)
            order = np.arange(len(place), dtype=np.int32)
            last[place] = order
            again[place[seen[place] | (last[place] != order)]] = True
            seen[place] = True
    parts = [x.reshape(_SURVEY_PARTS, -1) for x in (counts, seen, again)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(_SURVEY_PARTS), pa.int32()), pa.array([pack(c) for c in parts[0]], pa.binary()),
         *(pa.array([np.packbits(x, bitorder="little").tobytes() for x in part], pa.binary()) for part in parts[1:])],
        ["part", "counts", "seen", "again"])


def _join_surveys(found: pd.DataFrame) -> pd.DataFrame:
    """One part of the tables, from those of all tasks: a word is repeated if one task says so or two have seen it."""
    counts, seen, again = 0, 0, 0
    for row in found.itertuples():
        here = np.frombuffer(row.seen, dtype=np.uint8)
        again = again | np.frombuffer(row.again, dtype=np.uint8) | (seen & here)
        seen, counts = seen | here, counts + unpack(row.counts, np.int64)
    return pd.DataFrame({"part": found["part"].iloc[:1], "counts": [pack(counts)], "again": [again.tobytes()]})


def survey_words(docs: DataFrame) -> WordUse:
    """Count the words of all texts in tables whose size does not depend on how many words there are."""
    rows = (docs.select("text").mapInArrow(_survey_words, "part int, counts binary, seen binary, again binary")
            .groupBy("part").applyInPandas(_join_surveys, "part int, counts binary, again binary")
            .orderBy("part").collect())
    if not rows:
        return WordUse(np.zeros(1 << _RARITY_BITS, dtype=np.uint8), np.zeros(1 << (_REPEAT_BITS - 3), dtype=np.uint8))
    counts = np.concatenate([unpack(bytes(r["counts"]), np.int64) for r in rows])
    return WordUse(np.minimum(np.log2(counts + 1) * 6, 255).astype(np.uint8),
                   np.concatenate([np.frombuffer(r["again"], dtype=np.uint8) for r in rows]))


def _least_overlap(a: Column, b: Column) -> Column:
    """Words that sets of the given sizes must share to be similar."""
    return F.ceil(SIMILARITY / (1 + SIMILARITY) * (a + b) - 1e-9)


def _may_match(size_a: Column, size_b: Column, least: Column) -> Column:
    """Length and positional filters for rows ``a`` and ``b`` that share a word at some place of their ordered sets."""
    at_a, at_b = (F.col(f"{side}.size_at").bitwiseAND(0xFFFFFFFF) for side in "ab")
    return (F.least(size_a, size_b) >= F.greatest(size_a, size_b) * SIMILARITY - 1e-9) & (
        F.least(at_a, at_b) + F.least(size_a - at_a, size_b - at_b) >= least)


def text_identity(text: str = "text") -> Column:
    """Tells apart texts that share a ``doc_id``."""
    return F.xxhash64(text)


def find_repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that repeat, or nearly repeat, an earlier one.

    Lines are sets of words (case does not count).  A line is removed if any line before it, in order of ``doc_id``
    and place, shares at least 0.8 of their joint words (Jaccard).  Returns one row for each ``doc_id``: ``n_lines``
    (non-blank lines) and ``removed`` (numbers of removed lines, from 1, ascending).  Documents without words have
    no lines; rows that share an id are reported together; null ids come first.
    """
    return _removed_lines(judge_lines(docs), "doc_id")


def _removed_lines(judged: DataFrame, *by: str) -> DataFrame:
    return judged.groupBy(*by).agg(F.count("line_no").alias("n_lines"), F.array_sort(
        F.collect_set(F.when(F.col("repeats"), F.col("line_no")))).alias("removed"))


def judge_lines(docs: DataFrame) -> DataFrame:
    """Whether each non-blank line repeats an earlier one: ``doc_id``, ``text_id``, ``line_no`` and ``repeats``.

    A text without lines has one row with nulls.

    Equal sets are joined once.  A first join over the rarest words only marks sets that may have a partner, by
    size, position and parity of words, and leaves out words that occur only once; a second one, over marked sets,
    compares parity at more places; a third one,
    over what is left with all words, counts the overlap.  All are semi-joins, which stop at a set's first partner,
    so no pairs of a large group are written out.  A word
    whose predecessors in both sets are equal too is passed over, since the pair also meets at those; so whole word
    lists travel once for each run of shared words, not for each word.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", text_identity().alias("text_id"), "text")
    use = spark.sparkContext.broadcast(survey_words(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.columns[:2]
            for first, raws in text_groups(batch.column(2).to_pylist()):
                lines = line_sets(raws, use.value.rarity)
                rarest = _prefix(lines.sizes)
                words = _first_words(lines, slice(None), rarest)
                empty = np.setdiff1d(np.arange(len(raws)), lines.text)
                yield pa.RecordBatch.from_arrays([
                    *(i.take(pa.array(first + lines.text)) for i in ids), pa.array(lines.line_no, pa.int32()),
                    pa.array(lines.set_id), pa.array(lines.sizes, pa.int32()), pa.array(lines.bits),
                    _lists(words, rarest, use.value.is_single(words))], schema.names)
                yield pa.RecordBatch.from_arrays([
                    *(i.take(pa.array(first + empty)) for i in ids), *(pa.nulls(len(empty), t) for t in kinds)],
                    schema.names)

    schema = docs.select("doc_id", "text_id").schema
    for name, kind in (("line_no", IntegerType()), ("set_id", LongType()), ("size", IntegerType()),
                       ("bits", LongType()), ("rarest", ArrayType(IntegerType()))):
        schema = schema.add(name, kind)
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
    lines = materialize(docs.mapInArrow(describe, schema), "lines")
    sets = materialize(lines.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "line_no", "text_id")).alias("first"),
        F.min(F.struct("size", "bits", "rarest")).alias("set"))
        .select("set_id", "first", "set.*"), "line-sets")

    rows = sets.select("set_id", "size", "bits", "rarest", F.posexplode("rarest").alias("at", "word")).where(
        "word is not null").select("set_id", "bits", "word", F.when(
            F.col("at") > 0, F.get("rarest", F.col("at") - 1)).alias("before"),
            F.shiftleft(F.col("size").cast("long"), 32).bitwiseOR(F.col("at").cast("long")).alias("size_at"))
    size_a, size_b = (F.shiftright(f"{side}.size_at", 32) for side in "ab")
    least = _least_overlap(size_a, size_b)
    marked = materialize(rows.alias("a").join(
        rows.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("a.set_id") != F.col("b.set_id"))
        & F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True)) & _may_match(size_a, size_b, least)
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= size_a + size_b - 2 * least), "left_semi")
        .select("set_id", F.shiftright("size_at", 32).cast("int").alias("size"), "word"), "marked-lines")
    least = _least_overlap(F.col("a.size"), F.col("b.size"))
    wanted = spark.sparkContext.broadcast(_id_filter(marked))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raws in text_groups(batch.column(0).to_pylist()):
                found = line_sets(raws, use.value.rarity)
                place = found.set_id.view(np.uint64) >> np.uint64(64 - _WANTED_BITS)
                mine = np.flatnonzero(wanted.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                mine = mine[np.unique(found.set_id[mine], return_index=True)[1]]
                sizes = found.sizes[mine]
                words = _first_words(found, mine, sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.set_id[mine]), _lists(words, sizes), *map(pa.array, _sketch(words, sizes))],
                    ["set_id", "words", *_SKETCH])

    spelled = materialize(
        docs.select("text").mapInArrow(spell_out, f"set_id long, words array<int>, {_SKETCH_COLUMNS}").groupBy("set_id")
        .agg(F.first(F.struct("words", *_SKETCH)).alias("set")).join(sets.select("set_id", "first"), "set_id")
        .select("set_id", "first", "set.*"), "line-words")
    sketched = spelled.select("set_id", *_SKETCH).join(marked, "set_id")
    apart = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _SKETCH)
    close = materialize(sketched.alias("a").join(
        sketched.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("a.set_id") != F.col("b.set_id"))
        & (apart <= F.col("a.size") + F.col("b.size") - 2 * least), "left_semi")
        .select("set_id", "size", "word"), "close-lines")
    rows = spelled.select("set_id", "first", "words").join(close, "set_id")
    near = materialize(rows.alias("a").join(
        rows.alias("b"), (F.col("a.word") == F.col("b.word")) & (F.col("a.set_id") != F.col("b.set_id"))
        & (F.col("b.first") < F.col("a.first")) & (F.size(F.array_intersect("a.words", "b.words")) >= least),
        "left_semi").select("set_id").distinct(), "near-lines")
    verdicts = materialize(sets.select("set_id", "first").join(near.withColumn("near", F.lit(True)), "set_id", "left"),
                           "line-verdicts")
    repeats = F.col("near").isNotNull() | (F.struct("doc_id", "line_no", "text_id") != F.col("first"))
    return lines.select("doc_id", "text_id", "line_no", "set_id").join(verdicts, "set_id", "left").select(
        "doc_id", "text_id", "line_no", repeats.alias("repeats"))


def _id_filter(marked: DataFrame) -> np.ndarray:
    """A table of 2^23 bits, one for each range of set ids, that is set where ``marked`` has an id.

    Its size is fixed.  A set that passes by chance is only spelled out in vain.
    """
    place = F.shiftrightunsigned("set_id", 64 - _WANTED_BITS)
    rows = marked.select((place / 32).cast("int").alias("at"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(set_id, {64 - _WANTED_BITS}) % 32 as int))").alias("bit")).groupBy(
        "at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (_WANTED_BITS - 5), dtype="<u4")
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return out.view(np.uint8)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their repeated lines taken out of ``text``; other columns unchanged.

    Texts that share an id are looked at each on its own.
    """
    removed = materialize(_removed_lines(judge_lines(docs), "doc_id", "text_id").where("size(removed) > 0"), "removed")
    kept = F.concat_ws("\n", F.filter(F.split("d.text", "\n"), lambda line, i: ~F.array_contains("r.removed", i + 1)))
    text = F.when(F.col("r.removed").isNull(), F.col("d.text")).otherwise(kept).alias("text")
    return docs.alias("d").join(removed.alias("r"), F.expr("d.doc_id <=> r.doc_id and xxhash64(d.text) = r.text_id"),
                                "left").select(*[text if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])


def find_repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines of the whole ``documents`` table."""
    return find_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
