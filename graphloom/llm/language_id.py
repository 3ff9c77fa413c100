"""Language identification by cross-parsing: how few phrases of a language's own text a text can be cut into."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.arrays import map_array, save_array, use_small_batches
from graphloom.session import new_run_dir

UNDETERMINED = "und"
WINDOW = 256
_LANES = 1 << 13
_FILL = b"\xff"  # no byte of UTF-8 text
_LITERAL_BITS = 8
_NOT_LETTERS = re.compile(r"[\W\d_]+")


class Language(NamedTuple):
    """The suffix automaton of one language's sample.

    ``table`` is the address of its transitions, one row for each state; ``columns`` gives the column of each byte;
    ``size`` is the sample's length in bytes.
    """

    lang: str
    table: str
    columns: bytes
    size: int


def letters(text: str | None) -> bytes:
    """The lower-case words of a text as UTF-8, one space between two; everything but letters separates words."""
    found = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    return found.encode("utf-8", "replace") if any(map(str.isalpha, found)) else b""


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """The smallest automaton whose paths from state 0 spell exactly the substrings of ``data``."""
    steps: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for byte in data:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at < 0:
            continue
        reached = steps[at][byte]
        if length[reached] == length[at] + 1:
            link[new] = reached
            continue
        copy = len(steps)
        steps.append(steps[reached].copy())
        length.append(length[at] + 1)
        link.append(link[reached])
        link[reached] = link[new] = copy
        while at >= 0 and steps[at].get(byte) == reached:
            steps[at][byte] = copy
            at = link[at]
    return steps


def transition_table(data: bytes) -> tuple[np.ndarray, bytes]:
    """The automaton of ``data`` as one array, and the column of each byte in it.

    An entry holds twice the offset of the next state's row, plus 1 where the byte starts a new phrase: at the start,
    and where the text so far with this byte added is no substring of ``data``.  A byte that ``data`` lacks is a
    phrase of its own.  The fill byte leads to the start and starts nothing.
    """
    steps = suffix_automaton(data)
    seen = sorted(set(data))
    width = len(seen) + 2
    columns = np.zeros(256, dtype=np.uint8)
    columns[seen] = np.arange(1, width - 1)
    columns[_FILL[0]] = width - 1
    start = np.ones(width, dtype=np.int32)
    start[columns[list(steps[0])]] += np.array(list(steps[0].values()), dtype=np.int32) * width * 2
    start[-1] = 0
    table = np.tile(start, (len(steps), 1))
    for state, onward in enumerate(steps[1:], 1):
        for byte, reached in onward.items():
            table[state, columns[byte]] = reached * width * 2
    return table.ravel(), columns.tobytes()


def count_phrases(table: np.ndarray, columns: bytes, windows: np.ndarray) -> np.ndarray:
    """How many phrases each window (a row of bytes) is cut into, taking the longest match each time.

    All windows advance together, one byte a step.
    """
    column = np.frombuffer(columns, dtype=np.uint8).astype(np.int32)
    counts = np.zeros(len(windows), dtype=np.int64)
    for first in range(0, len(windows), _LANES):
        part = column[np.ascontiguousarray(windows[first:first + _LANES].T)]
        at, entry = np.zeros(part.shape[1], dtype=np.int32), np.empty(part.shape[1], dtype=np.int32)
        for here in part:
            at += here
            np.take(table, at, out=entry, mode="clip")
            counts[first:first + _LANES] += entry & 1
            np.right_shift(entry, 1, out=at)
    return counts


def learn_languages(docs: DataFrame, sample_docs: int = 256, sample_bytes: int = 1 << 16) -> list[Language]:
    """Build one suffix automaton for each value of ``lang`` from the columns ``doc_id``, ``text`` and ``lang``.

    The fit is on a bounded sample: for each language the ``sample_docs`` rows whose ids hash lowest, and of their
    letters as many windows, spread evenly over all of them, as fit into ``sample_bytes``.  Rows without text or
    language are no examples; a language without a letter in its sample is not learned.
    """
    folder = new_run_dir(docs.sparkSession, "languages")
    order = F.xxhash64(F.col("doc_id").cast("string"))
    examples = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "text", order.alias("at"))
    lowest = Window.partitionBy("lang").orderBy("at")
    limits = (examples.select("lang", "at").withColumn("rank", F.row_number().over(lowest))
              .where(F.col("rank") <= sample_docs).groupBy("lang").agg(F.max("at").alias("limit")))

    def build(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["at", "text"]).head(sample_docs)
        text = b" ".join(filter(None, map(letters, found["text"])))
        windows = range(0, len(text), WINDOW)
        taken = np.unique(np.linspace(0, len(windows) - 1, max(sample_bytes // WINDOW, 1)).astype(int)) if text else []
        text = b"".join(text[windows[i]:windows[i] + WINDOW] for i in taken)
        if not text:
            return pd.DataFrame({"lang": [], "table": [], "columns": [], "size": []})
        table, columns = transition_table(text)
        return pd.DataFrame([Language(found["lang"].iloc[0], save_array(folder, table), columns, len(text))])

    # One row for each language, as many as the models that every task will hold: small enough to send to all tasks.
    rows = (examples.join(F.broadcast(limits), "lang").where(F.col("at") <= F.col("limit")).drop("limit").groupBy("lang")
            .applyInPandas(build, "lang string, table string, columns binary, size long").collect())
    return sorted(Language(r["lang"], r["table"], bytes(r["columns"]), r["size"]) for r in rows)


def phrase_bits(texts: list[bytes], languages: list[Language], tables: list[np.ndarray]) -> np.ndarray:
    """The bits to write each text (a row) as phrases of each language's sample (a column).

    A phrase costs the bits of a place in the sample and of one byte, so that small samples have no advantage.
    Phrases end with each window of 256 bytes, which lets all windows be cut at once.
    """
    counts = [-(-len(t) // WINDOW) for t in texts]
    padded = b"".join(t.ljust(n * WINDOW, _FILL) for t, n in zip(texts, counts, strict=True))
    windows = np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    return np.stack([np.bincount(owner, count_phrases(table, lang.columns, windows), len(texts))
                     * (np.log2(lang.size) + _LITERAL_BITS)
                     for lang, table in zip(languages, tables, strict=True)], axis=1)


def identify_languages(docs: DataFrame, languages: list[Language], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Name the language of every whole text, one row for each row of ``docs``, with the columns named in ``keep``.

    ``lang_pred`` is the language whose phrases write the text in the fewest bits; of equal ones the first by name.
    ``score`` is its probability if each language is as likely as its phrases make the text.  A text that is null or
    has no letter is ``und`` with score 0, and so is every text if no language was learned.
    """

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [map_array(lang.table) for lang in languages]
        names = np.array([lang.lang for lang in languages] + [UNDETERMINED], dtype=object)
        for batch in batches:
            texts = [letters(t) for t in batch["text"]]
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            some = np.flatnonzero([bool(t) for t in texts]) if languages else np.empty(0, dtype=int)
            if len(some):
                bits = phrase_bits([texts[i] for i in some], languages, tables)
                best[some] = bits.argmin(axis=1)
                score[some] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            yield batch[list(keep)].assign(lang_pred=names[best], score=score)

    kept = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*keep, *({"text"} - set(keep))).mapInPandas(identify, kept)


def identify_held_out(docs: DataFrame, folds: int = 5, held_fold: int = 0) -> DataFrame:
    """Learn from all folds but one, and name the language of every document.

    A document's fold is the CRC-32 of its id, written as text, modulo ``folds``; a null id counts as empty text.
    """
    use_small_batches(docs.sparkSession)
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    languages = learn_languages(docs.where(fold != held_fold))
    return identify_languages(docs.select("doc_id", "text", (fold == held_fold).alias("held_out")), languages,
                              ("doc_id", "held_out"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, a fifth of which is held out of training."""
    return identify_held_out(spark.read.parquet(f"{data_dir}/documents.parquet"))
