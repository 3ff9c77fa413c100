"""Document fingerprints that stay alike when a text is edited: which byte triplets it uses often, and its length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 256
# Score of one bucket for the distance between its quartiles, and its mean where both are random.
_QUARTILE_SCORE = np.array([0, 1, 2, 6])
_UNRELATED = BUCKETS * (6 * 1 + 4 * 2 + 2 * 6) / 16
_LENGTH_SCORE, _MOST_LENGTH_SCORE = 4, 64
_CHUNK = 1 << 22


def fingerprint(text: str | None) -> str:
    """The digest of a whole text: two hex digits for its length, then two bits for each bucket of byte triplets.

    Every three adjacent UTF-8 bytes are hashed into one of 256 buckets.  A bucket's two bits tell which quartile
    of all buckets its count lies in.  Null counts as empty.  Equal texts have equal digests.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, max(len(data) - 2, 0), _CHUNK):
        part = data[at:at + _CHUNK + 2].astype(np.uint32)
        triplets = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(24), minlength=BUCKETS)
    ranked = np.sort(counts)
    quartile = sum((counts > ranked[BUCKETS * k // 4 - 1]).astype(np.uint8) for k in (1, 2, 3)).reshape(-1, 4)
    length = min(int(round(np.log2(len(data) + 1) * 8)), 255)
    return f"{length:02x}{(quartile @ np.array([64, 16, 4, 1], dtype=np.uint8)).astype(np.uint8).tobytes().hex()}"


def difference(a: str, b: str) -> int:
    """The difference score of two digests: 0 for equal ones, at most 6 for each bucket plus 64 for the lengths."""
    x, y = (np.frombuffer(bytes.fromhex(d), dtype=np.uint8) for d in (a, b))
    spread = [(d[1:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8)) & 3 for d in (x, y)]
    buckets = _QUARTILE_SCORE[np.abs(spread[0].astype(np.int8) - spread[1].astype(np.int8))].sum()
    return int(buckets + min(abs(int(x[0]) - int(y[0])) * _LENGTH_SCORE, _MOST_LENGTH_SCORE))


def likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 for a difference that unrelated digests have."""
    return max(0.0, 1.0 - difference(a, b) / _UNRELATED)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the next document in ascending ``doc_id``; after the last comes the first.

    Ids are cut into blocks of like size at ids that occur, and the first document of a block is also sent to the
    block before it.  Whole texts are thus shuffled once, and no task sorts more than some blocks.  Null texts
    become empty.  Rows that share an id follow each other by a hash of the text; null ids come first.  A single
    document follows itself.
    """
    blocks = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))),
                             "text": F.coalesce("text", F.lit(""))})
    lowest, cuts = docs.agg(F.min("_id"), F.percentile_approx(
        "_id", [i / blocks for i in range(1, blocks)], F.lit(20 * blocks))).first()
    cuts = np.array(sorted({c for c in cuts or [] if c > lowest}), dtype=np.int64)

    @F.pandas_udf("own int, also int")
    def block_of(ids: pd.Series) -> pd.DataFrame:
        own = np.searchsorted(cuts, ids, side="right")
        is_first = (ids == lowest) | ((own > 0) & (np.append(lowest, cuts)[own] == ids))
        return pd.DataFrame({"own": own, "also": np.where(is_first, (own - 1) % (len(cuts) + 1), -1)})

    placed = docs.withColumn("_block", block_of("_id")).withColumn("_sent", F.explode(F.filter(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("_block.own").alias("block")),
        F.struct(F.lit(1).alias("copy"), F.col("_block.also").alias("block"))), lambda x: x["block"] >= 0)))
    in_order = Window.partitionBy("_sent.block").orderBy("_sent.copy", "_id", F.xxhash64("text"))
    return (placed.withColumn("next_text", F.lead("text").over(in_order)).where("_sent.copy = 0")
            .drop("_id", "_block", "_sent"))


def _compare(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, edited_texts, next_texts in batches:
        rows, next_print, next_text = [], "", None
        for text, edited, following in zip(texts, edited_texts, next_texts, strict=True):
            own = next_print if next_text is not None and text == next_text else fingerprint(text)
            changed = fingerprint(edited)
            next_text, next_print = following, fingerprint(following)
            rows.append((own, changed, likeness(own, changed), likeness(own, next_print)))
        yield pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited form of it, and say how alike the digests are.

    In the edited text, the last half of the code points (rounded down) gives way to the first as many of the next
    document, or all it has.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited text and to the next
    document, 0 to 1), one row for each row of ``docs``.
    """
    compare = F.pandas_udf(
        _compare, "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    half = F.expr("cast(floor(char_length(text) / 2) as int)")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half),
                      F.substring("next_text", F.lit(1), half))
    found = (with_next_text(docs.select("doc_id", "text")).withColumn("edited", edited)
             .withColumn("prints", compare("text", "edited", "next_text")))
    return found.select("doc_id", F.char_length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), "prints.*")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, compared with edited texts and with the next document."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
