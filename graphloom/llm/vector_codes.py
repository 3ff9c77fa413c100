"""Vector compression: each vector becomes a few bytes, the numbers of the codebook entries nearest to its parts.

Codebooks are learned by Lloyd's algorithm on integers.  Parts of vectors live where their codebook entry does: rows
are partitioned by (part position, entry, salt).  In each round an entry is updated from the members that reside with
it, and only members whose nearest entry has changed travel through the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.arrays import sum_by_key
from graphloom.session import materialize, new_run_dir

SCALE = 1024
LARGEST = 1 << 26
_MEMBER = "position int, entry int, salt int, part array<int>"


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Leave out rows whose vector is null or has a component that is null or not finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & ~broken)


def _integers(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Components times 1024, rounded down; short vectors are filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == dimensions).all():
        return scaled.reshape(len(lengths), dimensions)
    filled = np.zeros((len(lengths), dimensions), dtype=np.int64)
    filled[np.arange(dimensions) < lengths[:, None]] = scaled
    return filled


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the entry at the smallest squared distance, the first of equal ones, and that distance."""
    largest = max(int(np.abs(parts).max(initial=0)), int(np.abs(codebook).max(initial=0)))
    exact = np.float64 if 4 * largest * largest * parts.shape[1] < 1 << 53 else np.int64
    x, c = parts.astype(exact), codebook.astype(exact)
    apart = (c * c).sum(axis=1) - 2 * (x @ c.T)
    entry = apart.argmin(axis=1)
    return entry, (np.take_along_axis(apart, entry[:, None], axis=1)[:, 0] + (x * x).sum(axis=1)).astype(np.int64)


def _members(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray) -> list[pa.Array]:
    begins = np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1]
    return [pa.array(x.astype(np.int32)) for x in (position, entry, salt)] + [
        pa.ListArray.from_arrays(begins, pa.array(parts.astype(np.int32).ravel()))]


def _place(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Cut vectors (columns ``salt`` and ``vector``) into parts, each with its nearest entry."""
    positions, _, width = codebooks.shape

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _integers(batch["vector"], positions * width)
            salt = batch["salt"].to_numpy()
            for position, codebook in enumerate(codebooks):
                parts = whole[:, position * width:(position + 1) * width]
                yield pa.RecordBatch.from_arrays(
                    _members(np.full(len(parts), position), nearest_entries(parts, codebook)[0], salt, parts),
                    names=["position", "entry", "salt", "part"])

    return vectors.mapInArrow(place, _MEMBER)


def _reassign(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Give each member its nearest entry; ``moves`` is 1 where this is another one than before."""

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry = batch["position"].to_numpy(), batch["entry"].to_numpy()
            parts = batch["part"].flatten().to_numpy().reshape(len(position), codebooks.shape[2])
            nearest = entry.copy()
            for i in np.unique(position):
                nearest[position == i] = nearest_entries(parts[position == i], codebooks[i])[0]
            yield pa.RecordBatch.from_arrays(
                [*_members(position, nearest, batch["salt"].to_numpy(), parts),
                 pa.array((nearest != entry).astype(np.int32))], names=["position", "entry", "salt", "part", "moves"])

    return members.mapInArrow(reassign, _MEMBER + ", moves int")


def _update(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean of its members, rounded down; entries without members stay.

    Each task adds up the members that reside with it, so only sums leave it.
    """
    entries, width = codebooks.shape[1:]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((codebooks.shape[0] * entries, width + 1), dtype=np.int64)
        for batch in batches:
            parts = batch["part"].flatten().to_numpy().reshape(-1, width).astype(np.int64)
            owner = batch["position"].to_numpy().astype(np.int64) * entries + batch["entry"].to_numpy()
            owner, found = sum_by_key(owner, np.column_stack([parts, np.ones(len(parts), dtype=np.int64)]))
            sums[owner] += found
        owner = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner), pa.ListArray.from_arrays(np.arange(len(owner) + 1, dtype=np.int32) * (width + 1),
                                                       pa.array(sums[owner].ravel()))], names=["owner", "sums"])

    totals = (members.mapInArrow(add_up, "owner long, sums array<long>")
              .select("owner", F.posexplode("sums").alias("place", "part_sum"))
              .groupBy("owner", "place").agg(F.sum("part_sum").alias("total")).toArrow())
    sums = np.zeros((codebooks.shape[0] * entries, width + 1), dtype=np.int64)
    sums[totals["owner"].to_numpy(), totals["place"].to_numpy()] = totals["total"].to_numpy()
    used = sums[:, -1] > 0
    updated = codebooks.reshape(-1, width).copy()
    updated[used] = sums[used, :-1] // sums[used, -1:]
    return updated.reshape(codebooks.shape)


def learn_codebooks(vectors: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4,
                    key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Learn one codebook for each of ``positions`` equal parts of the vectors: an array (position, entry, component).

    Components are taken times 1024 and rounded down.  A codebook starts as the parts of the ``entries`` vectors with
    the smallest keys (fewer vectors: fewer entries).  Each round gives every part its nearest entry and then
    replaces the entries by their members' means, rounded down.  Vectors shorter than the longest, or than a multiple
    of ``positions``, count as filled up with zeros; components beyond 65,536 count as that.  Null keys come last.
    ``vectors`` must be usable (``usable_vectors``); without rows there are no entries.
    """
    spark = vectors.sparkSession
    width = -(-(vectors.agg(F.max(F.size(vector))).first()[0] or 0) // positions)
    first = (vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
             .orderBy(F.col("key").asc_nulls_last(), F.xxhash64("vector")).limit(entries).select("vector").toArrow())
    if not first.num_rows or not width:
        return np.zeros((positions, min(first.num_rows, 1), width), dtype=np.int64)
    seeds = _integers(first["vector"].combine_chunks(), positions * width)
    codebooks = seeds.reshape(len(seeds), positions, width).transpose(1, 0, 2)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owner = [tasks, "position", "entry", "salt"]
    salted = vectors.select(F.pmod(F.xxhash64(F.col(key)), F.lit(max(tasks // positions, 1))).cast("int").alias("salt"),
                            F.col(vector).alias("vector"))
    members = materialize(_place(salted, codebooks).repartition(*owner), "members")
    for left in reversed(range(rounds)):
        codebooks = _update(members, codebooks)
        if left:
            path = new_run_dir(spark, "staged/members")
            _reassign(members, codebooks).write.partitionBy("moves").parquet(path)
            judged = spark.read.schema(_MEMBER + ", moves int").parquet(path)
            arrived = materialize(judged.where("moves = 1").drop("moves").repartition(*owner), "moved-members")
            members = judged.where("moves = 0").drop("moves").union(arrived)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, keep: tuple[str, ...] = ("vec_id",),
                   vector: str = "embedding") -> DataFrame:
    """Code every usable vector: the columns named in ``keep``, ``code`` and ``error``.

    ``code`` has two hex digits for each part, the number of its nearest entry; ``error`` is the sum of the squared
    distances to these entries.
    """
    positions, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has 256 entries at most")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _integers(batch["_vector"], positions * width)
            found = [nearest_entries(whole[:, i * width:(i + 1) * width], c) for i, c in enumerate(codebooks)]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * positions
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in keep),
                 pa.array([digits[i * step:(i + 1) * step] for i in range(len(whole))], pa.string()),
                 pa.array(sum(apart for _, apart in found))], names=[*keep, "code", "error"])

    kept = vectors.select(*keep).schema.add("code", "string").add("error", "long")
    return vectors.select(*keep, F.col(vector).alias("_vector")).mapInArrow(encode, kept)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, joined by commas: by position, entry and place in the part."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from all usable rows of (``vec_id``, ``embedding``, ``label``), and code these rows with them.

    Adds each label's summed error (``label_error``, null being a label too) and the digest of the codebooks.
    Repeated rows count each time and come out each time; no usable rows give no rows.
    """
    vectors = usable_vectors(vectors)
    codebooks = learn_codebooks(vectors)
    coded = materialize(encode_vectors(vectors, codebooks, ("vec_id", "label")), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
