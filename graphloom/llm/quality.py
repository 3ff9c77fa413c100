"""A document quality classifier trained by co-training on two views: the text itself, and the page's metadata."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.session import materialize

TRIPLET_FEATURES, _LAYOUT = 512, 8
_LANGUAGES, _SOURCES = 8, 16
_CHUNK = 1 << 22
MOST_LABELLED, MOST_TAUGHT = 4000, 1000
ROUNDS, SURE = 4, 0.9
KEEP_FROM = 0.5
_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 1
_KINDS[list(range(65, 91))] = 2
_KINDS[list(range(48, 58))] = 3
_KINDS[[9, 10, 11, 12, 13, 32]] = 4


def content_codes(text: str | None) -> bytes:
    """What a whole text is like, one byte for each feature: how often it uses the byte triplets of each of 512
    buckets, as logarithms, and its length, lines, repeated lines and kinds of characters.
    """
    raw = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(raw, dtype=np.uint8)
    counts, kinds = np.zeros(TRIPLET_FEATURES), np.zeros(5)
    for at in range(0, len(data), _CHUNK):
        part = data[at:at + _CHUNK + 2].astype(np.uint32)
        triplets = (part[:-2] << np.uint32(16)) | (part[1:-1] << np.uint32(8)) | part[2:]
        counts += np.bincount((triplets * np.uint32(2654435761)) >> np.uint32(23), minlength=TRIPLET_FEATURES)
        kinds += np.bincount(_KINDS[part[:_CHUNK]], minlength=5)
    lines = raw.split(b"\n")
    layout = [np.log1p(len(raw)) / 10, np.log1p(len(lines)) / 5, np.log1p(len(raw) / len(lines)) / 10,
              1 - len(set(lines)) / len(lines), *(np.sqrt(kinds[1:5] / max(len(raw), 1)) * 2)]
    codes = np.concatenate([np.log1p(counts) * 20, np.array(layout) * 100])
    return np.minimum(np.rint(codes), 255).astype(np.uint8).tobytes()


def content_view(codes: list[bytes]) -> np.ndarray:
    """Features of texts from their ``content_codes``; those of triplets are scaled to length 1."""
    rows = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(-1, TRIPLET_FEATURES + _LAYOUT).astype(np.float64)
    triplets = rows[:, :TRIPLET_FEATURES]
    return np.hstack([triplets / np.maximum(np.linalg.norm(triplets, axis=1, keepdims=True), 1e-9),
                      rows[:, TRIPLET_FEATURES:] / 100])


def metadata_view(langs: pd.Series, sources: pd.Series, lengths: pd.Series) -> np.ndarray:
    """What a crawler notes about pages without reading them: language, source and declared length."""
    out = np.zeros((len(langs), _LANGUAGES + _SOURCES + 1))
    for i, (lang, source) in enumerate(zip(langs, sources, strict=True)):
        out[i, crc32(str(lang).encode()) % _LANGUAGES] = 1
        out[i, _LANGUAGES + crc32(str(source).encode()) % _SOURCES] = 1
    out[:, -1] = np.log1p(np.maximum(pd.to_numeric(lengths).fillna(0).to_numpy(dtype=np.float64), 0)) / 10
    return out


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression with intercept (the last weight), by Newton's method."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - labels) + ridge * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x
        bend[np.diag_indices_from(bend)] += ridge
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _logits(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return rows @ weights[:-1] + weights[-1]


Views = tuple[np.ndarray, np.ndarray]


class QualityModel(NamedTuple):
    """Weights of each view, the line that calibrates each view's score, and the log odds of good documents."""

    views: Views
    calibration: Views
    prior: float

    def evidence(self, view: int, rows: np.ndarray) -> np.ndarray:
        """Log odds of good quality by one view alone."""
        return _logits(self.calibration[view], _logits(self.views[view], rows)[:, None])

    def score(self, views: Views) -> np.ndarray:
        """Probability of good quality: the evidence of both calibrated views, added to the prior odds."""
        total = self.prior + sum(self.evidence(i, v) - self.prior for i, v in enumerate(views))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def co_train(labelled: Views, labels: np.ndarray,
             surest: Callable[[QualityModel], list[tuple[np.ndarray, np.ndarray]]]) -> QualityModel | None:
    """Train one classifier for each view; in each round, each labels for the other the texts it is surest about.

    ``surest`` gives, for each view, the rows that the other view teaches it, with their labels.  A third of the
    labelled rows is kept apart to calibrate the views.  None if the labels hold one class only.
    """
    for_training = np.arange(len(labels)) % 3 > 0
    if any(len(np.unique(labels[part])) < 2 for part in (for_training, ~for_training)):
        return None
    apart = labels[~for_training].astype(float)
    prior = float(np.log(apart.mean() / (1 - apart.mean())))
    taught = [(v[:0], np.empty(0)) for v in labelled]
    for left in reversed(range(ROUNDS + 1)):
        views = tuple(fit_logistic(np.vstack([v[for_training], rows]), np.concatenate([labels[for_training], given]))
                      for v, (rows, given) in zip(labelled, taught, strict=True))
        model = QualityModel(views, tuple(fit_logistic(_logits(w, v[~for_training])[:, None], apart, 1e-2)
                                          for w, v in zip(views, labelled, strict=True)), prior)
        if left:
            taught = surest(model)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED,
                        most_taught: int = MOST_TAUGHT) -> QualityModel | None:
    """Fit the classifier on at most ``most_labelled`` labelled documents, chosen by hash of the id, and on what the
    views teach each other about all others.

    In each round every unlabelled document is scored by both views.  Each view passes on those that it is at least 90%
    sure of, the surest first, up to ``most_taught`` in all; copies of a text count once.  A view that cannot tell good
    from bad is sure of nothing and teaches nothing.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null values do not count, and of several labels of a
    document the lowest does.  None if the sample lacks good or bad documents.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    codes = F.pandas_udf(lambda texts: texts.map(content_codes), "binary")
    held = materialize(docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_id"), codes(F.coalesce("text", F.lit(""))).alias("codes"), "lang",
        "source", "n_chars"), "content-codes")
    by_hash = F.xxhash64("doc_id")
    sample = materialize(held.select("doc_id").distinct().join(labels, "doc_id").orderBy(by_hash, "doc_id")
                         .limit(most_labelled), "quality-sample")
    known = held.join(F.broadcast(sample), "doc_id").toPandas()
    known = known.sort_values(["doc_id", "text_id"], key=lambda c: c.map(lambda x: crc32(str(x).encode())))

    def surest(model: QualityModel) -> list[tuple[np.ndarray, np.ndarray]]:
        scored = materialize(held.select("doc_id", "text_id", _evidence(model)("codes", "lang", "source", "n_chars")
                                         .alias("by")).join(labels, "doc_id", "left_anti")
                             .groupBy("text_id").agg(F.min(F.struct("doc_id", "by")).alias("one"))
                             .select("text_id", "one.doc_id", "one.by.*"), "evidence")
        good = int(most_taught / (1 + np.exp(-model.prior)))
        least, picks = np.log(SURE / (1 - SURE)), []
        for teacher in ("content", "metadata"):
            for label, most in ((1, good), (-1, most_taught - good)):
                sure = F.col(teacher) * label
                picks.append(scored.where(sure >= least).orderBy(sure.desc(), "text_id").limit(most).select(
                    "doc_id", "text_id", F.lit(teacher).alias("teacher"), F.lit(float(label > 0)).alias("quality")))
        chosen = materialize(reduce(DataFrame.unionByName, picks), "taught")
        rows = held.join(F.broadcast(chosen), ["doc_id", "text_id"]).toPandas().sort_values(["teacher", "text_id"])
        return [(views_of(part)[pupil], part["quality"].to_numpy()) for pupil, part in (
            (0, rows[rows["teacher"] == "metadata"]), (1, rows[rows["teacher"] == "content"]))]

    return co_train(views_of(known), (known["quality"].to_numpy() > 0).astype(int), surest)


def views_of(rows: pd.DataFrame) -> Views:
    """Both views of rows with ``codes``, ``lang``, ``source`` and ``n_chars``."""
    return content_view(list(rows["codes"])), metadata_view(rows["lang"], rows["source"], rows["n_chars"])


def _evidence(model: QualityModel) -> Callable[..., Column]:
    @F.pandas_udf("content double, metadata double")
    def weigh(codes: pd.Series, langs: pd.Series, sources: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        views = content_view(list(codes)), metadata_view(langs, sources, lengths)
        return pd.DataFrame({name: model.evidence(i, views[i]) for i, name in enumerate(("content", "metadata"))})

    return weigh


def quality_column(model: QualityModel | None) -> Column:
    """The probability that a document is good, from ``text``, ``lang``, ``source`` and ``n_chars``; 1 without a model."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for texts, *metadata in batches:
            yield pd.Series(model.score((content_view([content_codes(t if isinstance(t, str) else None) for t in texts]),
                                         metadata_view(*metadata))))

    return score("text", "lang", "source", "n_chars")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole document: ``doc_id``, ``quality_score`` (0 to 1) and ``keep`` (score at least 0.5).

    One row for each row of ``docs``.  Null texts count as empty, and null languages and sources as values of their
    own.  Where the labels do not show both good and bad documents, everything scores 1 and is kept.
    """
    model = train_quality_model(docs, labels)
    return docs.select("doc_id", quality_column(model).alias("quality_score")).withColumn(
        "keep", F.col("quality_score") >= KEEP_FROM)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``score_quality`` keeps, all columns unchanged."""
    return docs.where(quality_column(train_quality_model(docs, labels)) >= KEEP_FROM)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learnt from ``labels``."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
