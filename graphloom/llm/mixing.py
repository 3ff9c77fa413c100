"""Mix document sources to target weights: how many copies of each document a training mix takes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 2
_TOLERANCE, _MOST_STEPS = 1e-4, 60
_FIRST_SHIFTS = [0.0, *(s * 10.0 ** (e / 2) for e in range(-8, 6) for s in (-1, 1))]
_ZOOMS, _ZOOM_POINTS = 4, 24


def count_words(text: str) -> Column:
    """The number of words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = MOST_COPIES) -> DataFrame:
    """The words that the mix should take of each source: ``source``, ``source_size`` and ``target``.

    Sources in order of code points, null last, get the weights in turn and share ``share`` times all words by them.
    No target exceeds ``most`` times its source's size; what is left over is shared by weight among the others.
    The result has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # A source is capped if its limit per weight lies below the level that fills the rest; the limits are taken
    # in ascending order, and the first level at or below its own source's limit is the final one.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    level = ((share * F.sum("source_size").over(everything) - most * before("source_size"))
             / (F.sum("weight").over(everything) - before("weight")))
    limit = most * F.col("source_size") / F.col("weight")
    levels = sources.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") <= limit, F.struct(limit, "level"))).over(everything)["level"])
    return levels.select("source", "source_size", F.least(
        most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size"))
    ).cast("double").alias("target"))


def _rate(tilt: Column) -> Column:
    """Copies expected of a document: 0 to 2, tilted exponentially from one copy each at 0."""
    return MOST_COPIES / (1 + F.exp(-F.greatest(F.least(tilt * F.col("length"), F.lit(700.0)), F.lit(-700.0))))


def fit_tilts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Entropy balancing: the tilt of each source at which its expected words meet the target.

    Among all rates between 0 and 2 copies with the right total, the balanced ones stay closest, in relative
    entropy, to one copy each.  They depend on a document's length through one number for each source, the
    multiplier of its word constraint.  The convex dual is solved by Newton steps, each an aggregate over the counts
    of documents of equal length; steps that leave the known bracket are replaced by its middle.  Adds ``scale``
    (lengths are divided by it) and ``tilt`` to ``targets``.  A source whose target is its limit, or empty, needs none.
    """
    lengths = materialize(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    scales = lengths.groupBy("source").agg((F.sum(F.expr("n * size * double(size)")) / F.sum(F.expr("n * size"))
                                            ).alias("scale"))
    state = materialize(targets.join(scales, targets["source"].eqNullSafe(scales["source"]), "left")
                        .drop(scales["source"]).withColumns({
                            "tilt": F.lit(0.0), "low": F.lit(-700.0), "high": F.lit(700.0),
                            "open": F.expr(f"target < {MOST_COPIES} * source_size and target > 0")}), "tilts")
    for _ in range(_MOST_STEPS):
        if state.where("open").isEmpty():
            break
        rate = _rate(F.col("tilt"))
        sums = (lengths.alias("l").join(state.where("open").alias("s"), F.expr("l.source <=> s.source"))
                .withColumn("length", F.col("size") / F.col("scale"))
                .groupBy("s.source").agg(
                    F.sum(F.col("n") * F.col("size") * rate).alias("words"),
                    F.sum(F.col("n") * F.col("size") * F.col("length") * rate * (1 - rate / MOST_COPIES)).alias("slope")))
        over = F.col("words") - F.col("target")
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(
            F.col("high"))
        step = F.col("tilt") - over / F.col("slope")
        done = F.col("words").isNull() | (F.abs(over) <= _TOLERANCE * F.col("target"))
        state = materialize(
            state.alias("t").join(sums.alias("u"), F.expr("t.source <=> u.source"), "left")
            .select("t.source", "source_size", "target", "scale",
                    F.when(done, F.col("tilt")).when((step > low) & (step < high), step).otherwise((low + high) / 2)
                    .alias("tilt"), F.when(done, F.col("low")).otherwise(low).alias("low"),
                    F.when(done, F.col("high")).otherwise(high).alias("high"), (~done).alias("open")), "tilts")
    return state.select("source", "source_size", "target", "scale", "tilt")


def _copies(tilt: Column) -> Column:
    """Whole copies of a document: its rate, rounded up where its own fixed random number is small enough."""
    return F.floor(_rate(tilt) + F.col("chance"))


def fit_rounding(sized: DataFrame, tilts: DataFrame) -> DataFrame:
    """Move each source's ``tilt`` slightly, to where the words of whole copies come nearest to the target.

    Each document rounds by a number fixed by its id, so copies only rise with the tilt.  The best place is closed
    in on by summing the words at several tilts at once, first around the balanced one, then between the two
    nearest.
    """
    state = tilts.withColumn("points", F.array(*[F.col("tilt") + s for s in sorted(_FIRST_SHIFTS)]))
    for zoom in range(_ZOOMS):
        n = len(_FIRST_SHIFTS) if zoom == 0 else _ZOOM_POINTS + 1
        state = materialize(state, "rounding")
        sums = _with_tilts(sized, state.where(f"target < {MOST_COPIES} * source_size")).groupBy("source").agg(
            F.array(*[F.sum(F.col("size") * _copies(F.col("points")[i])) for i in range(n)]).alias("words"))
        found = state.alias("t").join(sums.alias("u"), F.expr("t.source <=> u.source"), "left").select(
            "t.*", F.coalesce(F.size(F.filter("words", lambda w: w <= F.col("target"))), F.lit(0)).alias("below"),
            "words")
        left = F.greatest(F.least(F.col("below"), F.lit(n - 1)), F.lit(1))
        a, b = F.element_at("points", left), F.element_at("points", left + 1)
        nearest = F.when(F.abs(F.element_at("words", left) - F.col("target"))
                         <= F.abs(F.element_at("words", left + 1) - F.col("target")), a).otherwise(b)
        state = found.select("source", "source_size", "target", "scale",
                             F.when(F.col("words").isNull(), F.col("tilt")).otherwise(nearest).alias("tilt"),
                             F.array(*[a + (b - a) * (i / _ZOOM_POINTS) for i in range(_ZOOM_POINTS + 1)]).alias("points"))
    return materialize(state.drop("points"), "mixture")


def _with_tilts(sized: DataFrame, tilts: DataFrame) -> DataFrame:
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 11) / F.lit(float(1 << 53))
    return (sized.alias("d").join(tilts.alias("t"), F.expr("d.source <=> t.source")).drop(F.col("t.source"))
            .withColumns({"length": F.coalesce(F.col("size") / F.col("scale"), F.lit(0.0)), "chance": chance}))


def fit_mixture(sized: DataFrame) -> DataFrame:
    """The whole mixture plan, one row for each source; ``sized`` has ``doc_id``, ``source`` and ``size``."""
    return fit_rounding(sized, fit_tilts(sized, materialize(source_targets(sized), "targets")))


def add_copies(sized: DataFrame, mixture: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (0, 1 or 2) to each row, keeping its columns."""
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    return _with_tilts(sized, mixture).withColumn(
        "copies", F.when(full, MOST_COPIES).otherwise(_copies(F.col("tilt"))).cast("int")).select(
        *[F.col(f"d.`{c}`") for c in sized.columns], "source_size", "target", "copies")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How much of each document a mix takes, so that the sources meet their targets.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words taken, copies counted) and
    ``copies``, one row for each row of ``docs``.  Null texts have no words; a null source is a source of its own.
    Reruns give the same copies; repeated rows get equal ones.  No rows give no rows.
    """
    sized = materialize(docs.select("doc_id", "source", count_words("text").alias("size")), "sizes")
    return add_copies(sized, fit_mixture(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeat_to_mixture(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it, with unchanged columns."""
    sized = docs.select("doc_id", "source", count_words("text").alias("size"), F.struct("*").alias("row"))
    mixture = fit_mixture(materialize(sized.select("doc_id", "source", "size"), "sizes"))
    return add_copies(sized, mixture).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of the sources of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
