"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed pseudo-random hash. A source is thinned by keeping the
documents whose hash lies below its threshold, so choosing a sample is a filter, not a
sort, and a smaller budget always takes a subset of a larger one. The threshold comes
from histograms: word counts by source and the leading bits of the hash show in which
bucket the budget runs out, and only that bucket is split further by the next bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentlake.llm.text import words

LEVEL_BITS = 10  # each level splits a bucket into 1,024
LEVELS = 4


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most_repeats: float) -> list[float]:
    """Split `total` by weight, with no target above `most_repeats` times its source's size.

    What a full source can't take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = min(total, most_repeats * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most_repeats * sizes[i]]
        for i in full or open_:
            targets[i] = most_repeats * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """One row per source: `source`, `source_size` and `target`.

    The weights repeat over the sources in code point order, null last. There is one row
    per source, as few as the weights that someone has set for them.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                            share * sum(sizes), most_repeats)
    return sized.sparkSession.createDataFrame(
        [(r["source"], r["size"], float(t)) for r, t in zip(totals, targets)],
        "source string, source_size long, target double")


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, `repeats` of all its documents and the hash `below` which one more is taken."""
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("repeats", repeats).withColumn(
        "left", F.col("target") - F.col("repeats") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        bucket = F.shiftright("hash", shift)
        # Of the bucket that the level before has found, or of everything at first.
        inside = sized.join(F.broadcast(state.select(F.col("source").alias("of"), "below")),
                            F.col("source").eqNullSafe(F.col("of"))).where(
            F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("below", shift + LEVEL_BITS))
        upto = Window.partitionBy("of").orderBy("bucket")
        histogram = inside.groupBy("of", bucket.alias("bucket")).agg(F.sum("size").alias("words")).withColumn(
            "upto", F.sum("words").over(upto))
        joined = state.drop("words").join(histogram, F.col("source").eqNullSafe(F.col("of")), "left")
        fits = F.col("upto") <= F.col("left")
        state = joined.groupBy("source", "source_size", "target", "repeats", "left", "below").agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("taken"),
            F.min(F.when(~fits, F.struct("bucket", "words"))).alias("boundary"),
        ).select(
            "source", "source_size", "target", "repeats", (F.col("left") - F.col("taken")).alias("left"),
            F.coalesce(F.shiftleft(F.col("boundary.bucket"), shift), F.lit(1 << LEVEL_BITS * LEVELS)).alias("below"),
            F.col("boundary.words").alias("words"))
    # The last bucket holds a document or very few: it is taken if that comes nearer to the target.
    nearer = F.coalesce(F.col("left") * 2 > F.col("words"), F.lit(False)).cast("long")
    return state.select("source", "source_size", "target", "repeats", (F.col("below") + nearer).alias("below"))


def _hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 64 - LEVEL_BITS * LEVELS)


def _copies(most_repeats: int) -> Column:
    return F.least(F.col("repeats") + (F.col("hash") < F.col("below")).cast("long"), F.lit(most_repeats))


def _measure(docs: DataFrame, weights: Sequence[float], share: float, most_repeats: int, id_col: str, text_col: str,
             source_col: str) -> tuple[DataFrame, DataFrame]:
    """The size, source and hash of each document, and the thresholds `of` each source."""
    sized = docs.select(F.col(id_col), F.col(source_col).cast("string").alias("source"),
                        word_count(F.col(text_col)).alias("size"), _hash(id_col).alias("hash")).checkpoint()
    limits = thresholds(sized, source_targets(sized, weights, share, most_repeats))
    return sized, limits.withColumnRenamed("source", "of").checkpoint()


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: int = 2,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, `size` in words, its source's `source_size` and `target`, and `copies`.

    The mix holds `share` times all words. Null texts have no words, a null source is a
    source of its own, and rows that share an id are taken alike. Reruns agree.
    """
    sized, limits = _measure(docs, weights, share, most_repeats, id_col, text_col, source_col)
    # One row per source.
    return sized.join(F.broadcast(limits), F.col("source").eqNullSafe(F.col("of"))).select(
        id_col, "size", "source_size", "target", _copies(most_repeats).alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: int = 2,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each document with all its columns, as often as `mix` takes it."""
    _, limits = _measure(docs, weights, share, most_repeats, id_col, text_col, source_col)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).cast("string").alias("source"),
                       _hash(id_col).alias("hash"))
    taken = rows.join(F.broadcast(limits), F.col("source").eqNullSafe(F.col("of")))  # one row per source
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), _copies(most_repeats).cast("int")))).select("doc.*")
