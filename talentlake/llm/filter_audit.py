"""How filters interact: what each removes in every order, and its fair share of all removals.

Every document gets the set of filters that it fails. For each part of the corpus (here:
language), these sets give the documents that every coalition of filters removes; with five
filters, 32 numbers say all there is to know. From them follow

- the steps of every order: a filter after others removes what the coalition with it
  removes beyond the one without it;
- the Shapley value of each filter, its removals averaged over all orders. It is the
  additive model that fits all coalitions best by weighted least squares, given that the
  values of all filters add up to what they remove together. The normal equations are
  solved exactly, in rationals.

Documents are read once, and only counts leave Spark's aggregation: one row for each part.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import arrow_schema
from talentlake.llm.text import whole_text, words

# Conditions that a document fails a filter, over the columns of `measured_texts`.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbols",
}
COPY_FILTER = "E"  # fails all documents but the first of each text

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def shapley_values(removed: Sequence[int]) -> list[Fraction]:
    """Each filter's share of all removals.

    `removed` says how many documents each coalition removes; a coalition's position has
    the bit 1 << i for filter i. Minimises the weighted squares of `removed` less the sum
    of the members' values over all coalitions but the empty and the full one. A
    multiplier holds the sum of all values to what the full coalition removes.
    """
    n = len(removed).bit_length() - 1
    if n == 1:
        return [Fraction(removed[1])]
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]  # n values, the multiplier, the right side
    for coalition in range(1, len(removed) - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, math.comb(n, size) * size * (n - size))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[coalition]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[-1])
    for column in range(n + 1):  # elimination
        pivot = next(r for r in range(column, n + 1) if rows[r][column])
        rows[column], rows[pivot] = rows[pivot], rows[column]
        rows[column] = [x / rows[column][column] for x in rows[column]]
        for r in range(n + 1):
            if r != column and rows[r][column]:
                factor = rows[r][column]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[column])]
    return [row[-1] for row in rows[:n]]


def audit_part(part: str, names: str, total: int, removed: Sequence[int], good: Sequence[int],
               toxic: Sequence[int]) -> Iterator[tuple]:
    """The rows of one part: every step of every order of the filters."""
    full, orders = len(removed) - 1, math.factorial(len(names))
    shares = [int(value * orders) for value in shapley_values(removed)]  # whole numbers: sums over the orders
    for order in itertools.permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield (part, "".join(names[j] for j in order), step, total - removed[after], here,
                   removed[1 << i] - here, removed[full] - removed[full ^ 1 << i], good[after] - good[before],
                   toxic[after] - toxic[before], shares[i])
            before = after


def _audit(batches: Iterator[pa.RecordBatch], names: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            rows = audit_part(part["part"], names, part["total"], part["removed"], part["good"], part["toxic"])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def measured_texts(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """What the filters ask about each whole text; null counts as the empty text, and a null part as ''."""
    text = whole_text(F.col(text_col))
    listed = docs.select(F.col(id_col).alias("id"), whole_text(F.col(part_col)).alias("part"), text.alias("whole"),
                         words(text).alias("listed"))
    return listed.select(
        "id", "part", F.unhex(F.sha2("whole", 256)).alias("digest"), F.size("listed").cast("long").alias("n_words"),
        F.size(F.array_distinct("listed")).cast("long").alias("n_distinct"),
        F.regexp_count("whole", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.length("whole").cast("long").alias("n_chars"), F.col("whole").rlike(r"[#$%&*|]").alias("has_symbols"))


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = TEXT_FILTERS, id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step; `AUDIT` has the columns.

    `filters` names conditions of failure by single letters; the filter of copies comes
    last. `labels` has the id, `quality` and `toxic`, each 1, 0 or null. Of rows that share
    a text and an id, one counts as the first. An empty table gives no rows.
    """
    failed = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(filters.values())]
    measured = measured_texts(docs, id_col, text_col, part_col).select(
        "id", "part", "digest", functools.reduce(Column.__add__, failed).alias("failed"))
    known = labels.groupBy(F.col(id_col).alias("labelled")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    stored = measured.join(known, F.col("id") == F.col("labelled"), "left").select(
        "id", "part", "digest", "failed", F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic")).checkpoint()

    # The first document of each text passes the filter of copies. So that no row needs to
    # know it, all documents are counted as copies, and the first ones are moved over.
    copies = 1 << len(filters)
    firsts = stored.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", "good", "toxic")).alias("first")).select(
        "first.*")
    moved = F.inline(F.array(F.struct(F.col("failed"), F.lit(1).alias("n")),
                             F.struct((F.col("failed") + copies).alias("failed"), F.lit(-1).alias("n"))))
    counted = stored.select("part", "good", "toxic", (F.col("failed") + copies).alias("failed"), F.lit(1).alias("n")).unionAll(
        firsts.select("part", "good", "toxic", moved))

    def removed(value: Column) -> Column:
        """By coalition, the sum of a value over the documents that fail any of its filters."""
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(coalition) != 0, value).otherwise(0))
                         for coalition in range(2 * copies)])

    sums = counted.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    parts = sums.groupBy("part").agg(F.sum("n").alias("total"), removed(F.col("n")).alias("removed"),
                                     removed(F.col("good")).alias("good"), removed(F.col("toxic")).alias("toxic"))
    names = "".join(filters) + COPY_FILTER
    return parts.mapInArrow(functools.partial(_audit, names=names, schema=arrow_schema(AUDIT)), AUDIT)
