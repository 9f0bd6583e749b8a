"""Exact deduplication of texts by two passes over a Bloom filter.

The first pass hashes every text into a few cells of a bit table and keeps the cells
hit more than once. In the second pass, a text is a suspect only if all its cells were
hit more than once. Suspects are shuffled by their digest and compared; all other rows
are known to be unique and pass straight through. The bit table has a fixed size, so it
can be broadcast whatever the size of the corpus; when a corpus outgrows it, more unique
rows become suspects, which costs shuffling but changes no result.

Texts are equal when they are identical after lower-casing A-Z only. Null counts as the
empty text. Of equal texts, the row with the largest id stays; of rows that also share
that id, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from talentlake.llm.bloom import BITMAPS, ask_filter, bit_table, cells
from talentlake.llm.text import fold_ascii, whole_text


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the normalised text in UTF-8."""
    return F.sha2(fold_ascii(whole_text(text)), 256)


def mark_suspects(rows: DataFrame, bitmaps: int = BITMAPS) -> DataFrame:
    """Add `suspect`, false only for rows whose `digest` is surely unique."""
    hits = rows.select(F.explode(F.array_distinct(F.array(*cells(F.col("digest"), bitmaps)))).alias("cell"))
    repeated = bit_table(hits.groupBy("cell").count().where("count > 1"))
    return ask_filter(rows, "digest", repeated, "suspect", bitmaps)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bitmaps: int = BITMAPS) -> DataFrame:
    """One row per input row: id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    An empty table gives an empty table; other columns are ignored.
    """
    # The small digest table is stored, so that the long texts are read only once.
    digests = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"),
                          text_digest(F.col(text_col)).alias("digest")).checkpoint()
    marked = mark_suspects(digests, bitmaps)
    single = marked.where(~F.col("suspect")).select(
        id_col, F.col(id_col).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    suspects = marked.where("suspect")
    groups = suspects.groupBy("digest").agg(
        F.max(F.struct(F.col(id_col).alias("id"), "row")).alias("best"), F.count("*").alias("group_size"))
    compared = suspects.join(groups, "digest").select(
        id_col, F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        "digest")
    return single.unionAll(compared).withColumnRenamed("digest", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bitmaps: int = BITMAPS) -> DataFrame:
    """The rows that stay, with all their columns.

    Only suspects are shuffled, and of each group of copies every task sends one row.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    marked = mark_suspects(rows, bitmaps)
    latest = Window.partitionBy("digest").orderBy(F.desc("id"))
    best = marked.where("suspect").withColumn("rank", F.row_number().over(latest)).where("rank = 1")
    return marked.where(~F.col("suspect")).select("doc.*").unionAll(best.select("doc.*"))
