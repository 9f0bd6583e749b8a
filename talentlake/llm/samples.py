"""Bounded samples of documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def sample_documents(docs: DataFrame, most: int, class_col: Column, id_col: str = "doc_id") -> DataFrame:
    """At most `most` documents of each non-null class, chosen by a hash of their id, with `class`.

    The choice reads no texts: only ids and classes are ranked, and each task passes on
    `most` of them for a class at most. Reruns agree.
    """
    ranked = docs.select(F.col(id_col).alias("chosen"), class_col.alias("class")).where("class is not null").withColumn(
        "rank", F.row_number().over(Window.partitionBy("class").orderBy(F.xxhash64("chosen", F.lit("sample")), "chosen")))
    chosen = ranked.where(F.col("rank") <= most).select("chosen", "class").distinct()
    # Bounded: `most` rows for each class.
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen")).drop("chosen")
