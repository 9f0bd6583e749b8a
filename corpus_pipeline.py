"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before has kept and returns documents with the same
columns; the last one returns packed token ids. `run` stores every stage's result in the
cluster's shared folder, so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from talentlake.llm import exact_dedup, mixing, ngram_join, packing, quality_rules
from talentlake.llm.bloom import drop_keys
from talentlake.llm.queries import SOURCE_WEIGHTS, tokenizer_path
from talentlake.session import fresh_folder
from talentlake.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = spark.read.parquet(table_path(tables, "labels"))
    verdicts = quality_rules.judge(docs, labels).checkpoint()
    return drop_keys(docs, "doc_id", verdicts.where("not kept").select("doc_id"))


def drop_exact_copies(_spark: SparkSession, docs: DataFrame, _tables: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(_spark: SparkSession, docs: DataFrame, _tables: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    groups = ngram_join.near_duplicates(docs).checkpoint()
    return drop_keys(docs, "doc_id", groups.where("doc_id != component_id").select("doc_id"))


def mix_sources(_spark: SparkSession, docs: DataFrame, _tables: str) -> DataFrame:
    """Take each source by its weight; a document taken twice comes twice."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS, share=1.5, most_repeats=2)


def pack(_spark: SparkSession, docs: DataFrame, _tables: str) -> DataFrame:
    """Token ids in sequences of 2,048: one row per piece of a document."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    root = fresh_folder(spark, "corpus")
    for i, (_name, stage) in enumerate(STAGES):
        path = posixpath.join(root, f"stage-{i}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
