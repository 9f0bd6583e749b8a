"""The corpus operators applied to a folder of stored tables, with production settings.

Each function takes a session and a folder of `<table>.parquet`, and returns a table with
digests (sizes, checksums) of what the operator makes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm import byte_bpe, exact_dedup, filter_audit, html_extraction, language_id, mixing, ngram_join
from talentlake.llm import packing, quality_classifier, quality_rules, sharding, spelling_variants, token_files
from talentlake.llm.text import whole_text
from talentlake.session import fresh_folder
from talentlake.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (3, 1, 2)


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How good every document is, by its text, by what is known about its page, and by both."""
    docs = _read(spark, tables, "documents")
    model = quality_classifier.train(docs, _read(spark, tables, "labels"))
    return quality_classifier.score(docs, model).withColumn("kept", F.col("score") >= 0.5)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    verdicts = quality_rules.judge(_read(spark, tables, "documents"), _read(spark, tables, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "broken_rules")


def held_out() -> Column:
    """Whether a document is kept from the language model's training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that learns from three quarters of the labelled ones."""
    docs = _read(spark, tables, "documents")
    model = language_id.train(docs, F.when(~held_out(), F.col("lang")))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(_read(spark, tables, "documents"), width=3, percent=90)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2,048 ids: one row per piece."""
    pieces = packing.pack_documents(_read(spark, tables, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """A mix of all sources by weight, half as large again as the corpus: words taken of each document."""
    mixed = mixing.mix(_read(spark, tables, "documents"), SOURCE_WEIGHTS, share=1.5, most_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to compressed token files and read back: one row per document."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, tables, "documents"), path, tokenizer_path())
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def sharded_documents(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard were there one more."""
    text = whole_text(F.col("text"))
    sized = _read(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    grown = sharding.jump_shard(F.col("doc_id"), shards + 1)
    return sharding.number_slots(sharding.shard_documents(sized, shards), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), grown.alias("grown_shard"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    texts = html_extraction.extract_text(_read(spark, tables, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.copy_groups(_read(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return filter_audit.audit_filters(_read(spark, tables, "documents"), _read(spark, tables, "labels"))


def word_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Words of seven letters or more with their common forms; one in 31 is misspelt on purpose."""
    words = spelling_variants.count_words(_read(spark, tables, "documents"), error_rate=31).checkpoint()
    return spelling_variants.group_variants(words)


def byte_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded by a byte-level vocabulary, and what their ids decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = byte_bpe.encode_documents(_read(spark, tables, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
