"""Parsed postings to normalized postings.

Each posting maps to typed, cleaned values and a content-based `job_id`; then one
posting is kept per (source, dt, job_id). The mapping is a single projection of
native expressions; the deduplication is one shuffle on that key.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import columns as C
from talentlake.schemas import NORMALIZED_POSTING_COLUMNS

DEDUP_KEY = ("source", "dt", "job_id")
# Shuffle partitions in which rows are gathered by key. Adaptive execution merges small ones, but
# splits none that holds whole keys, so there are enough of them for a task to sort one in memory.
# Spark measures the size of each one only below 2,000.
KEY_PARTITIONS = 1999


def map_postings(parsed: DataFrame) -> DataFrame:
    """Row-by-row normalization of parsed postings, before deduplication.

    Company, contract and URL are renamed but kept as written; the rest are cleaned.
    Rows with null titles or companies stay: dropping them is the model's job.
    """
    title = C.clean_title("title_raw")
    city = C.extract_city("location_raw")
    out = parsed.select(
        F.col("company_raw").alias("company"),
        F.col("employment_type_raw").alias("employment_type"),
        F.col("job_url_raw").alias("job_url"),
        F.col("source"),
        C.clean_tech_stack("tech_stack_raw").alias("tech_stack"),
        C.parse_salary("salary_raw").alias("salary_rs"),
        title.alias("title"),
        city.alias("city"),
        C.classify_modality("location_raw").alias("modality"),
        C.parse_collecting_date("collecting_date_raw").alias("collecting_date"),
        C.classify_seniority("seniority_raw", title).alias("seniority"),
        C.job_fingerprint(title, "company_raw", city, "job_url_raw").alias("job_id"),
        F.col("dt"),
    )
    return out


PREFERENCE_COLUMNS = ("salary_rs", "employment_type", "modality", "seniority", "tech_stack", "source", "job_id",
                      "job_url", "title", "company", "city")


def posting_preference(columns: Collection[str] = NORMALIZED_POSTING_COLUMNS) -> list[Column]:
    """Total order that picks the kept posting among those sharing a key.

    The latest collection date wins; the remaining columns break ties so the choice
    never depends on input order or partitioning, and a recomputed partition picks
    the same row. For postings that lack some columns, pass the `columns` they have.
    """
    order = [F.col("collecting_date").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in PREFERENCE_COLUMNS),
             F.col("dt").desc_nulls_last()]
    names = ["collecting_date", *PREFERENCE_COLUMNS, "dt"]
    return [column for name, column in zip(names, order) if name in columns]


def keep_first(df: DataFrame, key: list[str] | tuple[str, ...], order: list[Column]) -> DataFrame:
    """One row per key, the first by `order`.

    Rows are gathered by key before they are sorted. Sorting them where they are read first
    would take memory for a whole input split, which unfolds to many times its stored size.
    """
    return _first_of_gathered(gather(df, key), key, order)


def gather(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """The rows with those of each key together, in partitions that don't grow with the table."""
    return df.hint("rebalance", KEY_PARTITIONS, *key)


def _first_of_gathered(df: DataFrame, key: list[str] | tuple[str, ...], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    rn = "__row_in_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def keep_first_posting(postings: DataFrame, key: list[str] | tuple[str, ...], order: list[Column]) -> DataFrame:
    """`keep_first` for rows with a `job_id`, which is shuffled at half its length."""
    short = postings.withColumn("job_id", C.short_id("job_id"))
    if "job_id" in key:  # the order can't depend on it, as it is the same for all rows of a key
        return keep_first(short, key, order).withColumn("job_id", C.long_id("job_id"))
    return _first_of_gathered(gather(short, key).withColumn("job_id", C.long_id("job_id")), key, order)


def dedup_by_job_id(mapped: DataFrame) -> DataFrame:
    """Keep one normalized posting per job id within a board and run date."""
    return keep_first_posting(mapped, DEDUP_KEY, posting_preference()).select(*NORMALIZED_POSTING_COLUMNS)


def normalize_postings(parsed: DataFrame) -> DataFrame:
    """Parsed postings to normalized postings, one per (source, dt, job_id)."""
    return dedup_by_job_id(map_postings(parsed))
