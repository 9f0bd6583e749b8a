"""Daily jobs over the lake, each replacing exactly the run dates it is given.

    collect_day     fetched pages  -> bronze/raw_pages      (intake, stop at failure)
    parse_day       bronze pages   -> silver/parsed         (card extraction)
    normalize_day   silver/parsed  -> silver/normalized     (cleaning, per-board dedup)
    model_day       normalized     -> gold/<five tables>    (cross-board model)
    refresh_days    all four, for a set of run dates
    take_down       removes postings on request, for good

Run dates are always arguments; nothing reads the clock. Each job reads only the
partitions of its dates, so one date at a time gives the same rows as all at once,
and rerunning a date rewrites the same rows. A date whose input disappeared is
emptied in every layer it reaches.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from talentlake.functions import columns as C
from talentlake.operators.extract import extract_postings
from talentlake.operators.model import build_model
from talentlake.operators.normalize import normalize_postings
from talentlake.operators.pages import collect_day as collect_pages
from talentlake.schemas import EXTRACTED_POSTING_COLUMNS, PARSED_POSTINGS
from talentlake.sources import lake
from talentlake.sources.old_pages import read_old_pages


def _days(days: Iterable) -> list:
    return sorted(set(days))


def all_days(df: DataFrame) -> list:
    """Distinct run dates of a table (one small row per date)."""
    return sorted(r.dt for r in df.select("dt").distinct().collect() if r.dt is not None)


def _folders(spark: SparkSession, only: list[str] | None) -> list[str] | None:
    """Folder keys of the boards that a run is limited to."""
    if only is None:
        return None
    named = spark.createDataFrame([(name,) for name in only], "name string")
    return [r.slug for r in named.select(C.source_slug("name").alias("slug")).distinct().collect()]


def _of_boards(df: DataFrame, only: list[str] | None) -> DataFrame:
    return df if only is None else df.where(F.col("source").isin(only))


def _with_neighbours(rows: DataFrame, read_stored: Callable[[], DataFrame], only: list[str] | None) -> DataFrame:
    """A limited run's rows, and the stored ones of other boards that share a folder with its boards.

    Names that differ only in dots and capitals have the same folder, which is replaced as
    a whole, so the other boards' rows are written again. A run of all boards reads none of
    the stored rows.
    """
    if only is None:
        return rows
    own = F.coalesce(F.col("source").isin(only), F.lit(False))
    shared = F.col("source_slug").isin(_folders(rows.sparkSession, only))  # reads these folders only
    # Stored first, as these rows are read from the folders that the write replaces.
    others = read_stored().where(~own & shared).select(*rows.columns).checkpoint()
    return rows.unionByName(others)


def _still_wanted(postings: DataFrame, url_col: str, lake_root: str) -> DataFrame:
    """The postings whose address nobody has asked to take down."""
    spark, path = postings.sparkSession, lake.lake_path(lake_root, lake.TAKEN_DOWN)
    if not lake.path_exists(spark, path):
        return postings
    gone = lake.read_partitions(spark, path, "parquet", lake.TAKEN_DOWN_SCHEMA, [])
    return postings.join(gone, F.col(url_col) == F.col("taken_down"), "left_anti")


def collect_day(spark: SparkSession, pages: DataFrame, boards: DataFrame, lake_root: str,
                days: Iterable, only: list[str] | None = None) -> DataFrame:
    """Land the registry pages fetched before each board-day's first failure.

    Here and below, `only` limits the run to boards with these names and leaves what is
    stored of all others alone.
    """
    days = _days(days)
    path = lake.lake_path(lake_root, lake.BRONZE_PAGES)
    kept = collect_pages(_of_boards(pages, only), boards, days)
    kept = _with_neighbours(kept, lambda: lake.scan_raw_pages(spark, path, days=days), only)
    lake.land_raw_pages(kept, path, days=days, boards=_folders(spark, only))
    return lake.scan_raw_pages(spark, path, days=days, sources=only)


def parse_day(spark: SparkSession, boards: DataFrame, lake_root: str, days: Iterable,
              only: list[str] | None = None) -> DataFrame:
    """Extract postings from the landed pages of the dates; keep the page number."""
    days = _days(days)
    landed = lake.scan_raw_pages(spark, lake.lake_path(lake_root, lake.BRONZE_PAGES), days=days,
                                 sources=only)
    postings = _still_wanted(extract_postings(landed, boards), "job_url_raw", lake_root)
    path = lake.lake_path(lake_root, lake.SILVER_PARSED)
    postings = _with_neighbours(
        postings, lambda: lake.scan_postings_jsonl(spark, path, days=days, schema=PARSED_WITH_FOLDER), only)
    lake.write_postings_jsonl(postings, path, days=days, boards=_folders(spark, only))
    return _of_boards(read_parsed(spark, lake_root, days), only)


# Parsed postings as the parse job stores them: the posting fields plus the page number.
PARSED_WITH_PAGE = StructType(PARSED_POSTINGS.fields + [StructField("page", IntegerType())])
PARSED_WITH_FOLDER = StructType(PARSED_WITH_PAGE.fields + [StructField("source_slug", StringType())])


def read_parsed(spark: SparkSession, lake_root: str, days=None) -> DataFrame:
    """Parsed postings as stored by `parse_day`, with their page numbers."""
    df = lake.scan_postings_jsonl(spark, lake.lake_path(lake_root, lake.SILVER_PARSED), days=days,
                                  schema=PARSED_WITH_PAGE)
    return df.select(*EXTRACTED_POSTING_COLUMNS)


def normalize_day(spark: SparkSession, parsed: DataFrame, lake_root: str, days: Iterable,
                  only: list[str] | None = None) -> DataFrame:
    """Normalize parsed postings of the dates and store them per board-day."""
    days = _days(days)
    parsed = parsed.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))
    path = lake.lake_path(lake_root, lake.SILVER_NORMALIZED)
    postings = normalize_postings(_still_wanted(_of_boards(parsed, only), "job_url_raw", lake_root))
    postings = _with_neighbours(postings, lambda: lake.scan_snapshot(spark, path, days=days), only)
    lake.write_daily_snapshot(postings, path, days=days, boards=_folders(spark, only))
    return lake.scan_snapshot(spark, path, days=days, sources=only)


def model_day(spark: SparkSession, lake_root: str, days: Iterable) -> DataFrame:
    """Build the five tables of each date from the stored snapshot and store them."""
    days = _days(days)
    snapshot = lake.scan_snapshot(spark, lake.lake_path(lake_root, lake.SILVER_NORMALIZED), days=days)
    gold = lake.lake_path(lake_root, lake.GOLD)
    lake.write_model(build_model(snapshot.drop("source_slug")), gold, days=days)
    return lake.scan_model_history(spark, gold, "job", days=days)


def refresh_days(spark: SparkSession, pages: DataFrame, boards: DataFrame, lake_root: str,
                 days: Iterable, only: list[str] | None = None) -> DataFrame:
    """Rebuild every layer for the dates, from fetched pages to the five tables.

    The tables of a date are always built from all boards.
    Returns the stored job table of those dates. Running it twice changes nothing.
    """
    days = _days(days)
    collect_day(spark, pages, boards, lake_root, days, only)
    parse_day(spark, boards, lake_root, days, only)
    normalize_day(spark, read_parsed(spark, lake_root, days), lake_root, days, only)
    return model_day(spark, lake_root, days)


def take_down(spark: SparkSession, urls: DataFrame, lake_root: str) -> list:
    """Remove all postings with these addresses, and keep later runs from storing them again.

    `urls` has one column. Addresses are compared exactly; landed pages stay. The model of
    each run date that had such postings is rebuilt from the rest; returns these dates.
    The request is stored first and the parsed postings, which tell the dates, are cleaned
    last, so after a failed run the same request finishes the work.
    """
    asked = urls.toDF("url").where("url is not null").distinct()
    _still_wanted(asked, "url", lake_root).select(F.col("url").alias("taken_down")).write.mode("append").parquet(
        lake.lake_path(lake_root, lake.TAKEN_DOWN))

    parsed_path, normalized_path = (lake.lake_path(lake_root, p) for p in (lake.SILVER_PARSED, lake.SILVER_NORMALIZED))
    parsed = lake.scan_postings_jsonl(spark, parsed_path, schema=PARSED_WITH_FOLDER)
    normalized = lake.scan_snapshot(spark, normalized_path)
    held = parsed.select("dt", F.col("job_url_raw").alias("url")).unionAll(normalized.select("dt", F.col("job_url").alias("url")))
    days = all_days(held.join(asked, "url", "left_semi"))
    if days:
        # Stored first, as these rows are read from the folders that the write replaces.
        rest = _still_wanted(lake.scan_snapshot(spark, normalized_path, days=days), "job_url", lake_root).checkpoint()
        lake.write_daily_snapshot(rest, normalized_path, days=days)
        model_day(spark, lake_root, days)
        rest = _still_wanted(lake.scan_postings_jsonl(spark, parsed_path, days=days, schema=PARSED_WITH_FOLDER),
                             "job_url_raw", lake_root).checkpoint()
        lake.write_postings_jsonl(rest, parsed_path, days=days)
    return days


def gold_root(lake_root: str) -> str:
    """Folder of the five model tables in a lake."""
    return posixpath.join(lake_root, lake.GOLD)


def import_old_pages(spark: SparkSession, folder: str, boards: DataFrame, lake_root: str) -> DataFrame:
    """Land pages that a single-machine collector left as files, where the daily jobs read them.

    The run dates of the files are replaced for their boards, and can then be rebuilt from
    `parse_day` on. See `old_pages.read_old_pages` for the files.
    """
    path = lake.lake_path(lake_root, lake.BRONZE_PAGES)
    pages = read_old_pages(spark, folder, boards)
    lake.land_raw_pages(pages, path)
    return lake.scan_raw_pages(spark, path)
