"""Board registry and fetched pages: what to fetch and which responses to keep.

A sequential fetcher walks a board's pages in order and stops at the first failure.
Here the fetch results are a table, so the same effect is a per-board-day bound: the
smallest failed page number. That bound is computed with a map-side-combined
aggregation over four narrow columns, and only the small table of bounds meets the
pages (with their markup) in a join keyed on (source, dt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import columns as C
from talentlake.operators.joins import broadcast_within
from talentlake.schemas import RAW_PAGE_COLUMNS

OK_STATUS = 200


def page_manifest(boards: DataFrame) -> DataFrame:
    """One row per page to fetch: (source, page, url).

    A board with max_pages > 0 gives pages 1..max_pages at `url` followed by the
    number; a null or zero limit gives one row with a null page at the bare url.
    """
    pages = F.when(F.col("max_pages") > 0, F.sequence(F.lit(1), F.col("max_pages")))
    return boards.select(
        F.col("name").alias("source"), F.col("url").alias("base_url"),
        F.explode_outer(pages).alias("page"),
    ).select(
        "source",
        F.col("page").cast("int").alias("page"),
        F.when(F.col("page").isNull(), F.col("base_url"))
        .otherwise(F.concat(F.col("base_url"), F.col("page").cast("string")))
        .alias("url"),
    )


def keep_ok_pages(pages: DataFrame) -> DataFrame:
    """Responses whose status is exactly 200, all columns unchanged."""
    return pages.where(F.col("status_code") == OK_STATUS)


def failure_bounds(pages: DataFrame) -> DataFrame:
    """Per (source, dt): the smallest failed page number, and whether a page-less
    response failed. A page number fails when any of its responses is not 200."""
    failed = F.col("status_code") != OK_STATUS
    return (
        pages.where(failed)
        .groupBy("source", "dt")
        .agg(
            F.min("page").alias("first_failed_page"),
            F.max(F.col("page").isNull()).alias("pageless_failed"),
        )
    )


def pages_before_failure(pages: DataFrame) -> DataFrame:
    """Per board and run date, the 200 responses of pages before the first failure.

    Rows without a page number form their own one-page sequence, kept only when none
    of them failed. Repeated identical rows of a kept page stay repeated.
    """
    bounds = failure_bounds(pages)
    # The bounds have one row per board-day with a failure. Counting them (a pass over
    # four narrow columns) proves their size before they are broadcast, so the pages
    # and their markup are never shuffled for this join.
    bounds = broadcast_within(bounds)
    ok = keep_ok_pages(pages)
    joined = ok.join(bounds, ["source", "dt"], "left")
    page = F.col("page")
    keep = F.when(
        page.isNull(), F.coalesce(~F.col("pageless_failed"), F.lit(True))
    ).otherwise(F.col("first_failed_page").isNull() | (page < F.col("first_failed_page")))
    return joined.where(keep).select(*RAW_PAGE_COLUMNS)


def in_manifest(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Responses of registry boards whose (source, page) is in the page manifest.

    The manifest is one row per configured page, so it is small next to the pages;
    the semi join keeps every matching response, repeats included.
    """
    manifest = broadcast_within(page_manifest(boards).select("source", F.col("page").alias("m_page")))
    cond = (pages["source"] == manifest["source"]) & pages["page"].eqNullSafe(manifest["m_page"])
    return pages.join(manifest, cond, "left_semi")


def collect_day(pages: DataFrame, boards: DataFrame, days=None) -> DataFrame:
    """Daily intake: of the registry boards' responses in the page manifest, those before
    each board-day's first failure, with slug. Failed responses outside the manifest end
    nothing, as no fetcher asks for such pages.

    `days` narrows the run dates; one date at a time gives the same rows as all.
    """
    if days is not None:
        pages = pages.where(F.col("dt").isin(list(days)))
    kept = pages_before_failure(in_manifest(pages, boards))
    return kept.select(
        "source", C.source_slug("source").alias("source_slug"),
        *[c for c in RAW_PAGE_COLUMNS if c != "source"],
    )
